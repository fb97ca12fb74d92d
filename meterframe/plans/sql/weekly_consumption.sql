-- Consumption per meter per week (weeks start on Monday).
SELECT nmi, CAST(date_trunc('week', "timestamp") AS DATE) AS period_start,
    CAST(sum(consumption) AS DECIMAL(38, 6)) AS consumption, count(*) AS days
FROM meter_readings
GROUP BY 1, 2
