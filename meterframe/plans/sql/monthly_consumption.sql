-- Consumption per meter per calendar month.
SELECT nmi, CAST(date_trunc('month', "timestamp") AS DATE) AS period_start,
    CAST(sum(consumption) AS DECIMAL(38, 6)) AS consumption, count(*) AS days
FROM meter_readings
GROUP BY 1, 2
