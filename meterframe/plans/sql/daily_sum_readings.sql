-- Daily consumption adding every record of a meter-day.
SELECT nmi, CAST(interval_date AS TIMESTAMP) AS "timestamp", CAST(sum(total) AS DECIMAL(28, 6)) AS consumption
FROM interval_records
GROUP BY nmi, interval_date
