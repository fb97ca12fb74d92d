-- Daily consumption per meter, channel and day, adding every record.
SELECT nmi, CAST(interval_date AS TIMESTAMP) AS "timestamp", suffix, CAST(sum(total) AS DECIMAL(28, 6)) AS consumption
FROM interval_records
GROUP BY nmi, interval_date, suffix
