-- Daily sums over the first 48 value fields of each record.
SELECT nmi, CAST(interval_date AS TIMESTAMP) AS "timestamp", CAST(sum(total) AS DECIMAL(28, 6)) AS consumption
FROM record_totals_first_48 WHERE total IS NOT NULL
GROUP BY nmi, interval_date
