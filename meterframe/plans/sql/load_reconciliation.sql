-- Meter-days of the interval data files versus the rows of the readings table.
WITH keys_in AS (SELECT DISTINCT nmi, CAST(interval_date AS TIMESTAMP) AS ts FROM interval_records)
SELECT count(i.nmi) AS meter_days_in, count(o.nmi) AS rows_out,
    count(*) FILTER (WHERE o.nmi IS NULL) AS missing_keys, count(*) FILTER (WHERE i.nmi IS NULL) AS unexpected_keys
FROM keys_in i FULL OUTER JOIN meter_readings o ON i.nmi = o.nmi AND i.ts = o."timestamp"
