-- Daily consumption, last record per meter-day in file order (file path, then position).
SELECT nmi, CAST(interval_date AS TIMESTAMP) AS "timestamp", total AS consumption
FROM (
    SELECT *, row_number() OVER (PARTITION BY nmi, interval_date ORDER BY file DESC, pos DESC) AS rn
    FROM interval_records
) WHERE rn = 1
