-- One row per interval of every readable record, stamped with the interval's end.
WITH expanded AS (
    SELECT source_file, line_no, nmi, interval_date, interval_length,
        generate_subscripts(vals, 1) AS interval_no, unnest(vals) AS value
    FROM interval_records
)
SELECT source_file, line_no, nmi, interval_date, interval_no,
    CAST(interval_date AS TIMESTAMP) + to_minutes(CAST(interval_no * interval_length AS BIGINT)) AS interval_end,
    CAST(value AS DECIMAL(28, 6)) AS value
FROM expanded
