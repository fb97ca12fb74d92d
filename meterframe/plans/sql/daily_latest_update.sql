-- Daily consumption from the record with the latest update time of a meter-day;
-- records without one come first, ties go to the later file and line.
SELECT nmi, CAST(interval_date AS TIMESTAMP) AS "timestamp", total AS consumption
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY nmi, interval_date
        ORDER BY update_time DESC NULLS LAST, file DESC, pos DESC) AS rn
    FROM interval_records
) WHERE rn = 1
