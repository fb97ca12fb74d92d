-- One row per landed file from the at-least-once landing log.
WITH landings AS (
    SELECT DISTINCT landing_id, file_name, landed_at, sender, attempt FROM landed_files
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at, landing_id) AS nth FROM landings
)
SELECT file_name,
    max(CASE WHEN nth = 1 THEN landing_id END) AS first_landing_id,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at,
    arg_min(sender, nth) FILTER (WHERE sender IS NOT NULL) AS sender,
    count(DISTINCT landing_id) AS landings
FROM ranked
GROUP BY file_name
