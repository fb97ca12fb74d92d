-- Landings per whole UTC hour, each landing_id counted once.
SELECT date_trunc('hour', landed_at) AS window_start,
    count(DISTINCT landing_id) AS landings,
    count(DISTINCT file_name) AS files,
    count(DISTINCT landing_id) FILTER (WHERE attempt > 1) AS retries
FROM landed_files
GROUP BY 1
