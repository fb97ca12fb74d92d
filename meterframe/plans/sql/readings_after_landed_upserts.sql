-- The readings table after the applying statements in landing order: files by
-- earliest landing (files never landed last), then file name and line; later
-- statements win. Files that lack announced lines apply nothing. New keys get the name-based id of their key.
WITH first_landing AS (
    SELECT file_name, min(landed_at) AS first_landed_at FROM landed_files GROUP BY file_name
), cut_short AS (
    SELECT m.file_name FROM file_manifests m JOIN reading_deliveries d ON d.file_name = m.file_name
    GROUP BY m.file_name, m.line_count
    HAVING count(DISTINCT d.line_no) FILTER (WHERE d.line_no BETWEEN 1 AND m.line_count) < m.line_count
), last_statement AS (
    SELECT nmi, "timestamp", consumption FROM (
        SELECT a.*, row_number() OVER (
            PARTITION BY a.nmi, a."timestamp"
            ORDER BY f.first_landed_at IS NULL DESC, f.first_landed_at DESC, a.file_name DESC, a.line_no DESC) AS nth
        FROM applied_upserts a LEFT JOIN first_landing f ON a.file_name = f.file_name
        WHERE a.file_name NOT IN (SELECT file_name FROM cut_short)
    ) WHERE nth = 1
), merged AS (
    SELECT t.id, coalesce(t.nmi, u.nmi) AS nmi, coalesce(t."timestamp", u."timestamp") AS "timestamp",
        coalesce(u.consumption, t.consumption) AS consumption
    FROM meter_readings t FULL OUTER JOIN last_statement u ON t.nmi = u.nmi AND t."timestamp" = u."timestamp"
), hashed AS (
    SELECT *, md5('meter_readings|' || nmi || '|' || strftime("timestamp", '%Y%m%d')) AS h FROM merged
)
SELECT coalesce(id, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-'
        || substr('89ab89ab89ab89ab', instr('0123456789abcdef', substr(h, 17, 1)), 1) || substr(h, 18, 3)
        || '-' || substr(h, 21, 12)) AS id,
    nmi, "timestamp", CAST(consumption AS DECIMAL(28, 6)) AS consumption
FROM hashed
