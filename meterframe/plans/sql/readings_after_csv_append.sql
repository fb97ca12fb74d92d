-- The readings table after bulk-loading the delivered CSV files in file-name
-- order, each file all or nothing: a file loads only if all its lines pass the
-- table's rules, no key repeats within it, none is in the table and none was
-- loaded by an earlier file. Loaded rows get the name-based id of their key.
WITH RECURSIVE lines AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line
    FROM reading_deliveries WHERE suffix(file_name, '.csv')
), kept AS (
    SELECT * FROM lines
    WHERE trim(line) <> '' AND NOT (line_no = 1 AND line = 'nmi,timestamp,consumption')
), typed AS (
    SELECT file_name, line_no, len(string_split(line, ',')) AS n_fields,
        string_split(line, ',')[1] AS nmi,
        CASE WHEN regexp_full_match(string_split(line, ',')[2], '[0-9]{8}')
             THEN CAST(try_strptime(string_split(line, ',')[2], '%Y%m%d') AS TIMESTAMP) END AS ts,
        CASE WHEN regexp_full_match(trim(string_split(line, ',')[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(string_split(line, ',')[3]) AS DECIMAL(28, 6)) END AS c
    FROM kept
), judged AS (
    SELECT *, n_fields <> 3 OR nmi IS NULL OR length(nmi) < 1 OR length(nmi) > 10 OR ts IS NULL OR c IS NULL AS bad
    FROM typed
), faults AS (
    SELECT file_name FROM judged WHERE bad
    UNION ALL
    SELECT file_name FROM judged WHERE NOT bad GROUP BY file_name, nmi, ts HAVING count(*) > 1
    UNION ALL
    SELECT g.file_name FROM judged g JOIN meter_readings t ON t.nmi = g.nmi AND t."timestamp" = g.ts WHERE NOT g.bad
), candidates AS (
    SELECT DISTINCT file_name FROM judged WHERE file_name NOT IN (SELECT file_name FROM faults)
), ranked AS (
    SELECT file_name, row_number() OVER (ORDER BY file_name) AS rn FROM candidates
), file_keys AS (
    SELECT DISTINCT r.rn, j.nmi, j.ts FROM judged j JOIN ranked r USING (file_name)
), walk(rn, loaded) AS (
    SELECT CAST(0 AS BIGINT), CAST([] AS BIGINT[])
    UNION ALL
    SELECT w.rn + 1,
        CASE WHEN EXISTS (
            SELECT 1 FROM file_keys a JOIN file_keys b ON a.nmi = b.nmi AND a.ts = b.ts
            WHERE a.rn = w.rn + 1 AND list_contains(w.loaded, b.rn))
        THEN w.loaded ELSE list_append(w.loaded, w.rn + 1) END
    FROM walk w WHERE w.rn < (SELECT count(*) FROM ranked)
), loaded_files AS (
    SELECT r.file_name FROM ranked r
    WHERE list_contains((SELECT loaded FROM walk ORDER BY rn DESC LIMIT 1), r.rn)
), loaded AS (
    SELECT j.nmi, j.ts, j.c, md5('meter_readings|' || j.nmi || '|' || strftime(j.ts, '%Y%m%d')) AS h
    FROM judged j JOIN loaded_files USING (file_name)
)
SELECT id, nmi, "timestamp", consumption FROM meter_readings
UNION ALL
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-'
        || substr('89ab89ab89ab89ab', instr('0123456789abcdef', substr(h, 17, 1)), 1) || substr(h, 18, 3)
        || '-' || substr(h, 21, 12) AS id,
    nmi, ts AS "timestamp", c AS consumption
FROM loaded
