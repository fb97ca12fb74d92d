-- Statements of the delivered SQL scripts that apply, with their position. A line
-- applies only if it is exactly the canonical upsert with a 1-10 character meter
-- id (quotes undoubled), a real date and the same number twice.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line
    FROM reading_deliveries WHERE suffix(file_name, '.sql')
), kept AS (
    SELECT * FROM lines WHERE trim(line) <> '' AND NOT starts_with(line, '--')
), matched AS (
    SELECT file_name, line_no,
        regexp_full_match(line, 'INSERT INTO meter_readings\(nmi, timestamp, consumption\) VALUES\(''((?:[^'']|'''')*)'', ''([^'']*)'', ([^,()]*)\) ON CONFLICT \(nmi, timestamp\) DO UPDATE SET consumption = (.*);') AS ok,
        regexp_extract(line, '^INSERT INTO meter_readings\(nmi, timestamp, consumption\) VALUES\(''((?:[^'']|'''')*)'', ''([^'']*)'', ([^,()]*)\) ON CONFLICT \(nmi, timestamp\) DO UPDATE SET consumption = (.*);$', ['q', 'd', 'v1', 'v2']) AS g
    FROM kept
), typed AS (
    SELECT file_name, line_no, ok,
        replace(g.q, '''''', '''') AS nmi,
        CASE WHEN regexp_full_match(g.d, '[0-9]{8}') THEN CAST(try_strptime(g.d, '%Y%m%d') AS TIMESTAMP) END AS ts,
        CASE WHEN regexp_full_match(g.v1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(g.v1 AS DECIMAL(28, 6)) END AS c1,
        CASE WHEN regexp_full_match(g.v2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(g.v2 AS DECIMAL(28, 6)) END AS c2,
        CASE WHEN regexp_full_match(g.v1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(g.v1 AS DECIMAL(38, 16)) END AS x1,
        CASE WHEN regexp_full_match(g.v2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(g.v2 AS DECIMAL(38, 16)) END AS x2,
        CASE WHEN regexp_full_match(g.v1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(g.v1 AS DECIMAL(38, 24)) END AS w1,
        CASE WHEN regexp_full_match(g.v2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(g.v2 AS DECIMAL(38, 24)) END AS w2
    FROM matched
)
SELECT file_name, line_no, nmi, ts AS "timestamp", c1 AS consumption
FROM typed
WHERE ok AND length(nmi) BETWEEN 1 AND 10 AND ts IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL
  AND coalesce(w1 = w2, x1 = x2)
