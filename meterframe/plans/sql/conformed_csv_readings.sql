-- Delivered CSV reading lines checked against the readings table's rules: the
-- first rule each line breaks, or duplicate_key when another otherwise valid line
-- (in any file) gives the same meter and day. Passing lines get the name-based id of their key.
WITH lines AS (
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
    SELECT *, CASE
        WHEN n_fields <> 3 THEN 'bad_fields'
        WHEN nmi IS NULL OR length(nmi) < 1 OR length(nmi) > 10 THEN 'bad_nmi'
        WHEN ts IS NULL THEN 'bad_timestamp'
        WHEN c IS NULL THEN 'bad_consumption' END AS rule
    FROM typed
), reasoned AS (
    SELECT *, coalesce(rule, CASE WHEN count(*) FILTER (WHERE rule IS NULL) OVER (PARTITION BY nmi, ts) > 1
                                  THEN 'duplicate_key' END) AS reason,
        md5('meter_readings|' || nmi || '|' || strftime(ts, '%Y%m%d')) AS h
    FROM judged
)
SELECT file_name, line_no,
    CASE WHEN reason IS NULL THEN substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-'
        || substr('89ab89ab89ab89ab', instr('0123456789abcdef', substr(h, 17, 1)), 1) || substr(h, 18, 3)
        || '-' || substr(h, 21, 12) END AS id,
    nmi, ts AS "timestamp", c AS consumption, reason
FROM reasoned
