-- Interval records that break a rule of the file format, with the first rule
-- broken: a header above; an NMI of exactly 10 characters without spaces or
-- lower case; an interval length of 5, 15 or 30; a real date; exactly
-- 1440 / length values (a short record, or a number where the quality flag
-- should be, is reported); and only numbers in the value fields.
WITH fielded AS (
    SELECT source_file, line_no, block_id, nmi, interval_length, string_split(record, ',') AS t,
        CASE WHEN regexp_full_match(string_split(record, ',')[2], '[0-9]{8}')
             THEN CAST(try_strptime(string_split(record, ',')[2], '%Y%m%d') AS DATE) END AS interval_date,
        CASE WHEN interval_length IN (5, 15, 30) THEN 1440 // interval_length END AS n
    FROM record_lines
), judged AS (
    SELECT source_file, line_no, nmi, interval_date, CASE
        WHEN block_id IS NULL THEN 'no_header'
        WHEN nmi IS NULL OR length(nmi) <> 10 OR regexp_matches(nmi, '\s') OR nmi <> upper(nmi) THEN 'bad_nmi'
        WHEN n IS NULL THEN 'bad_interval_length'
        WHEN interval_date IS NULL THEN 'bad_date'
        WHEN len(t) < n + 7 THEN 'too_few_values'
        WHEN len(t) > n + 7
          OR regexp_full_match(trim(t[n + 3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'too_many_values'
        WHEN len(list_filter(list_slice(t, 3, n + 2), lambda x: NOT regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 OR TRY_CAST(trim(x) AS DECIMAL(18, 6)) IS NULL)) > 0 THEN 'bad_value'
        END AS reason
    FROM fielded
)
SELECT * FROM judged WHERE reason IS NOT NULL
