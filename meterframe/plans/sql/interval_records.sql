-- Readable interval records with their exact total: records of record_lines
-- that have a header, a length of 1 to 1440 minutes, a real date and only
-- numbers in their value fields.
WITH parsed AS (
    SELECT source_file, line_no, file, pos, block_id, nmi, suffix, interval_length, record,
        CASE WHEN regexp_full_match(string_split(record, ',')[2], '[0-9]{8}')
             THEN CAST(try_strptime(string_split(record, ',')[2], '%Y%m%d') AS DATE) END AS interval_date,
        list_transform(
            list_slice(string_split(record, ','), 3, 2 + 1440 // interval_length),
            lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(trim(x) AS DECIMAL(18, 6)) END) AS vals
    FROM record_lines
    WHERE block_id IS NOT NULL AND interval_length BETWEEN 1 AND 1440
)
SELECT source_file, line_no, file, pos, block_id, nmi, suffix, interval_length, record, interval_date, vals,
       CAST(coalesce(list_sum(vals), 0) AS DECIMAL(28, 6)) AS total,
       try_strptime(string_split(record, ',')[2 + 1440 // interval_length + 4], '%Y%m%d%H%M%S') AS update_time
FROM parsed
WHERE interval_date IS NOT NULL AND len(list_filter(vals, lambda x: x IS NULL)) = 0
