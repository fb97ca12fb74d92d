-- Records whose date does not follow the last real date of their block.
WITH dated AS (
    SELECT source_file, line_no, file, pos, block_id, nmi, suffix,
        CASE WHEN regexp_full_match(string_split(record, ',')[2], '[0-9]{8}')
             THEN CAST(try_strptime(string_split(record, ',')[2], '%Y%m%d') AS DATE) END AS interval_date
    FROM record_lines WHERE block_id IS NOT NULL
), paired AS (
    SELECT *, lag(interval_date) OVER (PARTITION BY file, block_id ORDER BY pos) AS previous_date FROM dated
    WHERE interval_date IS NOT NULL
)
SELECT source_file, line_no, nmi, suffix, interval_date, previous_date,
    CASE WHEN interval_date - previous_date < 0 THEN 'out_of_order'
         WHEN interval_date - previous_date = 0 THEN 'repeated_date'
         ELSE 'gap' END AS reason
FROM paired
WHERE interval_date - previous_date < 0 OR interval_date - previous_date = 0 OR interval_date - previous_date > 1
