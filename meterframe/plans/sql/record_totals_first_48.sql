-- Every record with a meter and a real date, with the total of its first 48 value fields,
-- whatever its length; null when it has fewer or one of them is not a number.
WITH firsts AS (
    SELECT file, pos, nmi,
        CASE WHEN regexp_full_match(string_split(record, ',')[2], '[0-9]{8}')
             THEN CAST(try_strptime(string_split(record, ',')[2], '%Y%m%d') AS DATE) END AS interval_date,
        list_transform(list_slice(string_split(record, ','), 3, 50),
            lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(trim(x) AS DECIMAL(18, 6)) END) AS f
    FROM record_lines WHERE block_id IS NOT NULL
)
SELECT file, pos, nmi, interval_date,
    CASE WHEN len(f) = 48 AND len(list_filter(f, lambda x: x IS NULL)) = 0
         THEN CAST(list_sum(f) AS DECIMAL(28, 6)) END AS total
FROM firsts WHERE interval_date IS NOT NULL
