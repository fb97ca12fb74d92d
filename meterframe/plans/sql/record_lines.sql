-- Every interval record line of the lines table with the channel header above
-- it, restated in plain SQL: lines cleaned of CR and BOM, copies removed, pieces
-- X_1of2/X_2of2 read as one file, a header filled forward in file order, and a
-- wrapped record glued to its continuation line. Header fields are null for a
-- record with no header above it.
WITH distinct_lines AS (
    SELECT DISTINCT file_name, line_no, line FROM nem12_lines
), cleaned AS (
    SELECT file_name AS source_file, line_no,
        CASE WHEN regexp_extract(file_name, '^(.*)_([0-9]+)of([0-9]+)(\.[^./]*)?$', 2) <> ''
             THEN regexp_extract(file_name, '^(.*)_([0-9]+)of([0-9]+)(\.[^./]*)?$', 1)
                  || regexp_extract(file_name, '^(.*)_([0-9]+)of([0-9]+)(\.[^./]*)?$', 4)
             ELSE file_name END AS file,
        (CASE WHEN regexp_extract(file_name, '^(.*)_([0-9]+)of([0-9]+)(\.[^./]*)?$', 2) <> ''
              THEN CAST(regexp_extract(file_name, '^(.*)_([0-9]+)of([0-9]+)(\.[^./]*)?$', 2) AS BIGINT)
              ELSE 0 END) * 1099511627776 + line_no AS pos,
        regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS v
    FROM distinct_lines
), typed AS (
    SELECT source_file, line_no, file, pos, v, split_part(v, ',', 1) AS rtype,
           trim(v) <> '' AND split_part(v, ',', 1) NOT IN ('100', '200', '300', '400', '500', '900') AS is_cont
    FROM cleaned
), kept AS (
    SELECT * FROM typed WHERE rtype IN ('200', '300') OR is_cont
), ordered AS (
    SELECT *,
        max(CASE WHEN rtype = '200' THEN pos END) OVER (PARTITION BY file ORDER BY pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS header_pos,
        lead(v) OVER (PARTITION BY file ORDER BY pos) AS next_v,
        lead(is_cont) OVER (PARTITION BY file ORDER BY pos) AS next_is_cont,
        lead(pos) OVER (PARTITION BY file ORDER BY pos) AS next_pos
    FROM kept
), headers AS (
    SELECT file, pos AS header_pos, string_split(v, ',')[2] AS nmi, string_split(v, ',')[5] AS suffix,
           string_split(v, ',')[8] AS uom, TRY_CAST(string_split(v, ',')[9] AS INTEGER) AS interval_length
    FROM kept WHERE rtype = '200'
)
SELECT o.source_file, o.line_no, o.file, o.pos, h.header_pos AS block_id, h.nmi, h.suffix, h.uom, h.interval_length,
    CASE WHEN coalesce(o.next_is_cont, false) AND o.next_pos = o.pos + 1 THEN o.v || ',' || o.next_v ELSE o.v END AS record
FROM ordered o LEFT JOIN headers h ON o.file = h.file AND o.header_pos = h.header_pos
WHERE o.rtype = '300'
