-- Every channel header line (copies removed) with its meter, channel, unit and length.
WITH cleaned AS (
    SELECT DISTINCT file_name AS source_file, line_no,
        CASE WHEN regexp_extract(file_name, '^(.*)_([0-9]+)of([0-9]+)(\.[^./]*)?$', 2) <> ''
             THEN regexp_extract(file_name, '^(.*)_([0-9]+)of([0-9]+)(\.[^./]*)?$', 1)
                  || regexp_extract(file_name, '^(.*)_([0-9]+)of([0-9]+)(\.[^./]*)?$', 4)
             ELSE file_name END AS file,
        (CASE WHEN regexp_extract(file_name, '^(.*)_([0-9]+)of([0-9]+)(\.[^./]*)?$', 2) <> ''
              THEN CAST(regexp_extract(file_name, '^(.*)_([0-9]+)of([0-9]+)(\.[^./]*)?$', 2) AS BIGINT)
              ELSE 0 END) * 1099511627776 + line_no AS pos,
        regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS v
    FROM nem12_lines
)
SELECT source_file, line_no, file, pos AS block_id, string_split(v, ',')[2] AS nmi, string_split(v, ',')[5] AS suffix,
    string_split(v, ',')[8] AS uom, TRY_CAST(string_split(v, ',')[9] AS INTEGER) AS interval_length
FROM cleaned WHERE split_part(v, ',', 1) = '200'
