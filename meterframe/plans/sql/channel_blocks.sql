-- One row per channel header with the number and date span of the records under it.
WITH per_block AS (
    SELECT file, block_id, count(*) AS records,
        min(CASE WHEN regexp_full_match(string_split(record, ',')[2], '[0-9]{8}')
                 THEN CAST(try_strptime(string_split(record, ',')[2], '%Y%m%d') AS DATE) END) AS first_date,
        max(CASE WHEN regexp_full_match(string_split(record, ',')[2], '[0-9]{8}')
                 THEN CAST(try_strptime(string_split(record, ',')[2], '%Y%m%d') AS DATE) END) AS last_date
    FROM record_lines WHERE block_id IS NOT NULL
    GROUP BY file, block_id
)
SELECT h.file, h.block_id, h.source_file, h.line_no AS header_line_no, h.nmi, h.suffix, h.uom, h.interval_length,
    coalesce(b.records, 0) AS records, b.first_date, b.last_date
FROM channel_headers h LEFT JOIN per_block b ON h.file = b.file AND h.block_id = b.block_id
