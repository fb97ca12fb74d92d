-- Channel header and interval record lines, copies of a line once.
SELECT DISTINCT * FROM (
    SELECT file_name AS source_file, line_no,
        regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS value
    FROM nem12_lines
) WHERE starts_with(value, '200,') OR starts_with(value, '300,')
