-- Every interval record line with the block (header position) and meter above it.
SELECT source_file, line_no, file, pos, block_id, nmi FROM record_lines
