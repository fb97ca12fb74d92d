-- Every readable record with its channel, date, values and the fields behind them.
SELECT source_file, line_no, r.nmi, r.suffix, l.uom, r.interval_length, r.interval_date, r.vals AS "values",
    list_slice(string_split(r.record, ','), 3 + 1440 // r.interval_length, len(string_split(r.record, ','))) AS trailer
FROM interval_records r JOIN record_lines l USING (source_file, line_no)
