-- Every readable record with its exact total.
SELECT file, pos, nmi, suffix, interval_date, total FROM interval_records
