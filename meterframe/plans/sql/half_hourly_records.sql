-- The values of readable records, coalesced to 30-minute intervals where their length divides 30.
SELECT file, pos, nmi, interval_date,
    CASE WHEN interval_length <= 30 AND 30 % interval_length = 0 THEN 30 ELSE interval_length END AS interval_length,
    CASE WHEN interval_length <= 30 AND 30 % interval_length = 0
         THEN list_transform(range(0, 48), lambda j: CAST(list_sum(
             list_slice(vals, j * (30 // interval_length) + 1, (j + 1) * (30 // interval_length))) AS DECIMAL(18, 6)))
         ELSE vals END AS "values"
FROM interval_records
