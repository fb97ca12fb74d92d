-- The number of distinct (meter, day) pairs with a readable record.
SELECT count(*) AS num_nmi_date_pairs FROM (SELECT DISTINCT nmi, interval_date FROM interval_records)
