-- The readings table after upserting the last-record-wins daily readings of the
-- interval data files; new keys get the name-based id of their key.
WITH daily AS (
    SELECT nmi, "timestamp", consumption FROM daily_last_readings WHERE length(nmi) BETWEEN 1 AND 10
), merged AS (
    SELECT t.id, coalesce(t.nmi, u.nmi) AS nmi, coalesce(t."timestamp", u."timestamp") AS "timestamp",
        coalesce(u.consumption, t.consumption) AS consumption
    FROM meter_readings t FULL OUTER JOIN daily u ON t.nmi = u.nmi AND t."timestamp" = u."timestamp"
), hashed AS (
    SELECT *, md5('meter_readings|' || nmi || '|' || strftime("timestamp", '%Y%m%d')) AS h FROM merged
)
SELECT coalesce(id, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-'
        || substr('89ab89ab89ab89ab', instr('0123456789abcdef', substr(h, 17, 1)), 1) || substr(h, 18, 3)
        || '-' || substr(h, 21, 12)) AS id,
    nmi, "timestamp", CAST(consumption AS DECIMAL(28, 6)) AS consumption
FROM hashed
