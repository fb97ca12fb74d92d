-- The standing lookup report: the listed meters from 2025-10-06 to 2025-10-19.
SELECT nmi, "timestamp", consumption
FROM meter_readings
WHERE nmi IN ('ZH40000001', 'ZQ00000001', 'ZQ''0000007', 'zq00000002', 'NOSUCHNMI0')
  AND CAST("timestamp" AS DATE) BETWEEN DATE '2025-10-06' AND DATE '2025-10-19'
