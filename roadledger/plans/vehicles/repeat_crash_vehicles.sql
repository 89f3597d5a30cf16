WITH crashes AS (
  SELECT vin, crash_id, min(epoch_us(crash_ts)) AS micros
  FROM units
  WHERE crash_id IS NOT NULL AND crash_ts IS NOT NULL AND length(vin) = 17
  GROUP BY 1, 2
)
SELECT vin, crash_id, row_number() OVER history AS crash_no,
  lag(crash_id) OVER history AS previous_crash_id,
  (micros - lag(micros) OVER history) // 86400000000 AS gap_days
FROM crashes
WINDOW history AS (PARTITION BY vin ORDER BY micros, crash_id)
QUALIFY crash_no > 1
