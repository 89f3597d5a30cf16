WITH dated AS (
  SELECT make_timestamp(epoch_us(min(crash_ts)))::DATE AS crash_date,
    make_timestamp(epoch_us(min(received_ts)))::DATE - crash_date AS delay
  FROM units
  WHERE crash_id IS NOT NULL AND received_ts >= crash_ts
  GROUP BY crash_id
), known AS (
  SELECT *, max(crash_date + delay::INT) OVER () - crash_date AS age FROM dated
), hazards AS (
  SELECT delay,
    count(*) / (SELECT count(*) FROM known k WHERE d.delay BETWEEN k.delay AND k.age) AS hazard
  FROM known d
  GROUP BY 1
), days AS (
  SELECT crash_date, count(*) AS reported_crashes,
    (SELECT coalesce(product(1 - hazard), 1) FROM hazards h WHERE h.delay > age) AS completeness
  FROM known
  GROUP BY crash_date, age
)
SELECT *, reported_crashes / nullif(completeness, 0) AS expected_crashes FROM days
