-- Each vehicle is paired with the vehicles numbered after it, which a running count supplies.
WITH vehicles AS (
  SELECT crash_id, unit_nbr, min(veh_body_styl_id) AS style
  FROM units
  WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
    AND veh_body_styl_id NOT IN ('NA', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)', 'UNKNOWN')
  GROUP BY 1, 2
), partners AS (
  SELECT crash_id, least(style, other) AS style_a, greatest(style, other) AS style_b,
    sum((style = other)::INT) OVER (PARTITION BY crash_id, other ORDER BY unit_nbr DESC)
      - (style = other)::INT AS n
  FROM vehicles JOIN (SELECT DISTINCT crash_id, style AS other FROM vehicles) USING (crash_id)
)
SELECT style_a, style_b, sum(n)::BIGINT AS unit_pairs, count(DISTINCT crash_id) AS crashes
FROM partners
WHERE n > 0
GROUP BY 1, 2
