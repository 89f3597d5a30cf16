WITH counted AS (
  SELECT 'veh_lic_state_id' AS column_name, veh_lic_state_id AS label, count(*) AS unit_rows,
    25 AS k
  FROM units GROUP BY 2
  UNION ALL
  SELECT 'veh_color_id', veh_color_id, count(*), 10 FROM units GROUP BY 2
)
SELECT column_name, label, unit_rows,
  row_number() OVER (
    PARTITION BY column_name ORDER BY unit_rows DESC, label NULLS LAST
  )::INT AS place
FROM counted
QUALIFY place <= k AND label IS NOT NULL
  AND TRY_CAST(regexp_extract(label, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT) IS NULL
