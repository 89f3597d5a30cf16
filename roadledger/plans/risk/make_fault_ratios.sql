WITH vehicles AS (
  SELECT crash_id, unit_nbr,
    bool_or(
      contrib_factr_1_id NOT IN ('NA', 'NONE') OR contrib_factr_2_id NOT IN ('NA', 'NONE')
        OR contrib_factr_p1_id NOT IN ('NA', 'NONE')
    ) IS TRUE AS blamed,
    min(veh_make_id) FILTER (veh_make_id NOT IN ('NA', 'OTHER (EXPLAIN IN NARRATIVE)')) AS make
  FROM units WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
  GROUP BY 1, 2
)
SELECT make AS veh_make_id,
  count(*) FILTER (blamed) AS blamed_units,
  count(*) FILTER (NOT blamed) AS blameless_units,
  blamed_units / nullif(blameless_units, 0) AS fault_ratio
FROM vehicles
WHERE make IS NOT NULL AND crash_id IN (
  SELECT crash_id FROM vehicles GROUP BY 1 HAVING count(*) = 2 AND count(*) FILTER (blamed) = 1
)
GROUP BY 1
