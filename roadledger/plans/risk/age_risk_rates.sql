WITH motorists AS (
  SELECT prsn_gndr_id, TRY_CAST(regexp_extract(prsn_age, '^[0-9]{1,3}$') AS INT) AS age,
    (prsn_injry_sev_id = 'KILLED') IS TRUE AS killed,
    EXISTS (
      SELECT 1 FROM units u
      WHERE u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr
        AND list_has_any(
          [contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id],
          ['HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL']
        )
    ) AS alcohol,
    EXISTS (
      SELECT 1 FROM charges c
      WHERE c.crash_id = p.crash_id AND c.unit_nbr = p.unit_nbr AND charge LIKE '%SPEED%'
    ) AS speeding
  FROM primary_person p
  WHERE prsn_type_id LIKE 'DRIVER%'
)
SELECT CASE WHEN age <= 119 THEN age // 10 * 10 END AS age_band, prsn_gndr_id,
  count(*) AS driver_rows, avg(killed::INT) AS killed_rate, avg(alcohol::INT) AS alcohol_rate,
  avg(speeding::INT) AS speeding_rate
FROM motorists
GROUP BY 1, 2
