SELECT drvr_lic_restric_id,
  count(DISTINCT (crash_id, unit_nbr)) AS unit_count,
  count(DISTINCT (crash_id, unit_nbr)) FILTER (
    list_has_any(
      [contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id],
      ['HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL']
    )
  ) AS alcohol_units,
  count(DISTINCT (crash_id, unit_nbr)) FILTER (charged) AS charged_units,
  count(DISTINCT (crash_id, unit_nbr)) FILTER (tot_injry_cnt > 0 OR death_cnt > 0) AS casualty_units
FROM restrictions
JOIN units USING (crash_id, unit_nbr)
LEFT JOIN (SELECT DISTINCT crash_id, unit_nbr, true AS charged FROM charges)
  USING (crash_id, unit_nbr)
WHERE drvr_lic_restric_id IS NOT NULL
GROUP BY 1
