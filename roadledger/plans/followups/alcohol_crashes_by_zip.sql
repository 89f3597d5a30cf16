SELECT drvr_zip,
  count(DISTINCT crash_id) AS crashes,
  count(DISTINCT crash_id) FILTER (
    list_has_any(
      [contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id],
      ['HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL']
    )
  ) AS alcohol_crashes,
  alcohol_crashes / crashes AS alcohol_share
FROM primary_person JOIN units USING (crash_id, unit_nbr)
WHERE prsn_type_id LIKE 'DRIVER%' AND drvr_zip IS NOT NULL
GROUP BY 1
