SELECT drvr_zip,
  count(DISTINCT (crash_id, unit_nbr)) AS unit_count,
  count(DISTINCT (crash_id, unit_nbr)) FILTER (
    list_has_any(
      [contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id],
      ['HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL']
    )
  ) / unit_count AS alcohol_share,
  count(DISTINCT (crash_id, unit_nbr)) FILTER (charge LIKE '%SPEED%') / unit_count
    AS speeding_share,
  count(DISTINCT (crash_id, unit_nbr)) FILTER (veh_hnr_fl = 'Y') / unit_count AS hit_and_run_share
FROM primary_person
JOIN units USING (crash_id, unit_nbr)
LEFT JOIN charges USING (crash_id, unit_nbr)
WHERE drvr_zip IS NOT NULL
GROUP BY 1
HAVING unit_count >= 20
