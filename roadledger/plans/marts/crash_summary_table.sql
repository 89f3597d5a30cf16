WITH u AS (
  SELECT crash_id, count(*) AS n, sum(tot_injry_cnt) AS injuries, sum(death_cnt) AS deaths,
    bool_or(veh_hnr_fl = 'Y') AS hit_and_run,
    bool_or(list_has_any(
      [contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id],
      ['HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL']
    )) AS alcohol
  FROM units GROUP BY 1
), p AS (
  SELECT crash_id, count(*) AS n FROM primary_person GROUP BY 1
), c AS (
  SELECT crash_id, count(*) AS n, bool_or(charge LIKE '%SPEED%') AS speeding FROM charges GROUP BY 1
), d AS (
  SELECT crash_id, count(*) AS n FROM damages GROUP BY 1
)
SELECT crash_id,
  coalesce(u.n, 0) AS unit_rows, coalesce(p.n, 0) AS person_rows,
  coalesce(c.n, 0) AS charge_rows, coalesce(d.n, 0) AS damage_rows,
  coalesce(injuries, 0)::BIGINT AS injuries, coalesce(deaths, 0)::BIGINT AS deaths,
  hit_and_run IS TRUE AS hit_and_run, alcohol IS TRUE AS alcohol, speeding IS TRUE AS speeding
FROM u FULL JOIN p USING (crash_id) FULL JOIN c USING (crash_id) FULL JOIN d USING (crash_id)
WHERE crash_id IS NOT NULL
