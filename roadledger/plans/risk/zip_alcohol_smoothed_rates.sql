WITH zips AS (
  SELECT drvr_zip,
    count(DISTINCT (crash_id, unit_nbr)) AS n,
    count(DISTINCT (crash_id, unit_nbr)) FILTER (
      list_has_any(
        [contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id],
        ['HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL']
      )
    ) AS k
  FROM primary_person JOIN units USING (crash_id, unit_nbr)
  WHERE drvr_zip IS NOT NULL
  GROUP BY 1
), with_mean AS (
  SELECT *, sum(k) OVER () / sum(n) OVER () AS m FROM zips
), with_spread AS (
  SELECT *, sum(n * (k / n - m) ** 2 - m * (1 - m)) OVER () / sum(n) OVER () AS v FROM with_mean
)
SELECT drvr_zip, n AS unit_count, k AS alcohol_units,
  m + CASE WHEN v > 0 THEN v / (v + m * (1 - m) / n) ELSE 0 END * (k / n - m) AS smoothed_rate
FROM with_spread
