WITH stated AS (
  SELECT crash_id, unnest([contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id]) AS factor
  FROM units WHERE crash_id IS NOT NULL
), counted AS (
  SELECT factor,
    count(DISTINCT crash_id) AS crashes,
    count(DISTINCT crash_id) FILTER (
      crash_id IN (SELECT crash_id FROM units WHERE death_cnt > 0)
    ) AS fatal_crashes
  FROM stated WHERE factor NOT IN ('NA', 'NONE')
  GROUP BY 1
)
SELECT *, fatal_crashes / crashes AS fatal_share, rank() OVER (ORDER BY crashes DESC) AS place
FROM counted
