WITH makes AS (
  SELECT veh_make_id,
    coalesce(sum(tot_injry_cnt), 0)::BIGINT AS injuries,
    coalesce(sum(death_cnt), 0)::BIGINT AS deaths,
    injuries + deaths AS casualties
  FROM units
  WHERE veh_make_id NOT IN ('NA', 'OTHER (EXPLAIN IN NARRATIVE)')
  GROUP BY 1
)
SELECT *, row_number() OVER ranking AS place,
  sum(casualties) OVER ranking / nullif(sum(casualties) OVER (), 0) AS cumulative_share
FROM makes
WINDOW ranking AS (ORDER BY casualties DESC, veh_make_id)
