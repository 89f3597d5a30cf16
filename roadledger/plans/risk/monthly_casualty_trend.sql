WITH dated AS (
  SELECT *, min(crash_ts) OVER (PARTITION BY crash_id) AS first_ts
  FROM units WHERE crash_id IS NOT NULL
), months AS (
  SELECT date_trunc('month', make_timestamp(epoch_us(first_ts)))::DATE AS month_start,
    count(DISTINCT crash_id) AS crashes,
    coalesce(sum(tot_injry_cnt), 0)::BIGINT AS injuries,
    coalesce(sum(death_cnt), 0)::BIGINT AS deaths
  FROM dated WHERE first_ts IS NOT NULL
  GROUP BY 1
)
SELECT *,
  (
    SELECT sum(deaths)::BIGINT FROM months e
    WHERE date_diff('month', e.month_start, m.month_start) BETWEEN 0 AND 11
  ) AS deaths_12_months,
  (
    SELECT crashes FROM months e WHERE date_diff('month', e.month_start, m.month_start) = 12
  ) AS crashes_year_before
FROM months m
