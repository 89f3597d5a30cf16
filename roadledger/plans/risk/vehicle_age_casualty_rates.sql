WITH aged AS (
  SELECT *, year(make_timestamp(epoch_us(crash_ts)))
    - TRY_CAST(regexp_extract(veh_mod_year, '^[+-]?[0-9]+$') AS INT) AS age
  FROM units
)
SELECT CASE WHEN age BETWEEN -1 AND 99 THEN (greatest(age, 0) // 5 * 5)::INT END AS age_band,
  count(*) AS unit_rows,
  coalesce(sum(tot_injry_cnt), 0)::BIGINT AS injuries,
  coalesce(sum(death_cnt), 0)::BIGINT AS deaths,
  (injuries + deaths) / unit_rows AS casualty_rate
FROM aged
GROUP BY 1
