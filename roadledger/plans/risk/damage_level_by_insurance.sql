WITH rated AS (
  SELECT fin_resp_type_id, greatest(
    CASE WHEN veh_dmag_scl_1_id = 'NO DAMAGE' THEN 0
      ELSE TRY_CAST(regexp_extract(veh_dmag_scl_1_id, '^DAMAGED ([0-9])', 1) AS INT) END,
    CASE WHEN veh_dmag_scl_2_id = 'NO DAMAGE' THEN 0
      ELSE TRY_CAST(regexp_extract(veh_dmag_scl_2_id, '^DAMAGED ([0-9])', 1) AS INT) END
  ) AS level
  FROM units
)
SELECT fin_resp_type_id, count(*) AS rated_rows, avg(level) AS mean_level,
  quantile_disc(level, 0.5) AS median_level, avg((level > 4)::INT) AS severe_share
FROM rated
WHERE level IS NOT NULL
GROUP BY 1
