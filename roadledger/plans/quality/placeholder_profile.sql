WITH stacked AS (
  SELECT 'units' AS table_name, 1 AS n, * FROM units
  UNION ALL BY NAME SELECT 'primary_person' AS table_name, 1 AS n, * FROM primary_person
  UNION ALL BY NAME SELECT 'charges' AS table_name, 1 AS n, * FROM charges
  UNION ALL BY NAME SELECT 'damages' AS table_name, 1 AS n, * FROM damages
  UNION ALL BY NAME SELECT 'endorsements' AS table_name, 1 AS n, * FROM endorsements
  UNION ALL BY NAME SELECT 'restrictions' AS table_name, 1 AS n, * FROM restrictions
), cells AS (
  FROM (
    SELECT * EXCLUDE (crash_id, unit_nbr, prsn_nbr, tot_injry_cnt, death_cnt, crash_ts, received_ts)
    FROM stacked
  ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n))))
), text_columns AS (
  SELECT table_name, column_name
  FROM information_schema.columns
  WHERE data_type = 'VARCHAR' AND table_name IN
    ('units', 'primary_person', 'charges', 'damages', 'endorsements', 'restrictions')
)
SELECT table_name, column_name,
  count(n) AS row_count,
  count(n) FILTER (text IS NULL) AS null_rows,
  count(n) FILTER (
    regexp_full_match(text, 'NA|UNKNOWN|NOT REPORTED|Other|OTHER  ?\(EXPLAIN IN NARRATIVE\)')
  ) AS placeholder_rows,
  count(TRY_CAST(regexp_extract(text, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT)) AS integer_rows,
  count(n) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_rows
FROM text_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2
