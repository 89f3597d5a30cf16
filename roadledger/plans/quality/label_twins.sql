WITH stacked AS (
  SELECT 'units' AS table_name, * FROM units
  UNION ALL BY NAME SELECT 'primary_person' AS table_name, * FROM primary_person
  UNION ALL BY NAME SELECT 'endorsements' AS table_name, * FROM endorsements
  UNION ALL BY NAME SELECT 'restrictions' AS table_name, * FROM restrictions
), counted AS (
  SELECT table_name, column_name, label, count(*) AS label_rows
  FROM (SELECT * EXCLUDE (crash_id) FROM stacked)
  UNPIVOT (label FOR column_name IN (COLUMNS('_id$')))
  GROUP BY ALL
)
SELECT *, first(label) OVER twins AS usual_label, first(label_rows) OVER twins AS usual_rows
FROM counted
WINDOW twins AS (
  PARTITION BY column_name, regexp_replace(upper(label), '[^\pL\pN]', '', 'g')
  ORDER BY label_rows DESC, label
)
QUALIFY label <> usual_label
