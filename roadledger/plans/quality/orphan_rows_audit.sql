WITH dependent AS (
  SELECT 'primary_person' AS table_name, crash_id, unit_nbr FROM primary_person
  UNION ALL SELECT 'charges', crash_id, unit_nbr FROM charges
  UNION ALL SELECT 'damages', crash_id, 0 FROM damages
  UNION ALL SELECT 'endorsements', crash_id, unit_nbr FROM endorsements
  UNION ALL SELECT 'restrictions', crash_id, unit_nbr FROM restrictions
), judged AS (
  SELECT table_name, CASE
    WHEN crash_id IS NULL OR unit_nbr IS NULL THEN 'null key'
    WHEN NOT EXISTS (SELECT 1 FROM units u WHERE u.crash_id = d.crash_id) THEN 'unknown crash'
    WHEN table_name <> 'damages' AND NOT EXISTS (
      SELECT 1 FROM units u WHERE u.crash_id = d.crash_id AND u.unit_nbr = d.unit_nbr
    ) THEN 'unknown unit'
    ELSE 'matched'
  END AS fate
  FROM dependent d
), names AS (
  SELECT unnest(['primary_person', 'charges', 'damages', 'endorsements', 'restrictions'])
    AS table_name
)
SELECT table_name,
  count(*) FILTER (fate = 'null key') AS null_key_rows,
  count(*) FILTER (fate = 'unknown crash') AS unknown_crash_rows,
  count(*) FILTER (fate = 'unknown unit') AS unknown_unit_rows,
  count(*) FILTER (fate = 'matched') AS matched_rows
FROM names LEFT JOIN judged USING (table_name)
GROUP BY 1
