WITH repeated AS (
  SELECT crash_id, unit_nbr, count(*) AS row_count FROM units GROUP BY 1, 2 HAVING count(*) > 1
), filings AS (
  SELECT DISTINCT * EXCLUDE (received_ts) FROM units SEMI JOIN repeated USING (crash_id, unit_nbr)
), disputed AS (
  SELECT crash_id, unit_nbr, name
  FROM (SELECT crash_id, unit_nbr, COLUMNS(* EXCLUDE (crash_id, unit_nbr))::VARCHAR FROM filings)
  UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (crash_id, unit_nbr))))
  GROUP BY ALL
  HAVING count(DISTINCT [text]) > 1
)
SELECT *,
  (
    SELECT count(*) FROM filings f WHERE f.crash_id = r.crash_id AND f.unit_nbr = r.unit_nbr
  ) AS versions,
  (
    SELECT coalesce(list(name ORDER BY name), [])
    FROM disputed d WHERE d.crash_id = r.crash_id AND d.unit_nbr = r.unit_nbr
  ) AS differing_columns
FROM repeated r
WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
