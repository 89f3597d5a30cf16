WITH people AS (
  SELECT
    first(prsn_injry_sev_id ORDER BY received_ts, prsn_injry_sev_id) AS first_severity,
    last(prsn_injry_sev_id ORDER BY received_ts, prsn_injry_sev_id) AS last_severity,
    (epoch_us(max(received_ts)) - epoch_us(min(received_ts))) / 86400e6 AS days
  FROM primary_person
  WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND prsn_nbr IS NOT NULL
    AND received_ts IS NOT NULL AND prsn_injry_sev_id IS NOT NULL
  GROUP BY crash_id, unit_nbr, prsn_nbr
)
SELECT first_severity, last_severity, count(*) AS people, avg(days) AS mean_days,
  max(days) AS max_days
FROM people
WHERE first_severity <> last_severity AND days > 0
GROUP BY 1, 2
