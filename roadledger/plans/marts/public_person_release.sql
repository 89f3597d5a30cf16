WITH people AS (
  SELECT *, nullif(regexp_extract(drvr_zip, '^([0-9]{3})[0-9]{2}', 1), '') AS area,
    TRY_CAST(regexp_extract(prsn_age, '^[0-9]{1,3}$') AS INT) AS age,
    CASE WHEN age <= 119 THEN age - age % 10 END AS band
  FROM primary_person
  WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND prsn_nbr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY crash_id, unit_nbr, prsn_nbr ORDER BY
    received_ts DESC NULLS LAST, prsn_type_id DESC NULLS LAST, prsn_gndr_id DESC NULLS LAST,
    prsn_injry_sev_id DESC NULLS LAST, prsn_airbag_id DESC NULLS LAST,
    prsn_ethnicity_id DESC NULLS LAST, drvr_lic_type_id DESC NULLS LAST,
    drvr_lic_state_id DESC NULLS LAST, drvr_zip DESC NULLS LAST, prsn_age DESC NULLS LAST,
    prsn_rest_id DESC NULLS LAST
  ) = 1
), unblurred AS (
  SELECT *, count(*) OVER (PARTITION BY area, band, prsn_gndr_id, prsn_ethnicity_id) >= 5 AS at_0
  FROM people
), without_area AS (
  SELECT *, at_0 OR count(*) OVER (PARTITION BY at_0, band, prsn_gndr_id, prsn_ethnicity_id) >= 5
    AS at_1
  FROM unblurred
), without_ethnicity AS (
  SELECT *, at_1 OR count(*) OVER (PARTITION BY at_1, band, prsn_gndr_id) >= 5 AS at_2
  FROM without_area
)
SELECT CASE WHEN at_0 THEN area END AS zip_area, CASE WHEN at_2 THEN band END AS age_band,
  prsn_gndr_id, CASE WHEN at_1 THEN prsn_ethnicity_id END AS prsn_ethnicity_id,
  3 - at_0::INT - at_1::INT - at_2::INT AS blur_level,
  prsn_type_id, prsn_injry_sev_id, prsn_airbag_id, prsn_rest_id
FROM without_ethnicity
QUALIFY at_2 OR count(*) OVER (PARTITION BY at_2, prsn_gndr_id) >= 5
