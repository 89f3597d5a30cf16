SELECT count(*) AS value FROM units
