SELECT usrn, geometry, street_type, n_rows AS rows FROM (
  SELECT usrn, geometry, street_type, count(*) OVER (PARTITION BY usrn) AS n_rows,
    row_number() OVER (PARTITION BY usrn ORDER BY geometry IS NULL, geometry, street_type) AS _rn
  FROM streets) WHERE _rn = 1
