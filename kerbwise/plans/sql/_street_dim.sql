street_rows AS (
  SELECT usrn, min(geometry) AS geometry, count(*) AS n_rows FROM streets GROUP BY usrn
),
link_counts AS (
  SELECT identifier_2 AS usrn, count(correlation_id) AS links
  FROM property_links WHERE identifier_2 IS NOT NULL GROUP BY identifier_2
),
street_dim AS (
  SELECT s.usrn, s.geometry, CAST(coalesce(l.links * s.n_rows, 0) AS BIGINT) AS uprn_count
  FROM street_rows s LEFT JOIN link_counts l ON l.usrn = s.usrn
)
