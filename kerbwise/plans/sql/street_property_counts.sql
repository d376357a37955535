SELECT s.usrn, l.links * s.n_rows AS uprn_count
FROM (SELECT usrn, count(*) AS n_rows FROM streets GROUP BY usrn) s
JOIN (SELECT identifier_2 AS usrn, count(correlation_id) AS links FROM property_links
      WHERE identifier_2 IS NOT NULL GROUP BY identifier_2) l ON l.usrn = s.usrn
