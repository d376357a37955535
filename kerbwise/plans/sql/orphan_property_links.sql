SELECT identifier_2, count(*) AS links FROM property_links
WHERE identifier_2 IS NULL OR identifier_2 NOT IN (SELECT usrn FROM streets WHERE usrn IS NOT NULL)
GROUP BY identifier_2
