SELECT usrn, count(DISTINCT event_reference) AS events, count(DISTINCT permit_reference_number) AS permits
FROM permit_events
WHERE CASE WHEN regexp_full_match(trim(usrn), '[0-9]+') THEN TRY_CAST(trim(usrn) AS BIGINT) END IS NULL OR CASE WHEN regexp_full_match(trim(usrn), '[0-9]+') THEN TRY_CAST(trim(usrn) AS BIGINT) END NOT IN (SELECT usrn FROM streets WHERE usrn IS NOT NULL)
GROUP BY usrn
