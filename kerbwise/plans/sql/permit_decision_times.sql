WITH {{_timed_events}},
submissions AS (
  SELECT * FROM timed WHERE t IS NOT NULL AND event_type = 'PERMIT_SUBMITTED'
  QUALIFY row_number() OVER (PARTITION BY permit_reference_number ORDER BY t, event_reference) = 1
),
grants AS (
  SELECT g.permit_reference_number, g.t, g.is_deemed FROM timed g JOIN submissions s USING (permit_reference_number)
  WHERE g.event_type = 'PERMIT_GRANTED' AND g.t >= s.t
  QUALIFY row_number() OVER (PARTITION BY permit_reference_number ORDER BY g.t, g.event_reference) = 1
)
SELECT TRY_CAST(ROUND(TRY_CAST(s.highway_authority_swa_code AS DECIMAL(38,18))) AS INTEGER) AS authority_code,
  CAST(year(s.t) AS INTEGER) AS year, CAST(month(s.t) AS INTEGER) AS month,
  count(*) AS submitted, count(g.t) AS granted,
  count(*) FILTER (WHERE regexp_full_match(g.is_deemed, '(?i)\s*yes\s*')) AS deemed,
  median(date_diff('microsecond', s.t, g.t) / 3600000000.0) AS median_hours
FROM submissions s LEFT JOIN grants g USING (permit_reference_number)
GROUP BY ALL
