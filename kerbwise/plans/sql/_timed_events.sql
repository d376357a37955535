timed AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END AS t FROM permit_events WHERE permit_reference_number IS NOT NULL
),
latest AS (
  SELECT * FROM timed QUALIFY row_number() OVER (PARTITION BY permit_reference_number ORDER BY t DESC NULLS LAST, event_reference DESC) = 1
)
