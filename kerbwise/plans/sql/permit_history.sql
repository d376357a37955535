WITH {{_timed_events}},
moments AS (
  SELECT *, concat_ws('|', coalesce('=' || work_status_ref, '-'), coalesce('=' || permit_status, '-'), coalesce('=' || work_category, '-'),
    coalesce('=' || traffic_management_type_ref, '-'), coalesce('=' || proposed_start_date, '-'), coalesce('=' || proposed_end_date, '-')) AS state
  FROM timed WHERE t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY permit_reference_number, t ORDER BY event_reference DESC) = 1
),
changes AS (
  SELECT *, CAST(state IS DISTINCT FROM lag(state) OVER (PARTITION BY permit_reference_number ORDER BY t) AS INTEGER) AS changed FROM moments
),
versions AS (
  SELECT *, sum(changed) OVER (PARTITION BY permit_reference_number ORDER BY t) AS version_number FROM changes
)
SELECT permit_reference_number, min(t) AS valid_from,
  lead(min(t)) OVER (PARTITION BY permit_reference_number ORDER BY min(t)) AS valid_to,
  work_status_ref, permit_status, work_category, traffic_management_type_ref, proposed_start_date, proposed_end_date, count(*) AS events
FROM versions
GROUP BY permit_reference_number, version_number, work_status_ref, permit_status, work_category, traffic_management_type_ref, proposed_start_date, proposed_end_date
