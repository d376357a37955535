SELECT permit_reference_number,
  min(CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END) AS first_event_time, max(CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END) AS last_event_time,
  count(DISTINCT event_reference) AS events, CAST(count(DISTINCT year * 100 + month) AS INTEGER) AS months,
  coalesce(bool_or(event_type = 'WORK_START'), false) AS started,
  coalesce(bool_or(coalesce(work_status_ref = 'completed' AND event_type = 'WORK_STOP', false)), false) AS completed,
  arg_max_null(work_status_ref, (CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END IS NOT NULL, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END, event_reference)) AS final_status
FROM permit_events WHERE permit_reference_number IS NOT NULL GROUP BY permit_reference_number
