SELECT year, month, highway_authority, count(*) AS connections FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month, permit_reference_number ORDER BY CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END DESC NULLS LAST, event_reference DESC) AS _rn
  FROM permit_events
  WHERE permit_reference_number IS NOT NULL AND work_status_ref = 'completed' AND event_type = 'WORK_STOP'
    AND activity_type = 'New service connection'
) WHERE _rn = 1 GROUP BY year, month, highway_authority
