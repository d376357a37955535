WITH {{_register}},
{{_street_dim}},
{{_licences}},
completed_list AS (
  SELECT event_type, event_time, permit_reference_number, promoter_organisation, promoter_swa_code, highway_authority, highway_authority_swa_code, work_category, works_location_type, proposed_start_date, proposed_end_date, actual_start_date_time, actual_end_date_time, collaborative_working, activity_type, is_traffic_sensitive, is_ttro_required, traffic_management_type_ref, street_name, road_category, usrn, work_status_ref FROM (
    SELECT *, row_number() OVER (PARTITION BY permit_reference_number ORDER BY CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END DESC NULLS LAST, event_reference DESC) AS _rn
    FROM permit_events
    WHERE year = 2024 AND permit_reference_number IS NOT NULL AND work_status_ref = 'completed'
      AND event_type = 'WORK_STOP' AND activity_type = 'New service connection'
  ) WHERE _rn = 1
),
in_progress_list AS (SELECT * FROM completed_list WHERE false),
{{_enrich}}
SELECT * REPLACE (TIMESTAMP '2025-01-01 00:00:00' AS date_processed) FROM completed_works
