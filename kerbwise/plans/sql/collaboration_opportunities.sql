WITH state AS (SELECT version, event_reference, event_type, event_time, object_type, object_reference, work_reference_number, work_category, work_category_ref, work_status, work_status_ref, activity_type, permit_reference_number, permit_status, permit_conditions, collaborative_working, collaboration_type, collaboration_type_ref, promoter_swa_code, promoter_organisation, highway_authority, highway_authority_swa_code, works_location_coordinates, works_location_type, town, street_name, usrn, road_category, area_name, traffic_management_type, traffic_management_type_ref, current_traffic_management_type, current_traffic_management_type_ref, current_traffic_management_update_date, proposed_start_date, proposed_start_time, proposed_end_date, proposed_end_time, actual_start_date_time, actual_end_date_time, is_ttro_required, is_covid_19_response, is_traffic_sensitive, is_deemed, close_footway, close_footway_ref, year, month, events FROM (
  SELECT *, row_number() OVER (PARTITION BY permit_reference_number ORDER BY CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END DESC NULLS LAST, event_reference DESC) AS _rn,
    count(DISTINCT event_reference) OVER (PARTITION BY permit_reference_number) AS events
  FROM permit_events WHERE permit_reference_number IS NOT NULL
) WHERE _rn = 1),
periods AS (
  SELECT CASE WHEN regexp_full_match(trim(usrn), '[0-9]+') THEN TRY_CAST(trim(usrn) AS BIGINT) END AS usrn, permit_reference_number AS permit, TRY_CAST(ROUND(TRY_CAST(promoter_swa_code AS DECIMAL(38,18))) AS INTEGER) AS promoter,
    CASE WHEN regexp_full_match(proposed_start_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(proposed_start_date AS DATE) END AS s, CASE WHEN regexp_full_match(proposed_end_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(proposed_end_date AS DATE) END AS e FROM state
),
ok AS (SELECT * FROM periods WHERE usrn IS NOT NULL AND promoter IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND e >= s)
SELECT a.usrn, a.permit AS permit_a, b.permit AS permit_b, a.promoter AS promoter_a, b.promoter AS promoter_b,
  CAST(least(a.e, b.e) - greatest(a.s, b.s) + 1 AS INTEGER) AS overlap_days
FROM ok a JOIN ok b ON a.usrn = b.usrn AND a.permit < b.permit AND a.promoter <> b.promoter
WHERE greatest(a.s, b.s) <= least(a.e, b.e)
