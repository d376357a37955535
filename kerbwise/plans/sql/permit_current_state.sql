SELECT version, event_reference, event_type, event_time, object_type, object_reference, work_reference_number, work_category, work_category_ref, work_status, work_status_ref, activity_type, permit_reference_number, permit_status, permit_conditions, collaborative_working, collaboration_type, collaboration_type_ref, promoter_swa_code, promoter_organisation, highway_authority, highway_authority_swa_code, works_location_coordinates, works_location_type, town, street_name, usrn, road_category, area_name, traffic_management_type, traffic_management_type_ref, current_traffic_management_type, current_traffic_management_type_ref, current_traffic_management_update_date, proposed_start_date, proposed_start_time, proposed_end_date, proposed_end_time, actual_start_date_time, actual_end_date_time, is_ttro_required, is_covid_19_response, is_traffic_sensitive, is_deemed, close_footway, close_footway_ref, year, month, events FROM (
  SELECT *, row_number() OVER (PARTITION BY permit_reference_number ORDER BY CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END DESC NULLS LAST, event_reference DESC) AS _rn,
    count(DISTINCT event_reference) OVER (PARTITION BY permit_reference_number) AS events
  FROM permit_events WHERE permit_reference_number IS NOT NULL
) WHERE _rn = 1
