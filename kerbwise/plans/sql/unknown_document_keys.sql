SELECT archive_path, key_name, count(*) AS documents FROM (
  SELECT DISTINCT archive_path, member_name, unnest(list_concat(json_keys(body),
    CASE WHEN json_type(body, '$.object_data') = 'OBJECT' THEN json_keys(body, '$.object_data') ELSE [] END)) AS key_name
  FROM permit_event_json WHERE (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
) WHERE NOT list_contains(['version', 'event_reference', 'event_type', 'event_time', 'object_type', 'object_reference', 'work_reference_number', 'work_category', 'work_category_ref', 'work_status', 'work_status_ref', 'activity_type', 'permit_reference_number', 'permit_status', 'permit_conditions', 'collaborative_working', 'collaboration_type', 'collaboration_type_ref', 'promoter_swa_code', 'promoter_organisation', 'highway_authority', 'highway_authority_swa_code', 'works_location_coordinates', 'works_location_type', 'town', 'street_name', 'usrn', 'road_category', 'area_name', 'traffic_management_type', 'traffic_management_type_ref', 'current_traffic_management_type', 'current_traffic_management_type_ref', 'current_traffic_management_update_date', 'proposed_start_date', 'proposed_start_time', 'proposed_end_date', 'proposed_end_time', 'actual_start_date_time', 'actual_end_date_time', 'is_ttro_required', 'is_covid_19_response', 'is_traffic_sensitive', 'is_deemed', 'close_footway', 'close_footway_ref', 'object_data'], key_name) GROUP BY archive_path, key_name
