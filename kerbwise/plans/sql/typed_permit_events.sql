SELECT version,
  event_reference,
  event_type,
  CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END AS event_time,
  object_type,
  object_reference,
  work_reference_number,
  work_category,
  work_category_ref,
  work_status,
  work_status_ref,
  activity_type,
  permit_reference_number,
  permit_status,
  permit_conditions,
  collaborative_working,
  collaboration_type,
  collaboration_type_ref,
  promoter_swa_code,
  promoter_organisation,
  highway_authority,
  highway_authority_swa_code,
  works_location_coordinates,
  works_location_type,
  town,
  street_name,
  CASE WHEN regexp_full_match(trim(usrn), '[0-9]+') THEN TRY_CAST(trim(usrn) AS BIGINT) END AS usrn,
  road_category,
  area_name,
  traffic_management_type,
  traffic_management_type_ref,
  current_traffic_management_type,
  current_traffic_management_type_ref,
  CASE WHEN regexp_full_match(current_traffic_management_update_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(current_traffic_management_update_date, 'Z', '') AS TIMESTAMP) END AS current_traffic_management_update_date,
  CASE WHEN regexp_full_match(proposed_start_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(proposed_start_date AS DATE) END AS proposed_start_date,
  CASE WHEN regexp_full_match(proposed_start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(proposed_start_time, 'Z', '') AS TIMESTAMP) END AS proposed_start_time,
  CASE WHEN regexp_full_match(proposed_end_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(proposed_end_date AS DATE) END AS proposed_end_date,
  CASE WHEN regexp_full_match(proposed_end_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(proposed_end_time, 'Z', '') AS TIMESTAMP) END AS proposed_end_time,
  CASE WHEN regexp_full_match(actual_start_date_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(actual_start_date_time, 'Z', '') AS TIMESTAMP) END AS actual_start_date_time,
  CASE WHEN regexp_full_match(actual_end_date_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(actual_end_date_time, 'Z', '') AS TIMESTAMP) END AS actual_end_date_time,
  CASE lower(trim(is_ttro_required)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_ttro_required,
  CASE lower(trim(is_covid_19_response)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_covid_19_response,
  CASE lower(trim(is_traffic_sensitive)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_traffic_sensitive,
  CASE lower(trim(is_deemed)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_deemed,
  close_footway,
  close_footway_ref,
  year,
  month
FROM permit_events
