month_events_en AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END AS _ts FROM permit_events
  WHERE year = 2025 AND month = 6 AND permit_reference_number IS NOT NULL
),
completed_list_en AS (
  SELECT event_type, event_time, permit_reference_number, promoter_organisation, promoter_swa_code, highway_authority, highway_authority_swa_code, work_category, works_location_type, proposed_start_date, proposed_end_date, actual_start_date_time, actual_end_date_time, collaborative_working, activity_type, is_traffic_sensitive, is_ttro_required, traffic_management_type_ref, street_name, road_category, usrn, work_status_ref FROM (
    SELECT *, row_number() OVER (PARTITION BY permit_reference_number ORDER BY _ts DESC NULLS LAST, event_reference DESC) AS _rn
    FROM month_events_en WHERE work_status_ref = 'completed' AND event_type = 'WORK_STOP'
  ) WHERE _rn = 1
),
in_progress_list_en AS (
  SELECT event_type, event_time, permit_reference_number, promoter_organisation, promoter_swa_code, highway_authority, highway_authority_swa_code, work_category, works_location_type, proposed_start_date, proposed_end_date, actual_start_date_time, actual_end_date_time, collaborative_working, activity_type, is_traffic_sensitive, is_ttro_required, traffic_management_type_ref, street_name, road_category, usrn, work_status_ref FROM (
    SELECT *, row_number() OVER (PARTITION BY permit_reference_number ORDER BY _ts DESC NULLS LAST, event_reference DESC) AS _rn
    FROM month_events_en e WHERE work_status_ref = 'in_progress' AND NOT EXISTS (
      SELECT 1 FROM month_events_en c
      WHERE c.permit_reference_number = e.permit_reference_number
        AND c.work_status_ref = 'completed' AND c.event_type = 'WORK_STOP')
  ) WHERE _rn = 1
),
completed_works_en AS (
  SELECT l.event_type, l.event_time, l.permit_reference_number, l.promoter_organisation, l.promoter_swa_code, l.highway_authority, l.highway_authority_swa_code, l.work_category, l.works_location_type, l.proposed_start_date, l.proposed_end_date, l.actual_start_date_time, l.actual_end_date_time, l.collaborative_working, l.activity_type, l.is_traffic_sensitive, l.is_ttro_required, l.traffic_management_type_ref, l.street_name, l.road_category, l.usrn, l.work_status_ref, d.geometry, lic.ofgem_electricity_licence, lic.ofgem_gas_licence, lic.ofcom_licence, lic.ofwat_licence,
    CAST(coalesce(d.uprn_count, 0) AS BIGINT) AS uprn_count, TIMESTAMP '2025-07-01 00:00:00' AS date_processed
  FROM completed_list_en l
  LEFT JOIN street_dim d ON d.usrn = CASE WHEN regexp_full_match(trim(l.usrn), '[0-9]+') THEN TRY_CAST(trim(l.usrn) AS BIGINT) END
  LEFT JOIN licences lic ON lic.code_int = TRY_CAST(ROUND(TRY_CAST(l.promoter_swa_code AS DECIMAL(38,18))) AS INTEGER)
),
in_progress_works_en AS (
  SELECT l.event_type, l.event_time, l.permit_reference_number, l.promoter_organisation, l.promoter_swa_code, l.highway_authority, l.highway_authority_swa_code, l.work_category, l.works_location_type, l.proposed_start_date, l.proposed_end_date, l.actual_start_date_time, l.actual_end_date_time, l.collaborative_working, l.activity_type, l.is_traffic_sensitive, l.is_ttro_required, l.traffic_management_type_ref, l.street_name, l.road_category, l.usrn, l.work_status_ref, d.geometry, lic.ofgem_electricity_licence, lic.ofgem_gas_licence, lic.ofcom_licence, lic.ofwat_licence,
    CAST(coalesce(d.uprn_count, 0) AS BIGINT) AS uprn_count, TIMESTAMP '2025-07-01 00:00:00' AS date_processed
  FROM in_progress_list_en l
  LEFT JOIN street_dim d ON d.usrn = CASE WHEN regexp_full_match(trim(l.usrn), '[0-9]+') THEN TRY_CAST(trim(l.usrn) AS BIGINT) END
  LEFT JOIN licences lic ON lic.code_int = TRY_CAST(ROUND(TRY_CAST(l.promoter_swa_code AS DECIMAL(38,18))) AS INTEGER)
),
month_events_lo AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END AS _ts FROM permit_events
  WHERE year = 2025 AND month = 6 AND permit_reference_number IS NOT NULL AND highway_authority IN ('TRANSPORT FOR LONDON (TFL)', 'CITY OF WESTMINSTER', 'CITY OF LONDON CORPORATION', 'ROYAL BOROUGH OF GREENWICH', 'ROYAL BOROUGH OF KENSINGTON AND CHELSEA', 'ROYAL BOROUGH OF KINGSTON UPON THAMES', 'LONDON BOROUGH OF BARKING AND DAGENHAM', 'LONDON BOROUGH OF BARNET', 'LONDON BOROUGH OF BEXLEY', 'LONDON BOROUGH OF BRENT', 'LONDON BOROUGH OF BROMLEY', 'LONDON BOROUGH OF CAMDEN', 'LONDON BOROUGH OF CROYDON', 'LONDON BOROUGH OF EALING', 'LONDON BOROUGH OF ENFIELD', 'LONDON BOROUGH OF HACKNEY', 'LONDON BOROUGH OF HAMMERSMITH & FULHAM', 'LONDON BOROUGH OF HARINGEY', 'LONDON BOROUGH OF HARROW', 'LONDON BOROUGH OF HAVERING', 'LONDON BOROUGH OF HILLINGDON', 'LONDON BOROUGH OF HOUNSLOW', 'LONDON BOROUGH OF ISLINGTON', 'LONDON BOROUGH OF LAMBETH', 'LONDON BOROUGH OF LEWISHAM', 'LONDON BOROUGH OF MERTON', 'LONDON BOROUGH OF NEWHAM', 'LONDON BOROUGH OF REDBRIDGE', 'LONDON BOROUGH OF RICHMOND UPON THAMES', 'LONDON BOROUGH OF SOUTHWARK', 'LONDON BOROUGH OF SUTTON', 'LONDON BOROUGH OF TOWER HAMLETS', 'LONDON BOROUGH OF WALTHAM FOREST', 'LONDON BOROUGH OF WANDSWORTH')
),
completed_list_lo AS (
  SELECT event_type, event_time, permit_reference_number, promoter_organisation, promoter_swa_code, highway_authority, highway_authority_swa_code, work_category, works_location_type, proposed_start_date, proposed_end_date, actual_start_date_time, actual_end_date_time, collaborative_working, activity_type, is_traffic_sensitive, is_ttro_required, traffic_management_type_ref, street_name, road_category, usrn, work_status_ref FROM (
    SELECT *, row_number() OVER (PARTITION BY permit_reference_number ORDER BY _ts DESC NULLS LAST, event_reference DESC) AS _rn
    FROM month_events_lo WHERE work_status_ref = 'completed' AND event_type = 'WORK_STOP'
  ) WHERE _rn = 1
),
in_progress_list_lo AS (
  SELECT event_type, event_time, permit_reference_number, promoter_organisation, promoter_swa_code, highway_authority, highway_authority_swa_code, work_category, works_location_type, proposed_start_date, proposed_end_date, actual_start_date_time, actual_end_date_time, collaborative_working, activity_type, is_traffic_sensitive, is_ttro_required, traffic_management_type_ref, street_name, road_category, usrn, work_status_ref FROM (
    SELECT *, row_number() OVER (PARTITION BY permit_reference_number ORDER BY _ts DESC NULLS LAST, event_reference DESC) AS _rn
    FROM month_events_lo e WHERE work_status_ref = 'in_progress' AND NOT EXISTS (
      SELECT 1 FROM month_events_lo c
      WHERE c.permit_reference_number = e.permit_reference_number
        AND c.work_status_ref = 'completed' AND c.event_type = 'WORK_STOP' AND c.highway_authority = e.highway_authority)
  ) WHERE _rn = 1
),
completed_works_lo AS (
  SELECT l.event_type, l.event_time, l.permit_reference_number, l.promoter_organisation, l.promoter_swa_code, l.highway_authority, l.highway_authority_swa_code, l.work_category, l.works_location_type, l.proposed_start_date, l.proposed_end_date, l.actual_start_date_time, l.actual_end_date_time, l.collaborative_working, l.activity_type, l.is_traffic_sensitive, l.is_ttro_required, l.traffic_management_type_ref, l.street_name, l.road_category, l.usrn, l.work_status_ref, d.geometry, lic.ofgem_electricity_licence, lic.ofgem_gas_licence, lic.ofcom_licence, lic.ofwat_licence,
    CAST(coalesce(d.uprn_count, 0) AS BIGINT) AS uprn_count, TIMESTAMP '2025-07-01 00:00:00' AS date_processed
  FROM completed_list_lo l
  LEFT JOIN street_dim d ON d.usrn = CASE WHEN regexp_full_match(trim(l.usrn), '[0-9]+') THEN TRY_CAST(trim(l.usrn) AS BIGINT) END
  LEFT JOIN licences lic ON lic.code_int = TRY_CAST(ROUND(TRY_CAST(l.promoter_swa_code AS DECIMAL(38,18))) AS INTEGER)
),
in_progress_works_lo AS (
  SELECT l.event_type, l.event_time, l.permit_reference_number, l.promoter_organisation, l.promoter_swa_code, l.highway_authority, l.highway_authority_swa_code, l.work_category, l.works_location_type, l.proposed_start_date, l.proposed_end_date, l.actual_start_date_time, l.actual_end_date_time, l.collaborative_working, l.activity_type, l.is_traffic_sensitive, l.is_ttro_required, l.traffic_management_type_ref, l.street_name, l.road_category, l.usrn, l.work_status_ref, d.geometry, lic.ofgem_electricity_licence, lic.ofgem_gas_licence, lic.ofcom_licence, lic.ofwat_licence,
    CAST(coalesce(d.uprn_count, 0) AS BIGINT) AS uprn_count, TIMESTAMP '2025-07-01 00:00:00' AS date_processed
  FROM in_progress_list_lo l
  LEFT JOIN street_dim d ON d.usrn = CASE WHEN regexp_full_match(trim(l.usrn), '[0-9]+') THEN TRY_CAST(trim(l.usrn) AS BIGINT) END
  LEFT JOIN licences lic ON lic.code_int = TRY_CAST(ROUND(TRY_CAST(l.promoter_swa_code AS DECIMAL(38,18))) AS INTEGER)
)
