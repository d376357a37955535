completed_works AS (
  SELECT l.event_type, l.event_time, l.permit_reference_number, l.promoter_organisation, l.promoter_swa_code, l.highway_authority, l.highway_authority_swa_code, l.work_category, l.works_location_type, l.proposed_start_date, l.proposed_end_date, l.actual_start_date_time, l.actual_end_date_time, l.collaborative_working, l.activity_type, l.is_traffic_sensitive, l.is_ttro_required, l.traffic_management_type_ref, l.street_name, l.road_category, l.usrn, l.work_status_ref, d.geometry, lic.ofgem_electricity_licence, lic.ofgem_gas_licence, lic.ofcom_licence, lic.ofwat_licence,
    CAST(coalesce(d.uprn_count, 0) AS BIGINT) AS uprn_count, TIMESTAMP '2025-07-01 00:00:00' AS date_processed
  FROM completed_list l
  LEFT JOIN street_dim d ON d.usrn = CASE WHEN regexp_full_match(trim(l.usrn), '[0-9]+') THEN TRY_CAST(trim(l.usrn) AS BIGINT) END
  LEFT JOIN licences lic ON lic.code_int = TRY_CAST(ROUND(TRY_CAST(l.promoter_swa_code AS DECIMAL(38,18))) AS INTEGER)
),
in_progress_works AS (
  SELECT l.event_type, l.event_time, l.permit_reference_number, l.promoter_organisation, l.promoter_swa_code, l.highway_authority, l.highway_authority_swa_code, l.work_category, l.works_location_type, l.proposed_start_date, l.proposed_end_date, l.actual_start_date_time, l.actual_end_date_time, l.collaborative_working, l.activity_type, l.is_traffic_sensitive, l.is_ttro_required, l.traffic_management_type_ref, l.street_name, l.road_category, l.usrn, l.work_status_ref, d.geometry, lic.ofgem_electricity_licence, lic.ofgem_gas_licence, lic.ofcom_licence, lic.ofwat_licence,
    CAST(coalesce(d.uprn_count, 0) AS BIGINT) AS uprn_count, TIMESTAMP '2025-07-01 00:00:00' AS date_processed
  FROM in_progress_list l
  LEFT JOIN street_dim d ON d.usrn = CASE WHEN regexp_full_match(trim(l.usrn), '[0-9]+') THEN TRY_CAST(trim(l.usrn) AS BIGINT) END
  LEFT JOIN licences lic ON lic.code_int = TRY_CAST(ROUND(TRY_CAST(l.promoter_swa_code AS DECIMAL(38,18))) AS INTEGER)
)
