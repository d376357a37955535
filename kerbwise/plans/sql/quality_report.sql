WITH {{_register}},
{{_street_dim}},
{{_licences}},
{{_profile}},
{{_network}},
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
),
permits_en AS (SELECT * FROM in_progress_list_en UNION ALL SELECT * FROM completed_list_en),
scored_en AS (
  SELECT p.usrn, p.street_name, p.highway_authority, p.highway_authority_swa_code,
    CAST(coalesce(d.uprn_count, 0) AS BIGINT) AS uprn_count, d.geometry,
    CAST((CASE WHEN p.work_category = 'Major' THEN 5.0
          WHEN p.work_category IN ('Immediate - urgent', 'Immediate - emergency') THEN 4.0
          WHEN p.work_category IN ('Standard', 'HS2 (Highway)') THEN 2.0
          WHEN p.work_category = 'Minor' THEN 1.0 ELSE 0.0 END
     + CASE WHEN p.is_ttro_required = 'Yes' THEN 0.5 ELSE 0.0 END
     + CASE WHEN p.is_traffic_sensitive = 'Yes' THEN 0.5 ELSE 0.0 END
     + CASE WHEN p.traffic_management_type_ref IS NULL THEN 0.5
          WHEN p.traffic_management_type_ref IN ('road_closure', 'contra_flow', 'lane_closure', 'convoy_workings', 'multi_way_signals', 'two_way_signals') THEN 2.0
          WHEN p.traffic_management_type_ref IN ('give_and_take', 'stop_go_boards', 'priority_working') THEN 1.0
          WHEN p.traffic_management_type_ref = 'some_carriageway_incursion' THEN 0.5 ELSE 0.0 END
     + CASE WHEN coalesce(d.uprn_count, 0) <= 5 THEN 0.2 WHEN coalesce(d.uprn_count, 0) <= 10 THEN 0.4
          WHEN coalesce(d.uprn_count, 0) <= 25 THEN 0.6 WHEN coalesce(d.uprn_count, 0) <= 50 THEN 0.8
          WHEN coalesce(d.uprn_count, 0) <= 100 THEN 1.0 WHEN coalesce(d.uprn_count, 0) <= 200 THEN 1.2
          WHEN coalesce(d.uprn_count, 0) <= 500 THEN 1.4 ELSE 1.6 END) AS DECIMAL(10, 1)) AS score
  FROM permits_en p LEFT JOIN street_dim d ON d.usrn = CASE WHEN regexp_full_match(trim(p.usrn), '[0-9]+') THEN TRY_CAST(trim(p.usrn) AS BIGINT) END
),
raw_scores_en AS (
  SELECT usrn, street_name, highway_authority, lower(highway_authority_swa_code) AS highway_authority_swa_code,
    uprn_count, geometry, CAST(sum(score) AS DOUBLE) AS total_impact_level
  FROM scored_en GROUP BY usrn, street_name, highway_authority, highway_authority_swa_code, uprn_count, geometry
),
scores_en AS (
  SELECT r.usrn, r.street_name, r.highway_authority, r.highway_authority_swa_code, r.uprn_count, r.geometry,
    r.total_impact_level, n.total_road_length, n.traffic_flow_2023, n.traffic_density, n.network_importance_factor,
    r.total_impact_level * (1.0 + n.network_importance_factor) AS weighted_impact_level,
    TIMESTAMP '2025-07-01 00:00:00' AS date_processed
  FROM raw_scores_en r LEFT JOIN (
    SELECT * FROM network QUALIFY row_number() OVER (PARTITION BY swa_code ORDER BY traffic_density DESC NULLS LAST,
      network_importance_factor DESC NULLS LAST, total_road_length DESC NULLS LAST, traffic_flow_2023 DESC NULLS LAST) = 1
  ) n ON n.swa_code = r.highway_authority_swa_code
),
permits_lo AS (SELECT * FROM in_progress_list_lo UNION ALL SELECT * FROM completed_list_lo),
scored_lo AS (
  SELECT p.usrn, p.street_name, p.highway_authority, p.highway_authority_swa_code,
    CAST(coalesce(d.uprn_count, 0) AS BIGINT) AS uprn_count, d.geometry,
    CAST((CASE WHEN p.work_category = 'Major' THEN 5.0
          WHEN p.work_category IN ('Immediate - urgent', 'Immediate - emergency') THEN 4.0
          WHEN p.work_category IN ('Standard', 'HS2 (Highway)') THEN 2.0
          WHEN p.work_category = 'Minor' THEN 1.0 ELSE 0.0 END
     + CASE WHEN p.is_ttro_required = 'Yes' THEN 0.5 ELSE 0.0 END
     + CASE WHEN p.is_traffic_sensitive = 'Yes' THEN 0.5 ELSE 0.0 END
     + CASE WHEN p.traffic_management_type_ref IS NULL THEN 0.5
          WHEN p.traffic_management_type_ref IN ('road_closure', 'contra_flow', 'lane_closure', 'convoy_workings', 'multi_way_signals', 'two_way_signals') THEN 2.0
          WHEN p.traffic_management_type_ref IN ('give_and_take', 'stop_go_boards', 'priority_working') THEN 1.0
          WHEN p.traffic_management_type_ref = 'some_carriageway_incursion' THEN 0.5 ELSE 0.0 END
     + CASE WHEN coalesce(d.uprn_count, 0) <= 5 THEN 0.2 WHEN coalesce(d.uprn_count, 0) <= 10 THEN 0.4
          WHEN coalesce(d.uprn_count, 0) <= 25 THEN 0.6 WHEN coalesce(d.uprn_count, 0) <= 50 THEN 0.8
          WHEN coalesce(d.uprn_count, 0) <= 100 THEN 1.0 WHEN coalesce(d.uprn_count, 0) <= 200 THEN 1.2
          WHEN coalesce(d.uprn_count, 0) <= 500 THEN 1.4 ELSE 1.6 END) AS DECIMAL(10, 1)) AS score
  FROM permits_lo p LEFT JOIN street_dim d ON d.usrn = CASE WHEN regexp_full_match(trim(p.usrn), '[0-9]+') THEN TRY_CAST(trim(p.usrn) AS BIGINT) END
),
raw_scores_lo AS (
  SELECT usrn, street_name, highway_authority, lower(highway_authority_swa_code) AS highway_authority_swa_code,
    uprn_count, geometry, CAST(sum(score) AS DOUBLE) AS total_impact_level
  FROM scored_lo GROUP BY usrn, street_name, highway_authority, highway_authority_swa_code, uprn_count, geometry
),
scores_lo AS (
  SELECT r.usrn, r.street_name, r.highway_authority, r.highway_authority_swa_code, r.uprn_count, r.geometry,
    r.total_impact_level, n.total_road_length, n.traffic_flow_2023, n.traffic_density, n.network_importance_factor,
    r.total_impact_level * (1.0 + n.network_importance_factor) AS weighted_impact_level,
    TIMESTAMP '2025-07-01 00:00:00' AS date_processed
  FROM raw_scores_lo r LEFT JOIN (
    SELECT * FROM network QUALIFY row_number() OVER (PARTITION BY swa_code ORDER BY traffic_density DESC NULLS LAST,
      network_importance_factor DESC NULLS LAST, total_road_length DESC NULLS LAST, traffic_flow_2023 DESC NULLS LAST) = 1
  ) n ON n.swa_code = r.highway_authority_swa_code
)
SELECT check_name, table_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
SELECT 'unique_permit' AS check_name, 'completed_works_england' AS table_name, (SELECT count(*) FROM (SELECT permit_reference_number FROM completed_works_en WHERE permit_reference_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null_permit', 'completed_works_england', count(*) FILTER (WHERE permit_reference_number IS NULL) FROM completed_works_en
UNION ALL
SELECT 'not_null_uprn_count', 'completed_works_england', count(*) FILTER (WHERE uprn_count IS NULL) FROM completed_works_en
UNION ALL
SELECT 'unique_permit' AS check_name, 'in_progress_works_england' AS table_name, (SELECT count(*) FROM (SELECT permit_reference_number FROM in_progress_works_en WHERE permit_reference_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null_permit', 'in_progress_works_england', count(*) FILTER (WHERE permit_reference_number IS NULL) FROM in_progress_works_en
UNION ALL
SELECT 'not_null_uprn_count', 'in_progress_works_england', count(*) FILTER (WHERE uprn_count IS NULL) FROM in_progress_works_en
UNION ALL
SELECT 'unique_permit' AS check_name, 'completed_works_london' AS table_name, (SELECT count(*) FROM (SELECT permit_reference_number FROM completed_works_lo WHERE permit_reference_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null_permit', 'completed_works_london', count(*) FILTER (WHERE permit_reference_number IS NULL) FROM completed_works_lo
UNION ALL
SELECT 'not_null_uprn_count', 'completed_works_london', count(*) FILTER (WHERE uprn_count IS NULL) FROM completed_works_lo
UNION ALL
SELECT 'unique_permit' AS check_name, 'in_progress_works_london' AS table_name, (SELECT count(*) FROM (SELECT permit_reference_number FROM in_progress_works_lo WHERE permit_reference_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null_permit', 'in_progress_works_london', count(*) FILTER (WHERE permit_reference_number IS NULL) FROM in_progress_works_lo
UNION ALL
SELECT 'not_null_uprn_count', 'in_progress_works_london', count(*) FILTER (WHERE uprn_count IS NULL) FROM in_progress_works_lo
UNION ALL
SELECT 'not_null_total_impact_level', 'impact_scores_england', count(*) FILTER (WHERE total_impact_level IS NULL) FROM scores_en
UNION ALL
SELECT 'not_null_uprn_count', 'impact_scores_england', count(*) FILTER (WHERE uprn_count IS NULL) FROM scores_en
UNION ALL
SELECT 'not_null_total_impact_level', 'impact_scores_london', count(*) FILTER (WHERE total_impact_level IS NULL) FROM scores_lo
UNION ALL
SELECT 'not_null_uprn_count', 'impact_scores_london', count(*) FILTER (WHERE uprn_count IS NULL) FROM scores_lo
UNION ALL
SELECT 'disjoint_lists', 'england', (SELECT count(*) FROM in_progress_works_en i JOIN completed_works_en c ON c.permit_reference_number = i.permit_reference_number)
UNION ALL
SELECT 'disjoint_lists', 'london', (SELECT count(*) FROM in_progress_works_lo i JOIN completed_works_lo c ON c.permit_reference_number = i.permit_reference_number)
)
