permits AS (SELECT * FROM in_progress_list UNION ALL SELECT * FROM completed_list),
scored AS (
  SELECT p.year, p.month, p.usrn, p.street_name, p.highway_authority, p.highway_authority_swa_code,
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
  FROM permits p LEFT JOIN street_dim d ON d.usrn = CASE WHEN regexp_full_match(trim(p.usrn), '[0-9]+') THEN TRY_CAST(trim(p.usrn) AS BIGINT) END
),
raw_scores AS (
  SELECT year, month, usrn, street_name, highway_authority, lower(highway_authority_swa_code) AS highway_authority_swa_code,
    uprn_count, geometry, CAST(sum(score) AS DOUBLE) AS total_impact_level
  FROM scored GROUP BY year, month, usrn, street_name, highway_authority, highway_authority_swa_code, uprn_count, geometry
),
scores AS (
  SELECT r.usrn, r.street_name, r.highway_authority, r.highway_authority_swa_code, r.uprn_count, r.geometry,
    r.total_impact_level, n.total_road_length, n.traffic_flow_2023, n.traffic_density, n.network_importance_factor,
    r.total_impact_level * (1.0 + n.network_importance_factor) AS weighted_impact_level,
    CAST(make_date(r.year, r.month, 1) + INTERVAL 1 MONTH AS TIMESTAMP) AS date_processed, r.year, r.month
  FROM raw_scores r LEFT JOIN (
    SELECT * FROM network QUALIFY row_number() OVER (PARTITION BY swa_code ORDER BY traffic_density DESC NULLS LAST,
      network_importance_factor DESC NULLS LAST, total_road_length DESC NULLS LAST, traffic_flow_2023 DESC NULLS LAST) = 1
  ) n ON n.swa_code = r.highway_authority_swa_code
)
