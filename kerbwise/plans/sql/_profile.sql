reg_keyed AS (
  SELECT swa_code, account_name, prefix, account_type, regexp_replace(lower(trim(account_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160))), '^(\S*)\s+', '\1 ') AS _key
  FROM register WHERE account_name IS NOT NULL
),
auth_keyed AS (
  SELECT id, name, region_id, ita_id, ons_code, regexp_replace(lower(trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160))), '^(\S*)\s+', '\1 ') AS _key FROM authorities
),
pairs AS (
  SELECT r.swa_code, r.account_name, r.prefix, r.account_type, a.id, a.name, a.region_id, a.ita_id, a.ons_code
  FROM reg_keyed r JOIN auth_keyed a ON a._key = r._key
  WHERE r.account_type <> 'Welsh Unitary' AND a.ons_code <> 'E10000009'
),
lengths AS (
  SELECT trim(ons_area_code, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)) AS _ons, TRY_CAST(trunk_motorways AS DOUBLE) AS trunk_motorways, TRY_CAST(principal_motorways AS DOUBLE) AS principal_motorways, TRY_CAST(all_motorways AS DOUBLE) AS all_motorways, TRY_CAST(trunk_rural_a_roads AS DOUBLE) AS trunk_rural_a_roads, TRY_CAST(trunk_urban_a_roads AS DOUBLE) AS trunk_urban_a_roads, TRY_CAST(principal_rural_a_roads AS DOUBLE) AS principal_rural_a_roads, TRY_CAST(principal_urban_a_roads AS DOUBLE) AS principal_urban_a_roads, TRY_CAST(all_a_roads AS DOUBLE) AS all_a_roads, TRY_CAST(major_trunk_roads AS DOUBLE) AS major_trunk_roads, TRY_CAST(major_principal_roads AS DOUBLE) AS major_principal_roads, TRY_CAST(all_major_roads AS DOUBLE) AS all_major_roads, TRY_CAST(rural_b_roads AS DOUBLE) AS rural_b_roads, TRY_CAST(urban_b_roads AS DOUBLE) AS urban_b_roads, TRY_CAST(rural_c_and_u_roads AS DOUBLE) AS rural_c_and_u_roads, TRY_CAST(urban_c_and_u_roads AS DOUBLE) AS urban_c_and_u_roads, TRY_CAST(minor_roads AS DOUBLE) AS minor_roads, TRY_CAST(total_road_length AS DOUBLE) AS total_road_length
  FROM road_lengths
),
flows AS (
  SELECT trim(local_authority_or_region_code, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)) AS _ons,
    TRY_CAST(flow_2019 AS DOUBLE) AS traffic_flow_2019, TRY_CAST(flow_2020 AS DOUBLE) AS traffic_flow_2020, TRY_CAST(flow_2021 AS DOUBLE) AS traffic_flow_2021, TRY_CAST(flow_2022 AS DOUBLE) AS traffic_flow_2022, TRY_CAST(flow_2023 AS DOUBLE) AS traffic_flow_2023
  FROM traffic_flows
),
profile AS (
  SELECT p.*, l.trunk_motorways, l.principal_motorways, l.all_motorways, l.trunk_rural_a_roads, l.trunk_urban_a_roads, l.principal_rural_a_roads, l.principal_urban_a_roads, l.all_a_roads, l.major_trunk_roads, l.major_principal_roads, l.all_major_roads, l.rural_b_roads, l.urban_b_roads, l.rural_c_and_u_roads, l.urban_c_and_u_roads, l.minor_roads, l.total_road_length, f.traffic_flow_2019, f.traffic_flow_2020, f.traffic_flow_2021, f.traffic_flow_2022, f.traffic_flow_2023
  FROM pairs p
  LEFT JOIN lengths l ON l._ons = trim(p.ons_code, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160))
  LEFT JOIN flows f ON f._ons = trim(p.ons_code, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160))
)
