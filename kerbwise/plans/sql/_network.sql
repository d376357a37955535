densities AS (
  SELECT lower(swa_code) AS swa_code, total_road_length, traffic_flow_2023,
    CASE WHEN total_road_length = 0 THEN NULL ELSE traffic_flow_2023 / total_road_length END AS traffic_density
  FROM profile
),
network AS (
  SELECT *, traffic_density / nullif((SELECT max(traffic_density) FROM densities), 0) AS network_importance_factor
  FROM densities
)
