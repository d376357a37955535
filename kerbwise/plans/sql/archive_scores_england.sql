WITH {{_register}},
{{_street_dim}},
{{_profile}},
{{_network}},
{{_history_lists_england}},
{{_history_scores}}
SELECT usrn, street_name, highway_authority, highway_authority_swa_code, uprn_count, geometry, total_impact_level, total_road_length, traffic_flow_2023, traffic_density, network_importance_factor, weighted_impact_level, date_processed, 'england' AS region, '04_2025' AS period FROM scores WHERE year = 2025 AND month = 5
