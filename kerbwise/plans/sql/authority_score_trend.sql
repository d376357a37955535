WITH {{_register}},
{{_street_dim}},
{{_profile}},
{{_network}},
{{_history_lists_england}},
{{_history_scores}}
SELECT year, month, highway_authority_swa_code, count(*) AS streets,
  CAST(sum(CAST(total_impact_level AS DECIMAL(20, 1))) AS DOUBLE) AS total_impact, sum(weighted_impact_level) AS weighted_impact
FROM scores GROUP BY year, month, highway_authority_swa_code
