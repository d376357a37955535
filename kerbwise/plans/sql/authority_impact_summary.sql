WITH {{_register}},
{{_street_dim}},
{{_lists_england}},
{{_profile}},
{{_network}},
{{_scores}}
SELECT highway_authority_swa_code, count(*) AS streets, CAST(sum(CAST(total_impact_level AS DECIMAL(20, 1))) AS DOUBLE) AS total_impact,
  sum(weighted_impact_level) AS weighted_impact, max(weighted_impact_level) AS max_weighted
FROM scores GROUP BY highway_authority_swa_code
