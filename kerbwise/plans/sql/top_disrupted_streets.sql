WITH {{_register}},
{{_street_dim}},
{{_lists_england}},
{{_profile}},
{{_network}},
{{_scores}}
SELECT usrn, street_name, highway_authority, highway_authority_swa_code, uprn_count, geometry, total_impact_level, weighted_impact_level, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY highway_authority_swa_code ORDER BY weighted_impact_level DESC) AS rnk
  FROM scores WHERE weighted_impact_level IS NOT NULL) WHERE rnk <= 10
