WITH {{_register}},
{{_street_dim}},
{{_profile}},
{{_network}},
{{_history_lists_england}},
{{_history_scores}}
SELECT usrn,
  coalesce(CAST(sum(CASE WHEN year = 2025 AND month = 6 THEN CAST(total_impact_level AS DECIMAL(20, 1)) END) AS DOUBLE), 0.0) AS total_current,
  coalesce(CAST(sum(CASE WHEN year = 2025 AND month = 5 THEN CAST(total_impact_level AS DECIMAL(20, 1)) END) AS DOUBLE), 0.0) AS total_previous,
  coalesce(CAST(sum(CASE WHEN year = 2025 AND month = 6 THEN CAST(total_impact_level AS DECIMAL(20, 1)) END) AS DOUBLE), 0.0)
  - coalesce(CAST(sum(CASE WHEN year = 2025 AND month = 5 THEN CAST(total_impact_level AS DECIMAL(20, 1)) END) AS DOUBLE), 0.0) AS change
FROM scores WHERE usrn IS NOT NULL AND year = 2025 AND month IN (5, 6) GROUP BY usrn
