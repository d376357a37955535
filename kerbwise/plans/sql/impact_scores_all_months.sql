WITH {{_register}},
{{_street_dim}},
{{_profile}},
{{_network}},
{{_history_lists_england}},
{{_history_scores}}
SELECT * FROM scores
