WITH {{_register}},
{{_street_dim}},
{{_licences}},
{{_lists_england}},
{{_profile}},
{{_network}},
{{_scores}}
SELECT * FROM scores
