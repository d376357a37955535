WITH {{_register}},
{{_street_dim}},
{{_licences}},
{{_lists_london}},
{{_enrich}}
SELECT * FROM completed_works
