WITH {{_register}},
{{_profile}},
{{_network}}
SELECT * FROM network
