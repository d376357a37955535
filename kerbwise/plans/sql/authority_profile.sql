WITH {{_register}},
{{_profile}}
SELECT * FROM profile
