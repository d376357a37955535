WITH {{_register}},
{{_profile}}
SELECT lower(swa_code) AS swa_code, count(*) AS rows FROM profile WHERE swa_code IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
