WITH {{_register}},
{{_street_dim}},
{{_licences}},
{{_four_lists}}
SELECT 'completed_works_england' AS table_name, permit_reference_number, count(*) AS copies FROM completed_works_en WHERE permit_reference_number IS NOT NULL GROUP BY permit_reference_number HAVING count(*) >= 2
UNION ALL
SELECT 'in_progress_works_england' AS table_name, permit_reference_number, count(*) AS copies FROM in_progress_works_en WHERE permit_reference_number IS NOT NULL GROUP BY permit_reference_number HAVING count(*) >= 2
UNION ALL
SELECT 'completed_works_london' AS table_name, permit_reference_number, count(*) AS copies FROM completed_works_lo WHERE permit_reference_number IS NOT NULL GROUP BY permit_reference_number HAVING count(*) >= 2
UNION ALL
SELECT 'in_progress_works_london' AS table_name, permit_reference_number, count(*) AS copies FROM in_progress_works_lo WHERE permit_reference_number IS NOT NULL GROUP BY permit_reference_number HAVING count(*) >= 2
