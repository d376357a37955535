WITH {{_register}}
SELECT swa_code_int, list_sort(list_distinct(list(sector))) AS sectors, count(*) AS rows FROM (
  SELECT TRY_CAST(ROUND(TRY_CAST(swa_code AS DECIMAL(38,18))) AS INTEGER) AS swa_code_int, CASE WHEN ofcom_licence IS NOT NULL THEN 'Telecoms'
       WHEN ofgem_electricity_licence IS NOT NULL THEN 'Electricity'
       WHEN ofgem_gas_licence IS NOT NULL THEN 'Gas'
       WHEN ofwat_licence IS NOT NULL THEN 'Water' ELSE 'Other' END AS sector FROM register
) WHERE swa_code_int IS NOT NULL GROUP BY swa_code_int
