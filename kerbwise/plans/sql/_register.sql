register AS (
  SELECT
    nullif(swa_code, 'nan') AS swa_code,
    CASE name_c WHEN 'peter' THEN 'peterborough' WHEN 'bournemouth, christchurch and poole' THEN 'bournemouth christchurch and poole' WHEN 'brighton & hove' THEN 'brighton and hove' WHEN 'telford & wrekin' THEN 'telford and wrekin' WHEN 'hammersmith & fulham' THEN 'hammersmith and fulham' WHEN 'cheshire east' THEN 'east cheshire' WHEN 'cheshire west and chester' THEN 'west cheshire' WHEN 'east riding  yorkshire' THEN 'eastridingyorkshire' ELSE name_c END AS account_name,
    nullif(prefix, 'nan') AS prefix,
    nullif(account_type, 'nan') AS account_type,
    nullif(registered_for_street_manager, 'nan') AS registered_for_street_manager,
    nullif(account_status, 'nan') AS account_status,
    nullif(companies_house_number, 'nan') AS companies_house_number,
    nullif(previous_company_names, 'nan') AS previous_company_names,
    nullif(linked_parent_company, 'nan') AS linked_parent_company,
    nullif(website, 'nan') AS website,
    nullif(plant_enquiries, 'nan') AS plant_enquiries,
    nullif(ofgem_electricity_licence, 'nan') AS ofgem_electricity_licence,
    nullif(ofgem_gas_licence, 'nan') AS ofgem_gas_licence,
    nullif(ofcom_licence, 'nan') AS ofcom_licence,
    nullif(ofwat_licence, 'nan') AS ofwat_licence,
    nullif(company_subsumed_by, 'nan') AS company_subsumed_by,
    nullif(swa_code_of_new_company, 'nan') AS swa_code_of_new_company,
    '2025-07-01 00:00:00' AS date_time_processed
  FROM (SELECT *, lower(trim(replace(trim(replace(trim(replace(trim(replace(trim(replace(trim(replace(trim(replace(trim(replace(trim(replace(trim(replace(trim(replace(trim(replace(trim(replace(trim(replace(trim(replace(nullif(account_name, 'nan'), 'LONDON BOROUGH OF', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)), 'COUNTY COUNCIL', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)), 'BOROUGH COUNCIL', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)), 'CITY COUNCIL', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)), 'COUNCIL', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)), 'ROYAL BOROUGH OF', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)), 'COUNCIL OF THE', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)), 'CITY OF', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)), 'COUNTY', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)), 'BOROUGH', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)), 'CITY', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)), 'METROPOLITAN', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)), 'DISTRICT', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)), 'CORPORATION', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)), 'OF', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160))) AS name_c FROM organisations)
)