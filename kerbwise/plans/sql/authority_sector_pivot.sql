WITH {{_register}},
{{_lists_england}},
listed AS (SELECT * FROM in_progress_list UNION ALL SELECT * FROM completed_list),
reg_codes AS (SELECT *, TRY_CAST(ROUND(TRY_CAST(swa_code AS DECIMAL(38,18))) AS INTEGER) AS code_int FROM register),
sectored AS (
  SELECT l.*, CASE WHEN r.ofcom_licence IS NOT NULL THEN 'Telecoms'
       WHEN r.ofgem_electricity_licence IS NOT NULL THEN 'Electricity'
       WHEN r.ofgem_gas_licence IS NOT NULL THEN 'Gas'
       WHEN r.ofwat_licence IS NOT NULL THEN 'Water' ELSE 'Other' END AS sector
  FROM listed l LEFT JOIN reg_codes r ON r.code_int = TRY_CAST(ROUND(TRY_CAST(l.promoter_swa_code AS DECIMAL(38,18))) AS INTEGER) AND r.code_int IS NOT NULL
),
collab AS (SELECT highway_authority, sector, count(DISTINCT permit_reference_number) AS total_works_count FROM sectored GROUP BY highway_authority, sector)
SELECT highway_authority,
  CAST(coalesce(sum(CASE WHEN sector = 'Telecoms' THEN total_works_count END), 0) AS BIGINT) AS telecoms,
  CAST(coalesce(sum(CASE WHEN sector = 'Electricity' THEN total_works_count END), 0) AS BIGINT) AS electricity,
  CAST(coalesce(sum(CASE WHEN sector = 'Gas' THEN total_works_count END), 0) AS BIGINT) AS gas,
  CAST(coalesce(sum(CASE WHEN sector = 'Water' THEN total_works_count END), 0) AS BIGINT) AS water,
  CAST(coalesce(sum(CASE WHEN sector = 'Other' THEN total_works_count END), 0) AS BIGINT) AS other
FROM collab GROUP BY highway_authority
