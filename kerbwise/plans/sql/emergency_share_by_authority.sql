WITH {{_register}},
{{_lists_england}},
listed AS (SELECT * FROM in_progress_list UNION ALL SELECT * FROM completed_list)
SELECT highway_authority, count(DISTINCT permit_reference_number) AS total_permits,
  count(DISTINCT CASE WHEN work_category IN ('Immediate - emergency', 'Immediate - urgent') THEN permit_reference_number END) AS immediate_permits,
  count(DISTINCT CASE WHEN work_category IN ('Immediate - emergency', 'Immediate - urgent') THEN permit_reference_number END) / count(DISTINCT permit_reference_number) AS immediate_share
FROM listed GROUP BY highway_authority
