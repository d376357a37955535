WITH {{_register}},
{{_street_dim}},
{{_licences}},
{{_lists_england}},
{{_enrich}}
SELECT permit_reference_number, highway_authority, promoter_organisation, proposed_end_date, actual_end, CAST(actual_end - proposed_end_date AS INTEGER) AS overrun_days FROM (
  SELECT permit_reference_number, highway_authority, promoter_organisation, CASE WHEN regexp_full_match(proposed_end_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(proposed_end_date AS DATE) END AS proposed_end_date,
    CAST(CASE WHEN regexp_full_match(actual_end_date_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(actual_end_date_time, 'Z', '') AS TIMESTAMP) END AS DATE) AS actual_end FROM completed_works
) WHERE actual_end > proposed_end_date
