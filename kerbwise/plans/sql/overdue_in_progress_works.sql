WITH {{_register}},
{{_street_dim}},
{{_licences}},
{{_lists_england}},
{{_enrich}}
SELECT * FROM (
  SELECT permit_reference_number, highway_authority, promoter_organisation, work_category,
    CASE WHEN regexp_full_match(proposed_end_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(proposed_end_date AS DATE) END AS proposed_end_date,
    CAST(DATE '2025-06-30' - CASE WHEN regexp_full_match(proposed_end_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(proposed_end_date AS DATE) END AS INTEGER) AS days_overdue
  FROM in_progress_works) WHERE days_overdue > 0
