WITH {{_register}},
{{_street_dim}},
{{_licences}},
{{_lists_england}},
{{_enrich}}
SELECT i.permit_reference_number, i.event_time AS in_progress_event_time, i.work_status_ref AS in_progress_status,
  c.event_time AS completed_event_time, c.work_status_ref AS completed_status,
  'Permit Ref Number found in both in-progress and completed lists' AS failure_reason
FROM in_progress_works i JOIN completed_works c ON c.permit_reference_number = i.permit_reference_number
