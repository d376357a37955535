WITH {{_register}},
{{_street_dim}},
{{_licences}},
{{_lists_england}},
{{_enrich}}
SELECT usrn, street_name, highway_authority, permit_reference_number, promoter_organisation, work_category, activity_type, is_ttro_required, is_traffic_sensitive, traffic_management_type_ref, collaborative_working, ofgem_electricity_licence, ofgem_gas_licence, ofcom_licence, ofwat_licence, date_processed FROM in_progress_works
UNION ALL
SELECT usrn, street_name, highway_authority, permit_reference_number, promoter_organisation, work_category, activity_type, is_ttro_required, is_traffic_sensitive, traffic_management_type_ref, collaborative_working, ofgem_electricity_licence, ofgem_gas_licence, ofcom_licence, ofwat_licence, date_processed FROM completed_works
