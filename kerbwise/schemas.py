"""Declared column lists and Spark schemas of the stored tables.

Every source column is nullable. Permit events keep the publisher's text values (dates, times and
Yes/No flags included); `typed_events` in `plans.events` gives the typed view.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 46 fields of a published permit event, in the publisher's order. The first two are integers.
EVENT_FIELDS: tuple[str, ...] = (
    "version", "event_reference", "event_type", "event_time", "object_type", "object_reference",
    "work_reference_number", "work_category", "work_category_ref", "work_status", "work_status_ref",
    "activity_type", "permit_reference_number", "permit_status", "permit_conditions",
    "collaborative_working", "collaboration_type", "collaboration_type_ref", "promoter_swa_code",
    "promoter_organisation", "highway_authority", "highway_authority_swa_code",
    "works_location_coordinates", "works_location_type", "town", "street_name", "usrn",
    "road_category", "area_name", "traffic_management_type", "traffic_management_type_ref",
    "current_traffic_management_type", "current_traffic_management_type_ref",
    "current_traffic_management_update_date", "proposed_start_date", "proposed_start_time",
    "proposed_end_date", "proposed_end_time", "actual_start_date_time", "actual_end_date_time",
    "is_ttro_required", "is_covid_19_response", "is_traffic_sensitive", "is_deemed", "close_footway",
    "close_footway_ref",
)
EVENT_INT_FIELDS: tuple[str, ...] = ("version", "event_reference")
PARTITION_COLUMNS: tuple[str, ...] = ("year", "month")
EVENT_COLUMNS: tuple[str, ...] = EVENT_FIELDS + PARTITION_COLUMNS

EVENT_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType() if n in EVENT_INT_FIELDS else T.StringType()) for n in EVENT_FIELDS]
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)

# The 22 event columns carried into the work lists, in output order.
WORK_LIST_EVENT_COLUMNS: tuple[str, ...] = (
    "event_type", "event_time", "permit_reference_number", "promoter_organisation",
    "promoter_swa_code", "highway_authority", "highway_authority_swa_code", "work_category",
    "works_location_type", "proposed_start_date", "proposed_end_date", "actual_start_date_time",
    "actual_end_date_time", "collaborative_working", "activity_type", "is_traffic_sensitive",
    "is_ttro_required", "traffic_management_type_ref", "street_name", "road_category", "usrn",
    "work_status_ref",
)
LICENCE_COLUMNS: tuple[str, ...] = (
    "ofgem_electricity_licence", "ofgem_gas_licence", "ofcom_licence", "ofwat_licence",
)
WORK_LIST_COLUMNS: tuple[str, ...] = (
    WORK_LIST_EVENT_COLUMNS + ("geometry",) + LICENCE_COLUMNS + ("uprn_count", "date_processed")
)

# Organisation register as read from the sheet (17 text columns); the stored table adds a stamp.
REGISTER_SOURCE_COLUMNS: tuple[str, ...] = (
    "swa_code", "account_name", "prefix", "account_type", "registered_for_street_manager",
    "account_status", "companies_house_number", "previous_company_names", "linked_parent_company",
    "website", "plant_enquiries", "ofgem_electricity_licence", "ofgem_gas_licence", "ofcom_licence",
    "ofwat_licence", "company_subsumed_by", "swa_code_of_new_company",
)
REGISTER_COLUMNS: tuple[str, ...] = REGISTER_SOURCE_COLUMNS + ("date_time_processed",)
REGISTER_SOURCE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in REGISTER_SOURCE_COLUMNS])

PROPERTY_LINK_SCHEMA = T.StructType([
    T.StructField("correlation_id", T.StringType()),
    T.StructField("identifier_1", T.LongType()),
    T.StructField("version_number_1", T.StringType()),
    T.StructField("version_date_1", T.LongType()),
    T.StructField("identifier_2", T.LongType()),
    T.StructField("version_number_2", T.StringType()),
    T.StructField("version_date_2", T.LongType()),
    T.StructField("confidence", T.StringType()),
])

STREET_SCHEMA = T.StructType([
    T.StructField("geometry", T.StringType()),
    T.StructField("street_type", T.StringType()),
    T.StructField("usrn", T.LongType()),
])

# Road length measures of the DfT table, in its column order.
ROAD_LENGTH_COLUMNS: tuple[str, ...] = (
    "trunk_motorways", "principal_motorways", "all_motorways", "trunk_rural_a_roads",
    "trunk_urban_a_roads", "principal_rural_a_roads", "principal_urban_a_roads", "all_a_roads",
    "major_trunk_roads", "major_principal_roads", "all_major_roads", "rural_b_roads",
    "urban_b_roads", "rural_c_and_u_roads", "urban_c_and_u_roads", "minor_roads",
    "total_road_length",
)
TRAFFIC_YEARS: tuple[int, ...] = (2019, 2020, 2021, 2022, 2023)

SCORE_KEY_COLUMNS: tuple[str, ...] = (
    "usrn", "street_name", "highway_authority", "highway_authority_swa_code", "uprn_count", "geometry",
)
SCORE_COLUMNS: tuple[str, ...] = SCORE_KEY_COLUMNS + (
    "total_impact_level", "total_road_length", "traffic_flow_2023", "traffic_density",
    "network_importance_factor", "weighted_impact_level", "date_processed",
)

PERMIT_DETAIL_COLUMNS: tuple[str, ...] = (
    "usrn", "street_name", "highway_authority", "permit_reference_number", "promoter_organisation",
    "work_category", "activity_type", "is_ttro_required", "is_traffic_sensitive",
    "traffic_management_type_ref", "collaborative_working",
) + LICENCE_COLUMNS + ("date_processed",)
