"""Small table folders built by the tests themselves (all rows are made up for the tests)."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from kerbwise.schemas import (
    EVENT_SCHEMA, PROPERTY_LINK_SCHEMA, REGISTER_SOURCE_SCHEMA, ROAD_LENGTH_COLUMNS, STREET_SCHEMA,
)

AUTHORITY_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("region_id", T.IntegerType()), T.StructField("ita_id", T.IntegerType()),
    T.StructField("ons_code", T.StringType()),
])
ROAD_LENGTH_SCHEMA = T.StructType([T.StructField("ons_area_code", T.StringType())]
                                  + [T.StructField(c, T.StringType()) for c in ROAD_LENGTH_COLUMNS])
TRAFFIC_SCHEMA = T.StructType([T.StructField("local_authority_or_region_code", T.StringType())]
                              + [T.StructField(f"flow_{y}", T.DoubleType()) for y in range(2019, 2024)])
DOCUMENT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("archive_path", "member_name", "body")])


def _rows(schema: T.StructType, dicts):
    names = schema.fieldNames()
    return [tuple(d.get(n) for n in names) for d in dicts]


def event(**kw):
    """An event row with the file month June 2025 unless given."""
    base = {"version": 1, "year": 2025, "month": 6, "event_time": "2025-06-01T08:00:00.000Z"}
    base.update(kw)
    return base


def write_tables(spark, folder: str, events=(), streets=(), links=(), organisations=(), authorities=(),
                 road_lengths=(), traffic_flows=(), documents=()) -> str:
    """Write each table as `<folder>/<name>.parquet` and return the folder."""
    os.makedirs(folder, exist_ok=True)
    spec = {
        "permit_events": (EVENT_SCHEMA, events),
        "streets": (STREET_SCHEMA, streets),
        "property_links": (PROPERTY_LINK_SCHEMA, links),
        "organisations": (REGISTER_SOURCE_SCHEMA, organisations),
        "authorities": (AUTHORITY_SCHEMA, authorities),
        "road_lengths": (ROAD_LENGTH_SCHEMA, road_lengths),
        "traffic_flows": (TRAFFIC_SCHEMA, traffic_flows),
        "permit_event_json": (DOCUMENT_SCHEMA, documents),
    }
    for name, (schema, rows) in spec.items():
        df = spark.createDataFrame(_rows(schema, rows), schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def links_to(usrn: int, n: int, start: int = 0):
    return [{"correlation_id": f"L{usrn}-{start + i}", "identifier_1": 10_000_000 + start + i,
             "version_number_1": "1", "version_date_1": 20240101, "identifier_2": usrn,
             "version_number_2": "1", "version_date_2": 20240101, "confidence": "1 - one street only"}
            for i in range(n)]


def lengths(code: str, total: str):
    row = {c: "1.0" for c in ROAD_LENGTH_COLUMNS}
    row["ons_area_code"] = code
    row["total_road_length"] = total
    return row


def flows(code: str, flow_2023):
    return {"local_authority_or_region_code": code, "flow_2019": 1.0, "flow_2020": 1.0, "flow_2021": 1.0,
            "flow_2022": 1.0, "flow_2023": flow_2023}
