"""Small cases with answers worked out by hand. All input rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbwise import jobs
from kerbwise.plans.impact import impact_scores
from kerbwise.plans.network import authority_profile, network_importance
from kerbwise.plans.timing import collaboration_opportunities
from kerbwise.schemas import ROAD_LENGTH_COLUMNS, SCORE_KEY_COLUMNS, TRAFFIC_YEARS
from kerbwise.sinks.tables import replace_partitions
from kerbwise.sources.archives import parse_csv_lines

from .conftest import data_dir


@pytest.mark.parametrize("job", ["impact_scores_england", "impact_scores_london"])
def test_score_rows_are_unique(spark, job):
    scores = getattr(jobs, job)(spark, data_dir("sf0.01")).cache()
    assert scores.count() == scores.select(*SCORE_KEY_COLUMNS).distinct().count() > 0


def test_two_authorities_with_one_code_give_one_score_row(spark):
    permits = spark.createDataFrame(
        [("7", "High Street", "BARTON", "0052", "Major", "No", "No", None)],
        "usrn string, street_name string, highway_authority string, highway_authority_swa_code string, "
        "work_category string, is_ttro_required string, is_traffic_sensitive string, traffic_management_type_ref string",
    )
    streets = spark.createDataFrame([(7, "LINESTRING (0 0, 1 1)", 3)], "usrn long, geometry string, uprn_count long")
    network = spark.createDataFrame(
        [("0052", 10.0, 50.0, 5.0, 0.5), ("0052", 10.0, 100.0, 10.0, 1.0), ("0052", None, None, None, None)],
        "swa_code string, total_road_length double, traffic_flow_2023 double, traffic_density double, network_importance_factor double",
    )
    [row] = impact_scores(permits, streets, network).collect()
    # Major 5, unknown traffic management 0.5, up to five properties 0.2; the busier authority counts
    assert (row.total_impact_level, row.traffic_density, row.weighted_impact_level) == (5.7, 10.0, 11.4)


def test_nan_measures_are_null(spark):
    register = spark.createDataFrame(
        [("1", "ALTON", "A", "Unitary"), ("2", "BARTON", "B", "Unitary")],
        "swa_code string, account_name string, prefix string, account_type string",
    )
    authorities = spark.createDataFrame(
        [(1, "Alton", 1, None, "E1"), (2, "Barton", 1, None, "E2")],
        "id int, name string, region_id int, ita_id int, ons_code string",
    )
    lengths = spark.createDataFrame([("E1", "nan"), ("E2", "10")], "ons_area_code string, length string").select(
        "ons_area_code", *[F.col("length").alias(c) for c in ROAD_LENGTH_COLUMNS])
    flows = spark.createDataFrame([("E1", 5.0), ("E2", 5.0)], "local_authority_or_region_code string, flow double").select(
        "local_authority_or_region_code", *[F.col("flow").alias(f"flow_{y}") for y in TRAFFIC_YEARS])
    found = network_importance(authority_profile(register, authorities, lengths, flows)).collect()
    assert {r.swa_code: r.network_importance_factor for r in found} == {"1": None, "2": 1.0}


def test_lines_with_wrong_field_count_are_errors(spark):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    lines = spark.createDataFrame([("1,x",), ("1",), ("1,x,y",), ("q,x",)], "line string")
    errors = {r.line: r._error for r in parse_csv_lines(lines, schema).collect()}
    assert errors == {"1,x": None, "1": "not 2 fields", "1,x,y": "not 2 fields", "q,x": "bad value in a"}


def test_replaced_partition_without_rows_is_emptied(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 2025, 5), ("b", 2025, 6)], "v string, year int, month int")
    replace_partitions(rows, path, ["year", "month"])
    replace_partitions(rows.where("false"), path, ["year", "month"], [(2025, 6)])
    assert [r.v for r in spark.read.schema(rows.schema).parquet(path).collect()] == ["a"]


def _deliver(folder, events, at, bad=False):
    """Write an archive of made-up event documents with a given modification time."""
    os.makedirs(folder, exist_ok=True)
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for n in events:
            archive.writestr(f"{n}.json", f'{{"event_reference": {n}}}\n')
        if bad:
            archive.writestr("bad.json", b'{"town": "\xff"}')
    path = os.path.join(folder, "07.zip")
    with open(path, "wb") as file:
        file.write(content.getvalue())
    os.utime(path, (at, at))


def test_deliveries_of_a_month_replace_each_other(spark, tmp_path):
    landing, store, progress = (str(tmp_path / n) for n in ("landing", "store", "progress"))

    def events():
        return sorted(r.event_reference for r in jobs.ingest_new_archives(spark, landing, store, progress).collect())

    _deliver(f"{landing}/a/2025", [1, 2], 1_000_000, bad=True)
    _deliver(f"{landing}/b/2025", [1, 3], 2_000_000)
    assert events() == [1, 3]
    assert spark.read.parquet(f"{store}/event_quarantine").count() == 0
    assert events() == [1, 3]
    _deliver(f"{landing}/b/2025", [4], 3_000_000, bad=True)  # again under its old path
    assert events() == [4]
    assert spark.read.parquet(f"{store}/event_quarantine").count() == 1


def test_endless_permit_meets_each_partner_once(spark):
    rows = [("7", "P1", "1", "2025-01-01", "9999-12-31"), ("7", "P2", "2", "2025-03-01", "9999-12-31"),
            ("7", "P0", "3", "2025-02-01", "2025-02-03"), ("7", "P4", "1", "2025-01-05", "2025-01-06"),
            ("8", "P5", "2", "2025-01-01", "2025-01-09")]
    state = spark.createDataFrame(
        rows, "usrn string, permit_reference_number string, promoter_swa_code string, proposed_start_date string, proposed_end_date string")
    found = {(r.permit_a, r.permit_b): (r.promoter_a, r.promoter_b, r.overlap_days) for r in collaboration_opportunities(state).collect()}
    endless = (dt.date(9999, 12, 31) - dt.date(2025, 3, 1)).days + 1
    assert found == {("P0", "P1"): (3, 1, 3), ("P1", "P2"): (1, 2, endless)}
