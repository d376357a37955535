"""Plan shapes, approximate-answer bounds and the monthly run, on the sample tables."""

import contextlib
import io
import math

import pytest
from pyspark.sql import functions as F

from kerbwise import jobs
from kerbwise.plans import events as ev
from kerbwise.schemas import EVENT_SCHEMA
from kerbwise.sinks.tables import read_table
from kerbwise.sources.tables import Tables

from .conftest import data_dir

REPORT_QUERIES = [
    "street_property_counts", "authority_profile", "completed_works_england", "in_progress_works_england",
    "completed_works_london", "in_progress_works_london", "impact_scores_england", "impact_scores_london",
    "street_permit_details_england", "collaboration_overview", "emergency_overview",
    "new_connections_overview", "annual_new_connections", "street_repeat_excavations", "concurrent_works_peak",
    "collaboration_opportunities", "permit_current_state",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_no_python_or_cartesian(spark, name):
    job = getattr(jobs, name)
    text = plan_text(getattr(job, "compute", job)(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_month_filter_reaches_scan_and_partitions(spark, tmp_path):
    text = plan_text(jobs.completed_works_england.compute(spark, data_dir("sf0.01")))
    assert "EqualTo(month,6)" in text and "EqualTo(year,2025)" in text
    # the same job over a table partitioned by file month prunes partitions
    events = spark.read.parquet(f"{data_dir('sf0.01')}/permit_events.parquet")
    root = str(tmp_path)
    events.write.partitionBy("year", "month").parquet(f"{root}/permit_events.parquet")
    for t in ("streets", "property_links", "organisations"):
        spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    text = plan_text(jobs.completed_works_england.compute(spark, root))
    assert "PartitionFilters: [isnotnull(year" in text and "(month" in text
    ref = {r.permit_reference_number for r in jobs.completed_works_england(spark, data_dir("sf0.01")).collect()}
    assert {r.permit_reference_number for r in jobs.completed_works_england(spark, root).collect()} == ref


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, folder):
    events = Tables(spark, data_dir(folder)).permit_events
    exact = {(r.year, r.month, r.highway_authority_swa_code): (r.exact, r.rows) for r in events.groupBy(
        "year", "month", "highway_authority_swa_code").agg(
        F.count_distinct("permit_reference_number").alias("exact"), F.count(F.lit(1)).alias("rows")).collect()}
    got = {(r.year, r.month, r.highway_authority_swa_code): (r.permits, r.events)
           for r in jobs.approx_distinct_permits(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    for key, (permits, rows) in got.items():
        true_count, true_rows = exact[key]
        assert rows == true_rows
        if true_count <= 10:
            assert permits == true_count
        else:
            assert abs(permits - true_count) <= round(0.05 * true_count)


def test_approx_quantiles_within_rank_bound(spark):
    root = data_dir("sf0.01")
    scores = jobs.impact_scores_england(spark, root).where(F.col("weighted_impact_level").isNotNull())
    values = {}
    for r in scores.select("highway_authority_swa_code", "weighted_impact_level").collect():
        values.setdefault(r[0], []).append(r[1])
    got = jobs.approx_score_quantiles(spark, root).collect()
    assert {r.highway_authority_swa_code for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.highway_authority_swa_code])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, "value not from the group"
            target = q * n
            assert min(abs(p - target) for p in positions) <= max(0.01 * n, 1)


def test_monthly_run_archives_before_replacing(spark, tmp_path):
    root = data_dir("sf0.01")
    store = str(tmp_path / "store")
    report = jobs.monthly_run(spark, root, 2025, 5, store=store, fail_on_quality=False)
    assert report.count() == 18
    first = read_table(spark, f"{store}/scores/england").count()
    jobs.monthly_run(spark, root, 2025, 6, store=store, fail_on_quality=False)
    archive = spark.read.parquet(f"{store}/score_archive")
    labelled = archive.where((F.col("region") == "england") & (F.col("period") == "04_2025"))
    assert labelled.count() == first
    events = spark.read.schema(EVENT_SCHEMA).parquet(f"{store}/events")
    months = {(r.year, r.month) for r in events.select("year", "month").distinct().collect()}
    assert (2025, 7) in months and (2024, 1) in months


def test_permit_lifecycle_consistent_with_state(spark):
    events = Tables(spark, data_dir("odd")).permit_events
    life = {r.permit_reference_number: r for r in ev.permit_lifecycle(events).collect()}
    state = {r.permit_reference_number: r for r in ev.permit_current_state(events).collect()}
    assert set(life) == set(state)
    for k, s in state.items():
        assert life[k].events == s.events
        assert life[k].final_status == s.work_status_ref
        assert life[k].months >= 1 and not math.isnan(life[k].events)


def test_validation_quarantines_and_passes_the_rest(spark, tmp_path):
    root = data_dir("odd")
    store = str(tmp_path / "store")
    problems = jobs.validate_permit_events(spark, root, store=store)
    valid = spark.read.parquet(f"{store}/valid_events")
    events = Tables(spark, root).permit_events
    flagged = {r.event_reference for r in problems.collect()}
    assert flagged and flagged == {r.event_reference for r in jobs.validate_permit_events(spark, root).collect()}
    assert valid.count() + events.where(F.col("event_reference").isin(list(flagged))).count() == events.count()
    assert valid.where(F.col("event_reference").isin(list(flagged))).count() == 0
