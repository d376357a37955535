"""Edge cases of the scalar rules and of the work-list semantics (made-up rows)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kerbwise import jobs
from kerbwise.functions.codes import number_form, street_number
from kerbwise.functions.scoring import property_band_points
from kerbwise.functions.text import apply_name_aliases, clean_authority_name, name_match_key
from kerbwise.functions.times import archive_period, iso_timestamp, reporting_period

from .builders import event, write_tables


def _one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_number_form(spark):
    assert _one_col(spark, ["007", "7.0", "7.5", "x", "nan", None, "030"], number_form) == [7, 7, 8, None, None, None, 30]


def test_street_number(spark):
    assert _one_col(spark, ["123", " 45 ", "UNKNOWN", "12a", None], street_number) == [123, 45, None, None, None]


def test_name_cleaning(spark):
    clean = lambda c: apply_name_aliases(clean_authority_name(c))
    got = _one_col(spark, ["EAST RIDING OF YORKSHIRE COUNCIL", None, "PETERBOROUGH CITY COUNCIL",
                           "LONDON BOROUGH OF HAMMERSMITH & FULHAM", "CHESHIRE EAST COUNCIL"], clean)
    assert got == ["eastridingyorkshire", None, "peterborough", "hammersmith and fulham", "east cheshire"]


def test_name_key_collapses_first_run_only(spark):
    assert _one_col(spark, ["  Kingston  upon  Thames ", "Barnet", " Barnet "], name_match_key) == [
        "kingston upon  thames", "barnet", "barnet"]


def test_property_bands_inclusive(spark):
    counts = [0, 5, 6, 10, 11, 25, 26, 50, 51, 100, 101, 200, 201, 500, 501, None]
    got = [float(x) for x in _one_col(spark, counts, property_band_points, "long")]
    assert got == [0.2, 0.2, 0.4, 0.4, 0.6, 0.6, 0.8, 0.8, 1.0, 1.0, 1.2, 1.2, 1.4, 1.4, 1.6, 0.2]


def test_iso_timestamp(spark):
    got = _one_col(spark, ["2024-02-12T07:36:25.000Z", "2024-02-12T07:36:25Z", "2024-02-30T07:36:25Z",
                           "2024-02-12 07:36:25", None], iso_timestamp)
    assert got[:2] == [dt.datetime(2024, 2, 12, 7, 36, 25)] * 2
    assert got[2:] == [None, None, None]


def test_periods():
    assert reporting_period(dt.date(2025, 3, 1), "calendar")[2] == "02_2025"
    assert reporting_period(dt.date(2025, 3, 1), "minus_32_days")[2] == "01_2025"
    assert archive_period(2025, 3) == "01_2025"
    assert archive_period(2025, 6) == "04_2025"


@pytest.fixture(scope="module")
def edge_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edges"))
    camden, barnet = "LONDON BOROUGH OF CAMDEN", "LONDON BOROUGH OF BARNET"
    t = "2025-06-05T10:00:00.000Z"
    events = [
        # two qualifying completions at the same instant: the higher reference wins
        event(event_reference=10, permit_reference_number="P1", event_type="WORK_STOP", work_status_ref="completed",
              event_time=t, work_category="Minor", highway_authority=barnet, usrn="1"),
        event(event_reference=11, permit_reference_number="P1", event_type="WORK_STOP", work_status_ref="completed",
              event_time=t, work_category="Major", highway_authority=barnet, usrn="1"),
        # a completed stop followed by a later in-progress event: completed only
        event(event_reference=20, permit_reference_number="P2", event_type="WORK_STOP", work_status_ref="completed",
              event_time="2025-06-05T10:00:00.000Z", highway_authority=barnet, usrn="1"),
        event(event_reference=21, permit_reference_number="P2", event_type="WORK_UPDATE", work_status_ref="in_progress",
              event_time="2025-06-09T10:00:00.000Z", highway_authority=barnet, usrn="1"),
        # in progress under Barnet, completed under Camden
        event(event_reference=30, permit_reference_number="P3", event_type="WORK_START", work_status_ref="in_progress",
              highway_authority=barnet, usrn="2"),
        event(event_reference=31, permit_reference_number="P3", event_type="WORK_STOP", work_status_ref="completed",
              highway_authority=camden, usrn="2", event_time="2025-06-20T10:00:00.000Z"),
        # a completion without a permit reference never excludes and is never listed
        event(event_reference=40, permit_reference_number=None, event_type="WORK_STOP", work_status_ref="completed"),
        event(event_reference=41, permit_reference_number="P4", event_type="WORK_START", work_status_ref="in_progress",
              highway_authority=barnet, usrn="3", street_name="Mill Lane"),
        # one street under two street names gives two score rows
        event(event_reference=42, permit_reference_number="P5", event_type="WORK_START", work_status_ref="in_progress",
              highway_authority=barnet, usrn="3", street_name="Mill Lane "),
        # an unparseable time counts as oldest
        event(event_reference=50, permit_reference_number="P6", event_type="WORK_START", work_status_ref="in_progress",
              event_time="not a time", work_category="Major"),
        event(event_reference=49, permit_reference_number="P6", event_type="WORK_START", work_status_ref="in_progress",
              event_time="2025-06-02T10:00:00.000Z", work_category="Minor"),
    ]
    return write_tables(spark, os.path.join(folder, "t"), events=events)


def test_ties_and_completion_order(spark, edge_folder):
    done = {r.permit_reference_number: r for r in jobs.completed_works_england(spark, edge_folder).collect()}
    open_ = {r.permit_reference_number: r for r in jobs.in_progress_works_england(spark, edge_folder).collect()}
    assert done["P1"].work_category == "Major"
    assert "P2" in done and "P2" not in open_
    assert "P3" in done and "P3" not in open_
    assert set(open_) == {"P4", "P5", "P6"}
    assert open_["P6"].work_category == "Minor"
    assert None not in done


def test_london_exclusion_is_per_authority(spark, edge_folder):
    done = {r.permit_reference_number for r in jobs.completed_works_london(spark, edge_folder).collect()}
    open_ = {r.permit_reference_number for r in jobs.in_progress_works_london(spark, edge_folder).collect()}
    assert "P3" in done and "P3" in open_
    overlap = [r.permit_reference_number for r in jobs.check_lists_disjoint_london(spark, edge_folder).collect()]
    assert overlap == ["P3"]
    assert jobs.check_lists_disjoint_england(spark, edge_folder).count() == 0


def test_two_street_names_two_rows(spark, edge_folder):
    rows = [r for r in jobs.impact_scores_england(spark, edge_folder).collect() if r.usrn == "3"]
    assert sorted(r.street_name for r in rows) == ["Mill Lane", "Mill Lane "]


def test_collaboration_counts(spark, tmp_path):
    # made-up permits: collaboration Yes, No, NULL and an unknown value
    evs = [event(event_reference=i, permit_reference_number=f"C{i}", event_type="WORK_START",
                 work_status_ref="in_progress", highway_authority="X", collaborative_working=v)
           for i, v in enumerate(["Yes", "No", None, "Maybe"])]
    folder = write_tables(spark, str(tmp_path / "t"), events=evs)
    row = jobs.collaboration_overview(spark, folder).collect()
    assert [(r.collab_yes_count, r.collab_no_count, r.total_works_count) for r in row] == [(1, 2, 4)]


def test_licence_text_no_still_counts(spark, tmp_path):
    evs = [event(event_reference=1, permit_reference_number="T1", event_type="WORK_START",
                 work_status_ref="in_progress", highway_authority="X", promoter_swa_code="052")]
    orgs = [{"swa_code": "52.0", "account_name": "MADE UP TELECOM", "ofcom_licence": "No"}]
    folder = write_tables(spark, str(tmp_path / "t"), events=evs, organisations=orgs)
    assert [r.sector for r in jobs.collaboration_overview(spark, folder).collect()] == ["Telecoms"]


def test_weighting_joins_code_as_text_and_zero_length(spark, tmp_path):
    evs = [
        event(event_reference=1, permit_reference_number="W1", event_type="WORK_START", work_status_ref="in_progress",
              highway_authority="MADE UP COUNCIL", highway_authority_swa_code="0540", usrn="1"),
        event(event_reference=2, permit_reference_number="W2", event_type="WORK_START", work_status_ref="in_progress",
              highway_authority="ZERO COUNCIL", highway_authority_swa_code="777", usrn="2"),
    ]
    orgs = [{"swa_code": "540", "account_name": "MADE UP COUNCIL", "account_type": "District"},
            {"swa_code": "777", "account_name": "ZERO COUNCIL", "account_type": "District"}]
    auth = [{"id": 1, "name": "Made Up", "region_id": 1, "ons_code": "E1"},
            {"id": 2, "name": "Zero", "region_id": 1, "ons_code": "E2"}]
    from .builders import flows, lengths
    folder = write_tables(spark, str(tmp_path / "t"), events=evs, organisations=orgs, authorities=auth,
                          road_lengths=[lengths("E1", "10"), lengths("E2", "0")],
                          traffic_flows=[flows("E1", 100.0), flows("E2", 100.0)])
    rows = jobs.impact_scores_england(spark, folder).collect()
    assert len(rows) == 2 and all(r.weighted_impact_level is None for r in rows)


def test_successor_chains_and_cycles(spark, tmp_path):
    from kerbwise.plans.register import resolve_successor_codes

    # made-up register codes: 1 -> 2 -> 3 (3 not registered), 4 -> 4, 5 <-> 6, 7 -> 5, 8 alone,
    # 9 listed twice with successors 1 and 2 (the smaller wins)
    pairs = [("1", "2"), ("2", "0003"), ("4", "4.0"), ("5", "6"), ("6", "5"), ("7", "5"), ("8", "nan"),
             ("9", "2"), ("9", "1"), ("x", "1")]
    rows = [{"swa_code": a, "swa_code_of_new_company": b} for a, b in pairs]
    from .builders import write_tables
    folder = write_tables(spark, str(tmp_path / "t"), organisations=rows)
    reg = spark.read.parquet(f"{folder}/organisations.parquet")
    got = {r.swa_code_int: (r.final_code, r.steps, r.in_cycle) for r in resolve_successor_codes(reg).collect()}
    assert got == {
        1: (3, 2, False), 2: (3, 1, False), 4: (None, None, True), 5: (None, None, True),
        6: (None, None, True), 7: (None, None, True), 8: (8, 0, False), 9: (3, 3, False),
    }


def test_repeat_excavations_match_brute_force(spark, tmp_path):
    import random

    rng = random.Random(7)
    day = 86_400
    base = dt.datetime(2025, 1, 1)
    evs, comps = [], []
    for i in range(400):
        street = rng.choice(["1", "2", "3"])
        promoter = rng.choice(["10", "20", "30"])
        # coarse times so that equal instants, same-day and 90-day boundaries all occur
        when = base + dt.timedelta(seconds=rng.choice([0, 3600, 7200]) + day * rng.choice(range(0, 200, 3)))
        if rng.random() < 0.05:
            when = base + dt.timedelta(days=90)
        ts = when.strftime("%Y-%m-%dT%H:%M:%S.000Z")
        permit = f"R{i:04d}"
        evs.append(event(event_reference=i, permit_reference_number=permit, event_type="WORK_STOP",
                         work_status_ref="completed", usrn=street, promoter_swa_code=promoter, event_time=ts))
        comps.append((int(street), permit, int(promoter), when))
    folder = write_tables(spark, str(tmp_path / "t"), events=evs)
    got = {r.permit_reference_number: (r.previous_permit, round(r.days_since, 9))
           for r in jobs.street_repeat_excavations(spark, folder).collect()}
    expected = {}
    for street, permit, promoter, when in comps:
        best = None
        for s2, p2, pr2, w2 in comps:
            if s2 == street and pr2 != promoter and w2 < when and (when - w2) <= dt.timedelta(days=90):
                if best is None or (w2, _desc(p2)) > (best[1], _desc(best[0])):
                    best = (p2, w2)
        if best is not None:
            expected[permit] = (best[0], round((when - best[1]).total_seconds() / day, 9))
    assert got == expected and len(expected) > 50


def _desc(text):
    """Sort key that orders strings in reverse (the smaller permit wins ties)."""
    return tuple(-ord(ch) for ch in text) + (0,)
