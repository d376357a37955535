"""Round trips through the file loaders, incremental ingest and the streaming jobs (made-up rows)."""

import json
import os
import random
import sqlite3
import struct
import uuid
import zipfile

import pytest

from kerbwise import jobs
from kerbwise.plans import events as ev
from kerbwise.schemas import EVENT_SCHEMA
from kerbwise.sinks.tables import read_table
from kerbwise.sources.archives import RECORD_BYTES, csv_records, read_zipped_json
from kerbwise.streaming import live

from .builders import event, write_tables


def _write_zip(path, members):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members:
            zf.writestr(name, text)


def _doc(ref, permit, nested=True, **fields):
    top = {"version": 1, "event_reference": ref, "event_type": "WORK_START",
           "event_time": "2025-07-01T10:00:00.000Z", "object_type": "PERMIT", "object_reference": permit}
    inner = {"permit_reference_number": permit, "work_status_ref": "in_progress", **fields}
    if nested:
        top["object_data"] = inner
    else:
        top.update(inner)
    return json.dumps(top, ensure_ascii=False)


def _most_tasks(spark, action) -> int:
    """The largest number of tasks in a stage of what `action` runs."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info is not None)


@pytest.fixture()
def small_blocks(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_one_archive_is_read_by_several_tasks(spark, tmp_path, small_blocks):
    rng = random.Random(5)
    members = [(f"x/{n}.json", "".join(rng.choices("abcdefghij é", k=rng.randrange(400)))) for n in range(2000)]  # made up
    path = tmp_path / "landing" / "2025" / "07.zip"
    os.makedirs(path.parent)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.mkdir("x")
        for n, (name, text) in enumerate(members):
            zf.writestr(name, text, compress_type=zipfile.ZIP_STORED if n % 3 else None)
    docs = read_zipped_json(spark, str(tmp_path / "landing"))
    assert sorted((r.member_name, r.body) for r in docs.collect()) == sorted(members)
    assert {r.archive_path for r in docs.select("archive_path").distinct().collect()} == {"2025/07.zip"}
    assert _most_tasks(spark, read_zipped_json(spark, str(tmp_path / "landing")).collect) > 5


def test_archive_members_that_hold_a_mark_and_broken_archives(spark, tmp_path):
    body = "made-up text with a mark PK\x03\x04 and another PK\x03\x04"
    path = tmp_path / "landing" / "2025" / "07.zip"
    _write_zip(str(path), [("a.json", body), ("b.json", ""), ("c.json", body * 2)])  # stored as they are
    docs = read_zipped_json(spark, str(tmp_path / "landing"))
    assert sorted((r.member_name, r.body) for r in docs.collect()) == [("a.json", body), ("b.json", ""), ("c.json", body * 2)]
    whole = path.read_bytes()
    for broken in (whole[:-60], whole[:200], whole.replace(b"made-up", b"changed", 1), b"<html>not an archive</html>"):
        path.write_bytes(broken)
        with pytest.raises(Exception, match="BadZipFile"):
            read_zipped_json(spark, str(tmp_path / "landing")).collect()


def test_csv_records_end_outside_quotes():
    text = 'a,"1\n""2"""\r\nb,5" pipe\n"c\n,",""\nd'
    assert list(csv_records(text.splitlines(keepends=True))) == ['a,"1\n""2"""', 'b,5" pipe', '"c\n,",""', "d"]
    lost = ['x,"never closed\n', *["y\n"] * RECORD_BYTES]
    assert list(csv_records(lost))[:2] == ['x,"never closed', "y"]


def _gpkg(path, features):
    con = sqlite3.connect(path)
    con.executescript(
        "CREATE TABLE gpkg_contents (table_name TEXT, data_type TEXT);"
        "CREATE TABLE gpkg_geometry_columns (table_name TEXT, column_name TEXT);"
        "CREATE TABLE streets (fid INTEGER PRIMARY KEY, geom BLOB, street_type TEXT, usrn INTEGER);"
        "INSERT INTO gpkg_contents VALUES ('streets', 'features');"
        "INSERT INTO gpkg_geometry_columns VALUES ('streets', 'geom');")
    con.executemany("INSERT INTO streets (geom, street_type, usrn) VALUES (?, ?, ?)", features)
    con.commit()
    con.close()


def _line_blob(points):
    wkb = struct.pack("<BII", 1, 5, 1) + struct.pack("<BII", 1, 2, len(points))
    for x, y in points:
        wkb += struct.pack("<dd", x, y)
    return b"GP" + bytes([0, 1]) + struct.pack("<i", 27700) + wkb


def test_ingest_resumes_from_checkpoint(spark, tmp_path):
    landing, store, ckpt = str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    _write_zip(f"{landing}/2025/07.zip", [("a.json", _doc(1, "P1")), ("b.json", _doc(2, "P2"))])
    first = jobs.ingest_new_archives(spark, landing, store, ckpt)
    assert first.count() == 2
    _write_zip(f"{landing}/2025/08.zip", [("c.json", _doc(3, "P3"))])
    second = jobs.ingest_new_archives(spark, landing, store, ckpt)
    assert sorted(r.event_reference for r in second.collect()) == [1, 2, 3]
    # nothing new: a third run changes nothing
    assert jobs.ingest_new_archives(spark, landing, store, ckpt).count() == 3
    # July delivered again (under a new landing folder) replaces July instead of adding rows
    _write_zip(f"{landing}/redelivered/2025/07.zip", [("a.json", _doc(1, "P1")), ("z.json", _doc(7, "P7"))])
    again = jobs.ingest_new_archives(spark, landing, store, ckpt)
    assert sorted(r.event_reference for r in again.collect()) == [1, 3, 7]


def _split_events(spark, folder, events):
    for i, rows in enumerate(events):
        spark.createDataFrame([tuple(e.get(n) for n in EVENT_SCHEMA.fieldNames()) for e in rows], EVENT_SCHEMA) \
            .coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def test_streaming_restart_matches_batch(spark, tmp_path):
    late = event(event_reference=1, permit_reference_number="S1", event_type="WORK_START",
                 event_time="2025-06-01T08:10:00.000Z", highway_authority_swa_code="9")
    later = event(event_reference=2, permit_reference_number="S1", event_type="WORK_STOP",
                  event_time="2025-06-01T09:30:00.000Z", highway_authority_swa_code="9")
    other = event(event_reference=3, permit_reference_number="S2", event_time="2025-06-01T08:50:00.000Z",
                  highway_authority_swa_code=None)
    landing = str(tmp_path / "events")
    _split_events(spark, landing, [[later, other, other]])
    table, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    state_table, state_ckpt = str(tmp_path / "state"), str(tmp_path / "state_ckpt")
    live.hourly_event_counts_query(live.read_event_stream(spark, landing), table, ckpt).awaitTermination()
    live.permit_state_query(live.read_event_stream(spark, landing), state_table, state_ckpt).awaitTermination()
    _split_events(spark, landing + "/more", [[late, later]])  # a late event and a repeat arrive after a stop
    live.hourly_event_counts_query(live.read_event_stream(spark, landing), table, ckpt).awaitTermination()
    live.permit_state_query(live.read_event_stream(spark, landing), state_table, state_ckpt).awaitTermination()
    counts = {(r.highway_authority_swa_code, r.hour_start.hour): r.events
              for r in live.read_hourly_event_counts(spark, table).collect()}
    assert counts == {("9", 9): 1, (None, 8): 1, ("9", 8): 1}
    state = {r.permit_reference_number: (r.event_reference, r.events)
             for r in live.read_permit_state(spark, state_table).collect()}
    assert state == {"S1": (2, 2), "S2": (3, 1)}


def test_upsert_state_order_free_and_idempotent(spark, tmp_path):
    rows = [
        event(event_reference=1, permit_reference_number="U1", month=5, event_time="2025-05-30T08:00:00.000Z"),
        event(event_reference=2, permit_reference_number="U1", month=6, event_time="2025-05-29T08:00:00.000Z"),
        event(event_reference=3, permit_reference_number="U2", month=6, event_time="2025-06-02T08:00:00.000Z"),
        event(event_reference=3, permit_reference_number="U2", month=6, event_time="2025-06-02T08:00:00.000Z"),
    ]
    folder = write_tables(spark, str(tmp_path / "t"), events=rows)
    events = spark.read.parquet(f"{folder}/permit_events.parquet")
    from kerbwise.plans.state import PermitStateStore
    store = PermitStateStore(spark, str(tmp_path / "s"))
    store.merge_month(events, 2025, 6)
    store.merge_month(events, 2025, 5)
    store.merge_month(events, 2025, 6)
    got = {r.permit_reference_number: (r.event_reference, r.events) for r in store.table().collect()}
    expected = {r.permit_reference_number: (r.event_reference, r.events)
                for r in ev.permit_current_state(events).collect()}
    assert got == expected == {"U1": (1, 2), "U2": (3, 1)}


def test_geometry_to_wkt_keeps_failed_rows(spark):
    from kerbwise.sources.geopackage import geometry_to_wkt

    rows = [(1, bytearray(_line_blob([(0.0, 0.0), (2.5, 1.0)]))), (2, bytearray(b"GP\x00\x01junk")), (3, None)]
    df = spark.createDataFrame(rows, "usrn long, geometry binary")
    got = {r.usrn: (r.geometry, r._error is not None) for r in geometry_to_wkt(df).collect()}
    assert got == {1: ("MULTILINESTRING ((0 0, 2.5 1))", False), 2: (None, True), 3: (None, False)}
