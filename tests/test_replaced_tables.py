"""Replaced tables keep their old version until the new one is complete (made-up rows)."""

import pytest

from kerbwise.schemas import EVENT_SCHEMA
from kerbwise.sinks import tables
from kerbwise.streaming import live

from .builders import event


def _values(df):
    return sorted(r.v for r in df.collect())


def test_table_is_whole_at_any_moment(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    assert _values(tables.replace_table(spark.createDataFrame([("a",), ("b",)], "v string"), path)) == ["a", "b"]
    new = spark.createDataFrame([("c",)], "v string")
    with pytest.raises(Exception):  # stops while rows are written
        tables.replace_table(new.selectExpr("v", "raise_error('stop') as x"), path)
    assert _values(tables.read_table(spark, path)) == ["a", "b"]
    with monkeypatch.context() as patch:  # stops after the rows, before the switch
        patch.setattr(tables, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.replace_table(new, path)
    old = tables.read_table(spark, path)
    assert _values(old) == ["a", "b"]
    # the next version may be built on the current one, which stays readable
    assert _values(tables.replace_table(old.union(new), path)) == ["a", "b", "c"]
    assert _values(old) == ["a", "b"]
    assert _values(tables.replace_table(new.where("false"), path)) == []


def test_parts_change_together(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "v string, part int")
    assert tables.read_parts(spark, path, "part") is None
    tables.replace_parts(rows, path, "part", [1, 2, 3])
    new = spark.createDataFrame([("x", 1), ("y", 3)], "v string, part int")
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.replace_parts(new, path, "part", [1, 3])
    assert _values(tables.read_parts(spark, path, "part")) == ["a", "b", "c"]
    for _ in range(2):
        tables.replace_parts(new, path, "part", [1, 3])
        assert _values(tables.read_parts(spark, path, "part")) == ["b", "x", "y"]
    assert _values(tables.read_parts(spark, path, "part", [2])) == ["b"]


@pytest.mark.parametrize("stop", ["before the switch", "after the switch"])
def test_state_survives_a_stop_while_it_is_written(spark, tmp_path, monkeypatch, stop):
    def land(n, refs):
        rows = [event(event_reference=i, permit_reference_number=f"P{i % 3}", event_time=f"2025-06-01T08:0{i}:00.000Z") for i in refs]
        table = spark.createDataFrame([tuple(e.get(c) for c in EVENT_SCHEMA.fieldNames()) for e in rows], EVENT_SCHEMA)
        table.coalesce(1).write.parquet(f"{tmp_path}/events/{n}")

    def run():
        events = live.read_event_stream(spark, f"{tmp_path}/events")
        live.permit_state_query(events, f"{tmp_path}/state", f"{tmp_path}/progress").awaitTermination()

    def state():
        rows = live.read_permit_state(spark, f"{tmp_path}/state").collect()
        return sorted((r.permit_reference_number, r.event_reference, r.events) for r in rows)

    land(1, [1, 2, 3, 4])
    run()
    before = state()
    assert before == [("P0", 3, 1), ("P1", 4, 2), ("P2", 2, 1)]
    land(2, [4, 5, 7])
    switch = tables._commit

    def stopped(*args):
        if stop == "after the switch":
            switch(*args)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_commit", stopped)
        with pytest.raises(Exception):
            run()
    after = [("P0", 3, 1), ("P1", 7, 3), ("P2", 5, 2)]
    assert state() == (before if stop == "before the switch" else after)
    run()
    assert state() == after
    run()  # nothing new
    assert state() == after
