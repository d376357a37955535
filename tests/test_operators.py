"""The small building blocks: column shaping, appends, register CSV exports and anti joins."""


from pyspark.sql import types as T

from kerbwise.operators.columns import (
    flatten_structs, normalize_headers, strip_column_prefix, stringify_with_nulls, union_months,
)
from kerbwise.plans.works import PERMIT, exclude_completed
from kerbwise.sinks.tables import append_rows, conform_schema
from kerbwise.functions.times import stamp_processed


def test_flatten_and_strip(spark):
    schema = "a int, object_data struct<b: string, c: struct<d: int>, e: array<int>>"
    df = spark.createDataFrame([(1, ("x", (2,), [1, 2]))], schema)
    flat = strip_column_prefix(flatten_structs(df), "object_data.")
    assert flat.columns == ["a", "b", "c.d", "e"]
    assert flat.collect()[0].asDict() == {"a": 1, "b": "x", "c.d": 2, "e": [1, 2]}


def test_headers_and_stringify(spark):
    df = spark.createDataFrame([("nan", float("nan"), 7.0)], "`SWA Code` string, `Gas/Licence` double, v double")
    out = stringify_with_nulls(normalize_headers(df))
    assert out.columns == ["swa_code", "gas_licence", "v"]
    assert out.collect()[0].asDict() == {"swa_code": None, "gas_licence": None, "v": "7.0"}


def test_conform_and_append_by_position(spark, tmp_path):
    target = T.StructType([T.StructField("usrn", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("extra", T.StringType())])
    path = str(tmp_path / "t")
    append_rows(spark.createDataFrame([("12", "a")], "x string, y string"), path, target, by="position")
    append_rows(spark.createDataFrame([("b", "13")], "name string, usrn string"), path, target, by="name")
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r.usrn)
    assert [tuple(r) for r in rows] == [(12, "a", None), (13, "b", None)]
    assert conform_schema(spark.createDataFrame([("x",)], "usrn string"), target).collect()[0].usrn is None


def test_exclude_completed_modes(spark):
    open_ = spark.createDataFrame([("A", "X"), ("B", "X"), (None, "X")], f"{PERMIT} string, highway_authority string")
    done = spark.createDataFrame([("A", "Y")], f"{PERMIT} string, highway_authority string")
    done_null = spark.createDataFrame([("A", "Y"), (None, "Y")], f"{PERMIT} string, highway_authority string")
    none = done.limit(0)
    get = lambda df: sorted((r[PERMIT] or "-") for r in df.collect())
    assert get(exclude_completed(open_, done)) == ["-", "B"]
    assert get(exclude_completed(open_, done, same_authority=True)) == ["-", "A", "B"]
    assert get(exclude_completed(open_, done, null_aware=True)) == ["B"]
    assert get(exclude_completed(open_, done_null, null_aware=True)) == []
    assert get(exclude_completed(open_, none, null_aware=True)) == ["-", "A", "B"]


def test_stamp_and_union(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    u = union_months([a, b])
    stamped = stamp_processed(u, "2025-07-01 00:00:00")
    texted = stamp_processed(u, "2025-07-01 00:00:00", as_text=True)
    assert sorted(r.x for r in stamped.collect()) == [1, 2]
    assert {str(r.date_processed) for r in stamped.collect()} == {"2025-07-01 00:00:00"}
    assert {r.date_time_processed for r in texted.collect()} == {"2025-07-01 00:00:00"}


def _parsed_plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(extended=True)
    return buf.getvalue().split("== Optimized Logical Plan ==")[0]
