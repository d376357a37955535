"""Jobs over the whole event table shuffle and keep no more than they need (made-up rows)."""

from pyspark.sql import functions as F

from kerbwise.plans.events import dedupe_permit_events
from kerbwise.schemas import EVENT_SCHEMA
from kerbwise.sinks import tables
from kerbwise.streaming import live

from .builders import event


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _events(spark, rows):
    return spark.createDataFrame([tuple(e.get(c) for c in EVENT_SCHEMA.fieldNames()) for e in rows], EVENT_SCHEMA)


def test_bucketed_table_is_joined_without_a_shuffle_of_its_rows(spark, tmp_path):
    path = str(tmp_path / "it's a table")
    new = spark.range(5).select(F.col("id").alias("k"), F.lit("new").alias("v"))
    tables.replace_bucketed_table(new.withColumn("v", F.lit("old")), path, "k", 4)
    old = tables.read_bucketed_table(spark, path, "k")
    joined = old.join(new.where("k > 2").repartition(4, "k").withColumnRenamed("v", "w"), "k", "full_outer")
    assert _plan(joined).count("Exchange hashpartitioning") == 1
    tables.replace_bucketed_table(joined.select("k", F.coalesce("w", "v").alias("v")), path, "k", 4)
    rows = sorted(map(tuple, tables.read_bucketed_table(spark, path, "k").collect()))
    assert rows == [(0, "old"), (1, "old"), (2, "old"), (3, "new"), (4, "new")]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("bucketed_")]


def test_permit_stream_keeps_its_state_in_the_table_alone(spark, tmp_path):
    for n, refs in enumerate([[1, 2], [2, 3]]):  # event 2 arrives in both files
        rows = [event(event_reference=i, permit_reference_number="P") for i in refs]
        _events(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/events/{n}")
        arrived = live.read_event_stream(spark, f"{tmp_path}/events")
        live.permit_state_query(arrived, f"{tmp_path}/table", f"{tmp_path}/progress").awaitTermination()
    assert [(r.event_reference, r.events) for r in live.read_permit_state(spark, f"{tmp_path}/table").collect()] == [(3, 3)]
    assert not (tmp_path / "progress" / "state").exists()


def test_events_without_copies_are_not_moved(spark):
    """Only rows with a repeated reference are shuffled to be compared (made-up events)."""
    fields = {"event_reference": F.col("id"), "version": F.lit(1).cast("long"), "year": F.lit(2025), "month": F.lit(6)}
    rows = spark.range(0, 400, 1, 4).select(
        *[fields.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in EVENT_SCHEMA.fields])
    copies = rows.where("event_reference < 10")
    same_reference = copies.withColumn("town", F.lit("elsewhere"))
    no_reference = copies.withColumn("event_reference", F.lit(None).cast("long"))
    events = rows.union(copies).union(same_reference).union(no_reference)
    place = F.spark_partition_id().alias("place")
    before = {r.event_reference: r.place for r in rows.where("event_reference >= 10").select("event_reference", place).collect()}
    got = dedupe_permit_events(events)
    after = got.select("event_reference", place).collect()
    assert {r.event_reference: r.place for r in after if r.event_reference in before} == before
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, events.distinct().collect()), key=str)
    assert got.count() == 400 + 10 + 1
