"""Structured Streaming jobs over arriving permit events.

Events may arrive in any order, late, and more than once. The permit state is merged into its stored
table batch by batch. The hourly counts deduplicate on the event reference in streaming state, keep
their aggregation in the state store (checkpointed, so a restart neither loses nor double counts), and
upsert the changed groups into a stored table from `foreachBatch`, rewriting only the parts that
changed. All changes of a batch become current together, after they are written, so a job can stop at
any point and go on later.

No watermark is set: late events must still count, so state is kept for every key. Sessions
from `session.build_session` use the RocksDB state store provider, which keeps that state on
executor disks and in the checkpoint folder rather than in JVM memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import iso_timestamp
from ..plans.state import PermitStateStore
from ..schemas import EVENT_SCHEMA
from ..sinks.tables import read_parts, replace_parts


def read_event_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of permit events from Parquet files arriving in `folder`.

    For an event table stored as one folder (for example partitioned by `year=/month=`) pass
    that folder; `file_glob` selects one table's file inside a folder of several tables.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("recursiveFileLookup", True).parquet(folder)


def _upsert(batch: DataFrame, table_path: str, keys: Sequence[str], part: str) -> None:
    """Merge changed rows into the table: each touched part is written anew with the new rows in place
    of rows of equal keys, and all of them become current at once. A stop before that leaves the table
    as it was; a replayed batch changes nothing."""
    spark = batch.sparkSession
    changed = batch.persist()
    try:
        touched = [r[0] for r in changed.select(part).distinct().collect()]
        if not touched:
            return
        merged, old = changed, read_parts(spark, table_path, part, touched)
        if old is not None:
            new_keys = changed.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
            same_key = reduce(lambda a, b: a & b, [old[k].eqNullSafe(new_keys[f"_new_{k}"]) for k in keys])
            merged = old.join(new_keys, same_key, "left_anti").unionByName(changed)
        replace_parts(merged, table_path, part, touched)
    finally:
        changed.unpersist()


def hourly_event_counts_query(events: DataFrame, table_path: str, checkpoint: str):
    """Start the live count of distinct events per (authority code, hour); returns the query.

    The stored table holds `highway_authority_swa_code, hour_start, events`, partitioned by the
    month of `hour_start`. Run with `trigger(availableNow=True)` semantics: process what has
    arrived, then stop; a later start resumes from the checkpoint.
    """
    ts = iso_timestamp(F.col("event_time"))
    counts = (
        events.select("event_reference", "highway_authority_swa_code", F.date_trunc("hour", ts).alias("hour_start"))
        .where(F.col("hour_start").isNotNull())
        .dropDuplicates(["event_reference"])
        .groupBy("highway_authority_swa_code", "hour_start")
        .agg(F.count(F.lit(1)).alias("events"))
    )

    def upsert(batch: DataFrame, _epoch: int) -> None:
        rows = batch.withColumn("month_start", F.trunc(F.to_date("hour_start"), "month"))
        _upsert(rows, table_path, ["highway_authority_swa_code", "hour_start"], "month_start")

    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(upsert).trigger(availableNow=True).start())


def read_hourly_event_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored hourly counts; empty before the first batch."""
    counts = read_parts(spark, table_path, "month_start")
    if counts is None:
        return spark.createDataFrame([], "highway_authority_swa_code string, hour_start timestamp, events bigint")
    return counts.select("highway_authority_swa_code", "hour_start", F.col("events").cast("bigint"))


def permit_state_query(events: DataFrame, table_path: str, checkpoint: str):
    """Start the live permit-state job: latest event and distinct event count per permit.

    Each batch is merged into the stored state (`plans.state`), which knows every event it has taken
    in. So late events and copies in other files count right, a replayed batch changes nothing, and
    the stream itself needs to remember only how far it has read.
    """
    def merge(batch: DataFrame, _epoch: int) -> None:
        PermitStateStore(batch.sparkSession, table_path).merge(batch)

    return (events.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(merge).trigger(availableNow=True).start())


def read_permit_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored permit state; empty before the first batch."""
    store = PermitStateStore(spark, table_path)
    if store.current() is None:
        return spark.createDataFrame([], T.StructType([*EVENT_SCHEMA, T.StructField("events", T.LongType())]))
    return store.table()
