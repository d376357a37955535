"""Merging events into a stored permit-state table, by file month or as they arrive.

The state table holds one row per permit: its latest event (by event time, then event reference)
and the set of its event references. A merge summarises the incoming events per permit and
combines them with the stored rows by a full outer join on the permit reference: the later event
wins and the sets are united. Both steps are idempotent and independent of merge order, so the
result does not depend on the order events arrive in and merging events again changes nothing.

The state is stored in buckets by permit reference, so a merge shuffles only the incoming events and
not the state. Each merge writes the state anew beside the current one and then switches to it
(`sinks.tables.replace_bucketed_table`), so a merge that stops midway leaves the state as it was.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.latest import ORDER_REF, ORDER_TIME, latest_struct
from ..schemas import EVENT_COLUMNS
from ..sinks.tables import read_bucketed_table, replace_bucketed_table, stored_buckets
from .works import PERMIT, scan_month

PAYLOAD = [c for c in EVENT_COLUMNS if c != PERMIT]
MAX_BUCKETS = 64


class PermitStateStore:
    """Stored permit state under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/state"

    def current(self) -> DataFrame | None:
        try:
            return read_bucketed_table(self.spark, self.path, PERMIT)
        except AnalysisException:  # nothing has been merged yet
            return None

    def merge(self, events: DataFrame) -> None:
        """Merge events into the state."""
        buckets = stored_buckets(self.spark, self.path) or min(
            MAX_BUCKETS, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        # dealt out as the state is, so that the two can be joined without another shuffle
        merged = events.where(F.col(PERMIT).isNotNull()).repartition(buckets, PERMIT).groupBy(PERMIT).agg(
            latest_struct(PAYLOAD).alias("_best"), F.collect_set("event_reference").alias("event_references"),
        )
        old = self.current()
        if old is not None:
            prior = old.select(
                PERMIT, F.struct(F.col(ORDER_TIME), F.col(ORDER_REF), *[F.col(c) for c in PAYLOAD]).alias("_old"),
                F.col("event_references").alias("_old_references"),
            )
            merged = prior.join(merged, PERMIT, "full_outer").select(
                PERMIT, F.greatest("_old", "_best").alias("_best"),
                F.coalesce(F.array_union("_old_references", "event_references"), "_old_references", "event_references")
                .alias("event_references"),
            )
        snapshot = merged.select(
            PERMIT, f"_best.{ORDER_TIME}", f"_best.{ORDER_REF}",
            *[F.col(f"_best.{c}").alias(c) for c in PAYLOAD], "event_references",
        )
        replace_bucketed_table(snapshot, self.path, PERMIT, buckets)

    def merge_month(self, events: DataFrame, year: int, month: int) -> None:
        """Merge one file month of `events` into the state."""
        self.merge(scan_month(events, year, month))

    def table(self) -> DataFrame:
        """The current state: 48 event columns and `events`."""
        cur = self.current()
        if cur is None:
            raise ValueError("nothing has been merged yet")
        return cur.select(*EVENT_COLUMNS, F.size("event_references").cast("bigint").alias("events"))


def file_months(events: DataFrame) -> list[tuple[int, int]]:
    """The (year, month) file months present, in order (a small list: one entry per month)."""
    rows = events.select("year", "month").distinct().orderBy("year", "month").collect()
    return [(int(r["year"]), int(r["month"])) for r in rows]


def upsert_permit_state(events: DataFrame, root: str) -> DataFrame:
    """Merge every file month of `events` in (year, month) order into the state under `root`."""
    store = PermitStateStore(events.sparkSession, root)
    for year, month in file_months(events):
        store.merge_month(events, year, month)
    return store.table()
