"""Choosing one event per key: the latest by event time, then by event reference.

The choice is an aggregation of `max(struct(order..., payload...))`: Spark combines it map-side
(partial aggregation) before the shuffle, so a key with many events, even one holding a large
share of all rows, reaches the reducer as one row per map task instead of as all of its events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import iso_timestamp

ORDER_TIME = "_order_time"
ORDER_REF = "_order_ref"


def event_order_fields(event_time: str = "event_time", event_reference: str = "event_reference") -> list[Column]:
    """Ordering fields of an event: parsed time (unparseable sorts oldest), then reference."""
    return [
        iso_timestamp(F.col(event_time)).alias(ORDER_TIME),
        F.col(event_reference).alias(ORDER_REF),
    ]


def latest_struct(payload: Sequence[str], when: Column | None = None) -> Column:
    """Aggregate expression: the latest row's `payload` columns as a struct.

    Struct comparison is field by field with NULL lowest, so a NULL (unparseable) time loses to
    any parsed time. `when` limits the candidates to matching rows; none gives NULL.
    """
    s = F.struct(*event_order_fields(), *[F.col(c) for c in payload])
    if when is not None:
        s = F.when(when, s)
    return F.max(s)


def latest_per_key(df: DataFrame, keys: Sequence[str], payload: Sequence[str], when: Column | None = None) -> DataFrame:
    """One row per `keys`: the `payload` columns of the latest (event_time, event_reference) row."""
    agg = df.groupBy(*keys).agg(latest_struct(payload, when).alias("_latest"))
    return agg.where(F.col("_latest").isNotNull()).select(
        *[F.col(k) for k in keys],
        *[F.col(f"_latest.{c}").alias(c) for c in payload if c not in keys],
    )
