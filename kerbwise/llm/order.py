"""Positions in a global order without sorting everything in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_range(df: DataFrame, key: str, column: str = "range") -> DataFrame:
    """Number the ranges of a numeric key: rows of a lower range have smaller keys. There are as
    many ranges of about equal row count as the session has shuffle partitions. Null keys get
    range -1."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(df.approxQuantile(key, [i / n for i in range(1, n)], 0.2 / n))) if n > 1 else []
    splits = [float("-inf"), *cuts, float("inf")]
    keyed = df.withColumn("_key", F.col(key).cast("double"))
    if len(splits) > 2:
        ranged = Bucketizer(splits=splits, inputCol="_key", outputCol=column, handleInvalid="keep").transform(keyed)
    else:
        ranged = keyed.withColumn(column, F.lit(0.0))
    number = F.when(F.col("_key").isNull(), -1).otherwise(F.col(column).cast("int"))
    return ranged.withColumn(column, number).drop("_key")


def with_start(df: DataFrame, key: str, size: str, ties: list[str], column: str = "start") -> DataFrame:
    """Add the sum of `size` over all rows before each row, ordered by key (nulls first), then by
    the `ties` columns. Every range is summed on its own; only one total per range is combined."""
    ranged = with_range(df, key)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(F.sum(size).alias("total"))
    offsets = totals.select("range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("range").orderBy(F.asc_nulls_first(key), *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        # one row per range, as many as shuffle partitions
        ranged.join(F.broadcast(offsets), "range")
        .withColumn(column, F.col("offset") + F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .drop("range", "offset")
    )
