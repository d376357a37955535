"""Writing stored tables: replace, replace parts, replace partitions, append, and load reports.

A replaced table has two slots. A new version goes to the slot that is not in use, and one small
record, written last, makes it the current one: whatever stops a write, readers find the old version
whole. `read_table` reads such a table, during a write too. Months of the event table are replaced in
place (`replace_partitions`); rerunning a load replaces exactly what it wrote before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Declared columns in declared order, cast to declared types; missing ones are NULL."""
    present = set(df.columns)
    cols: list[Column] = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            cols.append((c if df.schema[f.name].dataType == f.dataType else c.try_cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


COMMITS = "commit long, part string, slot int"


def _slots(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """(commit, slot) in use for each part of a replaced table. One small row per part and write."""
    newest = spark.read.schema(COMMITS).parquet(f"{path}/commits").groupBy("part").agg(
        F.max(F.struct("commit", "slot")).alias("used")
    )
    return {r["part"]: (r["used"]["commit"], r["used"]["slot"]) for r in newest.collect()}


def _slots_or_none(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    try:
        return _slots(spark, path)
    except AnalysisException:  # nothing stored yet
        return {}


def _commit(spark: SparkSession, path: str, used: dict[str, tuple[int, int]], slots: dict[str, int]) -> None:
    """Make the given slots the current ones: a single file that appears whole or not at all."""
    number = max((commit for commit, _ in used.values()), default=0) + 1
    rows = [(number, part, slot) for part, slot in slots.items()]
    spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` with `df`, which may be built on the table itself, and return
    what is stored. Only one job may write a table at a time."""
    spark = df.sparkSession
    used = _slots_or_none(spark, path)
    slot = 1 - used[""][1] if used else 0
    df.write.mode("overwrite").parquet(f"{path}/slot={slot}")
    _commit(spark, path, used, {"": slot})
    return read_table(spark, path, df.schema)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current version of a table written by `replace_table`; an `AnalysisException` if there is
    none."""
    slot = _slots(spark, path)[""][1]
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path}/slot={slot}")


def replace_bucketed_table(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """`replace_table` for a table that is joined on `key` again and again: its rows are stored in
    buckets of equal hash, so that later joins need not shuffle them."""
    spark = df.sparkSession
    used = _slots_or_none(spark, path)
    slot = 1 - used[""][1] if used else 0
    name = f"bucketed_{uuid.uuid4().hex}"
    try:
        df.write.mode("overwrite").bucketBy(buckets, key).option("path", f"{path}/slot={slot}").saveAsTable(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # only its name: the rows stay at their path
    _commit(spark, path, used, {"": slot, "buckets": buckets})


def stored_buckets(spark: SparkSession, path: str) -> int | None:
    """Number of buckets of a table written by `replace_bucketed_table`; None if there is none."""
    return _slots_or_none(spark, path).get("buckets", (0, None))[1]


def read_bucketed_table(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The current version of a table written by `replace_bucketed_table`; an `AnalysisException` if
    there is none."""
    used = _slots(spark, path)
    folder, buckets = f"{path}/slot={used[''][1]}", used["buckets"][1]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(folder).schema)
    name, location = f"bucketed_{uuid.uuid4().hex}", folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS "
              f"LOCATION '{location}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")  # only its name: the rows stay at their path


def replace_parts(df: DataFrame, path: str, part: str, values: Sequence) -> None:
    """Replace those parts of a table that `values` of the column `part` name with the rows of `df`,
    which holds rows for each of them. All parts change at once; the others stay."""
    spark = df.sparkSession
    used = _slots_or_none(spark, path)
    slots = {str(v): 1 - used.get(str(v), (0, 1))[1] for v in values}
    second = [v for v in values if slots[str(v)]]
    rows = df.withColumn("slot", F.when(F.col(part).isin(second), 1).otherwise(0) if second else F.lit(0))
    replace_partitions(rows, f"{path}/parts", [part, "slot"])
    _commit(spark, path, used, slots)


def read_parts(spark: SparkSession, path: str, part: str, values: Iterable | None = None) -> DataFrame | None:
    """Rows of the given parts (all by default) of a table written by `replace_parts`; None if none
    of them is stored."""
    chosen = None if values is None else {str(v) for v in values}
    folders = [
        f"{path}/parts/{part}={value}/slot={slot}"
        for value, (_, slot) in _slots_or_none(spark, path).items() if chosen is None or value in chosen
    ]
    if not folders:
        return None
    return spark.read.option("basePath", f"{path}/parts").parquet(*folders).drop("slot")


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       replaced: Iterable[tuple] = ()) -> None:
    """Replace only the partitions of `path` that `df` holds rows for; others stay.

    `replaced` names partitions that this load replaces in any case: those for which `df` has no
    rows are left empty, so that nothing of an earlier load survives in them. Rows are dealt out
    by partition and size first, so each partition gets few files.
    """
    keys = list(partition_by)
    (df.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*keys).parquet(path))
    replaced = set(replaced)
    if not replaced:
        return
    filled = {tuple(r) for r in df.select(*keys).distinct().collect()}
    for values in sorted(replaced - filled):
        folder = "/".join([path, *(f"{k}={v}" for k, v in zip(keys, values, strict=True))])
        df.limit(0).drop(*keys).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def append_rows(df: DataFrame, path: str, schema: T.StructType | None = None, by: str = "name") -> None:
    """Append rows, matched to `schema` by column name or by position, cast to its types."""
    if schema is not None:
        if by == "position":
            df = df.toDF(*[f.name for f in schema.fields][: len(df.columns)])
        elif by != "name":
            raise ValueError("by must be 'name' or 'position'")
        df = conform_schema(df, schema)
    df.write.mode("append").parquet(path)


def load_report(df: DataFrame, error_col: str = "_error") -> DataFrame:
    """One row: rows processed and rows rejected (rows whose `error_col` is set)."""
    return df.agg(F.count(F.lit(1)).alias("rows_processed"), F.count(F.col(error_col)).alias("rows_rejected"))


def load_errors(df: DataFrame, error_col: str = "_error") -> DataFrame:
    """Each distinct error message of a load with the number of rows it rejected."""
    return df.where(F.col(error_col).isNotNull()).groupBy(F.col(error_col).alias("error")).agg(
        F.count(F.lit(1)).alias("rows")
    )
