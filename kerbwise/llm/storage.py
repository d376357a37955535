"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwise.session import fresh_dir

BATCH_BYTES = 4 << 20  # rows of text that Spark hands to Python at once
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Have the session hand texts to Python a few megabytes at a time from now on. By default a batch
    has 10,000 rows, however long; it is held several times over, by the JVM and by Python. A
    limit that the session names itself stays."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result to a new Parquet table in the shared folder and read it back, so that what
    follows neither repeats its work nor depends on the executors that did it."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
