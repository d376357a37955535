"""Incremental loading of landed event archives.

A ledger beside the job's progress records every archive it has loaded, by path and modification
time, so each run loads only what landed or changed since. Of several deliveries of a month the
newest counts, and it replaces the month (`plans.loads.load_event_documents`). The ledger is
written after the load: a run that stops in between loads the same archives again, with the same
result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.loads import load_event_documents
from ..sources.archives import read_zipped_json
from ..sources.documents import ARCHIVE_PATTERN

LEDGER_SCHEMA = "path string, modificationTime timestamp"


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException:  # nothing loaded yet
        return spark.createDataFrame([], LEDGER_SCHEMA)


def new_archives(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files that the ledger lacks, with `newest` set for the latest delivery of each month. A
    delivery older than one already loaded for its month is not newest."""
    known = ledger.select("path", "modificationTime", F.lit(True).alias("_loaded"))
    month = F.regexp_extract("path", ARCHIVE_PATTERN, 0)
    # one row per archive; their number is that of deliveries, not of events
    order = Window.partitionBy(month).orderBy(F.desc("modificationTime"), F.desc("path"))
    seen = files.select("path", "modificationTime").join(known, ["path", "modificationTime"], "full")
    return seen.withColumn("newest", F.row_number().over(order) == 1).where("_loaded is null").drop("_loaded")


def ingest_new_archives(spark: SparkSession, landing: str, events_path: str, quarantine_path: str,
                        checkpoint: str) -> None:
    """Load every archive that landed under `landing` since the last run, also one that was
    delivered again under its old path."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
             .option("recursiveFileLookup", True).load(landing))
    ledger_path = f"{checkpoint}/loaded-archives"
    fresh = [tuple(r) for r in new_archives(files, _ledger(spark, ledger_path)).collect()]
    paths = [path for path, _, newest in fresh if newest]
    if paths:
        load_event_documents(read_zipped_json(spark, paths), events_path, quarantine_path)
    if fresh:
        spark.createDataFrame([f[:2] for f in fresh], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger_path)
