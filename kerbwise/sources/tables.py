"""Reading the stored Parquet tables of a deployment folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import EVENT_SCHEMA, PROPERTY_LINK_SCHEMA, REGISTER_SOURCE_SCHEMA, STREET_SCHEMA

TABLE_NAMES: tuple[str, ...] = (
    "permit_events", "permit_event_json", "streets", "property_links", "organisations",
    "authorities", "road_lengths", "traffic_flows",
)


# Tables whose stored layout is fixed; reading them with the declared schema skips schema
# inference. The DfT tables accept text or numbers, so their types are inferred.
DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "permit_events": EVENT_SCHEMA,
    "streets": STREET_SCHEMA,
    "property_links": PROPERTY_LINK_SCHEMA,
    "organisations": REGISTER_SOURCE_SCHEMA,
    "permit_event_json": T.StructType([
        T.StructField("archive_path", T.StringType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
}


class Tables:
    """Lazy access to the tables under `root`, one Parquet file or folder per table.

    `Tables(spark, root).permit_events` reads `{root}/permit_events{suffix}`. A folder partitioned
    by `year=/month=` is read with partition discovery, so month filters prune files.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        # The publisher's times are UTC; dates and hours derived from them are UTC too.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            reader = self.spark.read
            if name in DECLARED_SCHEMAS:
                reader = reader.schema(DECLARED_SCHEMAS[name])
            self._cache[name] = reader.parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)
