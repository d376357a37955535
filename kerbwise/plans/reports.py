"""Reports over the monthly work lists: drill-down, collaboration, emergency works and new connections.

Sector reports join the full register again on the promoter's code number without deduplicating
it, so a permit whose code is listed twice can count in two sectors. Distinct-permit counts are two-level aggregations: first one row per
(group keys, permit), then counts per group. That keeps the work map-side combinable and avoids
the row multiplication Spark's `Expand` plan would need for several distinct counts at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import number_form
from ..functions.scoring import SECTORS, promoter_sector
from ..functions.times import stamp_processed
from ..schemas import PERMIT_DETAIL_COLUMNS
from .works import IMMEDIATE_CATEGORIES, NEW_CONNECTION, PERMIT

LICENCE_ARGS = ("ofcom_licence", "ofgem_electricity_licence", "ofgem_gas_licence", "ofwat_licence")


def filter_emergency(rows: DataFrame) -> DataFrame:
    """Works whose category is exactly `Immediate - emergency` or `Immediate - urgent`."""
    return rows.where(F.col("work_category").isin(*IMMEDIATE_CATEGORIES))


def filter_new_connections(rows: DataFrame) -> DataFrame:
    """Works whose activity is exactly `New service connection`."""
    return rows.where(F.col("activity_type") == F.lit(NEW_CONNECTION))


def street_permit_details(listed: DataFrame, clock=None) -> DataFrame:
    """Per-permit drill-down: one row per row of either list (enriched rows)."""
    return stamp_processed(listed.select(*PERMIT_DETAIL_COLUMNS[:-1]), clock)


def with_sectors(rows: DataFrame, register: DataFrame) -> DataFrame:
    """Pair each work row with every register row of its promoter's code number; add `sector`.

    A row without a matching register row is kept once, as sector `Other`.
    """
    reg = register.select(
        number_form(F.col("swa_code")).alias("_code"),
        *[F.col(c).alias(f"_reg_{c}") for c in LICENCE_ARGS],
    ).where(F.col("_code").isNotNull())
    r = rows.withColumn("_code", number_form(F.col("promoter_swa_code")))
    joined = r.join(reg, "_code", "left")
    return joined.withColumn("sector", promoter_sector(*[F.col(f"_reg_{c}") for c in LICENCE_ARGS]))


def sort_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on the report keys, NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def distinct_permit_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct permits per group of `keys` (two-level aggregation)."""
    per_permit = rows.where(F.col(PERMIT).isNotNull()).select(*keys, PERMIT).distinct()
    return per_permit.groupBy(*keys).agg(F.count(F.lit(1)).alias("works_count"))


def collaboration_overview(listed: DataFrame, register: DataFrame) -> DataFrame:
    """Collaborative (`Yes`), non-collaborative (`No` or NULL) and total permits by authority and sector."""
    rows = with_sectors(listed, register).where(F.col(PERMIT).isNotNull())
    cw = F.col("collaborative_working")
    per_permit = rows.groupBy("highway_authority", "sector", PERMIT).agg(
        F.max(F.coalesce(cw == F.lit("Yes"), F.lit(False)).cast("int")).alias("_yes"),
        F.max((cw.isNull() | (cw == F.lit("No"))).cast("int")).alias("_no"),
    )
    counts = per_permit.groupBy("highway_authority", "sector").agg(
        F.sum("_yes").cast("bigint").alias("collab_yes_count"),
        F.sum("_no").cast("bigint").alias("collab_no_count"),
        F.count(F.lit(1)).alias("total_works_count"),
    )
    return sort_report(counts, ["highway_authority", "sector"])


def emergency_overview(listed: DataFrame, register: DataFrame) -> DataFrame:
    """Immediate (emergency or urgent) permits by authority, sector and category."""
    rows = with_sectors(filter_emergency(listed), register)
    keys = ["highway_authority", "sector", "work_category"]
    return sort_report(distinct_permit_counts(rows, keys), keys)


def new_connections_overview(listed: DataFrame, register: DataFrame) -> DataFrame:
    """New service connections by authority, promoter, sector and activity."""
    rows = with_sectors(filter_new_connections(listed), register)
    keys = ["highway_authority", "promoter_organisation", "sector", "activity_type"]
    return sort_report(distinct_permit_counts(rows, keys), keys)


def authority_sector_pivot(collaboration: DataFrame) -> DataFrame:
    """Total permits per authority with one column per sector (0 when absent)."""
    piv = collaboration.groupBy("highway_authority").pivot("sector", list(SECTORS)).agg(
        F.sum("total_works_count")
    )
    return piv.select(
        "highway_authority",
        *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s.lower()) for s in SECTORS],
    )


def emergency_share_by_authority(listed: DataFrame) -> DataFrame:
    """Share of each authority's listed permits that were immediate works."""
    per_permit = listed.where(F.col(PERMIT).isNotNull()).groupBy("highway_authority", PERMIT).agg(
        F.max(F.coalesce(F.col("work_category").isin(*IMMEDIATE_CATEGORIES), F.lit(False)).cast("int")).alias("_imm")
    )
    counts = per_permit.groupBy("highway_authority").agg(
        F.count(F.lit(1)).alias("total_permits"),
        F.coalesce(F.sum("_imm"), F.lit(0)).cast("bigint").alias("immediate_permits"),
    )
    return counts.withColumn("immediate_share", F.col("immediate_permits") / F.col("total_permits"))
