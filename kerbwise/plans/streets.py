"""Streets and property links: one row per street, property counts and link diagnostics.

Both tables grow with the data. Each is aggregated to one row per street number before any
join, so joins see unique keys and map-side partial aggregation absorbs busy streets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_streets(streets: DataFrame) -> DataFrame:
    """One row per `usrn`: smallest non-NULL geometry, the street type of a row carrying it, row count."""
    pick = F.struct(
        F.col("geometry").isNull().alias("_no_geometry"), F.col("geometry"), F.col("street_type")
    )
    agg = streets.groupBy("usrn").agg(F.min(pick).alias("_pick"), F.count(F.lit(1)).alias("rows"))
    return agg.select("usrn", F.col("_pick.geometry").alias("geometry"),
                      F.col("_pick.street_type").alias("street_type"), "rows")


def links_per_street(links: DataFrame) -> DataFrame:
    """Per linked street number (`identifier_2` not NULL): link rows and non-NULL correlation ids."""
    return (
        links.where(F.col("identifier_2").isNotNull())
        .groupBy(F.col("identifier_2").alias("usrn"))
        .agg(F.count(F.lit(1)).alias("link_rows"), F.count("correlation_id").alias("links"))
    )


def street_property_counts(streets: DataFrame, links: DataFrame) -> DataFrame:
    """Properties per known street that has links.

    `uprn_count` is the number of non-NULL correlation ids linking to the street, times the
    number of street rows carrying its number (a street listed twice counts its links twice).
    """
    rows = streets.groupBy("usrn").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(links_per_street(links), "usrn", "inner").select(
        "usrn", (F.col("links") * F.col("rows")).alias("uprn_count")
    )


def street_dimension(streets: DataFrame, links: DataFrame) -> DataFrame:
    """One row per street number: `geometry` and `uprn_count` (0 without links).

    The one lookup works need, so a work row joins a single unique-keyed table once.
    """
    dim = dedupe_streets(streets).join(links_per_street(links), "usrn", "left")
    return dim.select(
        "usrn", "geometry",
        F.coalesce(F.col("links") * F.col("rows"), F.lit(0)).cast("bigint").alias("uprn_count"),
    )


def orphan_property_links(streets: DataFrame, links: DataFrame) -> DataFrame:
    """Link counts per `identifier_2` that matches no street (NULL included as its own row)."""
    per_street = links.groupBy("identifier_2").agg(F.count(F.lit(1)).alias("links"))
    known = streets.select(F.col("usrn").alias("_usrn")).distinct()
    return per_street.join(known, per_street["identifier_2"] == known["_usrn"], "left_anti")
