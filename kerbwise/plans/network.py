"""Authority profile and network importance: how busy each authority's road network is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import name_match_key, strip_ws
from ..schemas import ROAD_LENGTH_COLUMNS, TRAFFIC_YEARS

EXCLUDED_ACCOUNT_TYPE = "Welsh Unitary"
EXCLUDED_ONS_CODE = "E10000009"
TRAFFIC_YEAR = 2023


def filter_profile_scope(pairs: DataFrame) -> DataFrame:
    """Drop Welsh unitaries and the excluded ONS code; NULL in either column drops the pair too."""
    return pairs.where(
        (F.col("account_type") != F.lit(EXCLUDED_ACCOUNT_TYPE)) & (F.col("ons_code") != F.lit(EXCLUDED_ONS_CODE))
    )


def _measure(column: str) -> Column:
    """A numeric cell, given as text or number, as a double; NULL for anything else."""
    value = F.col(column).cast("string").try_cast("double")
    return F.when(~F.isnan(value), value)


def authority_profile(register: DataFrame, authorities: DataFrame, road_lengths: DataFrame,
                      traffic_flows: DataFrame) -> DataFrame:
    """Identity, road lengths and traffic flows per (register authority, DfT authority) pair.

    `register` is the cleaned register (`load_organisations`). Names match on `name_match_key`;
    Welsh unitaries and one excluded ONS code drop out, as do pairs with NULL in either column.
    All four inputs are small reference tables, which Spark broadcasts by their file size. Text that
    is not a number, `nan` included, gives a NULL measure.
    """
    reg = register.select(
        "swa_code", "account_name", "prefix", "account_type",
        name_match_key(F.col("account_name")).alias("_key"),
    ).where(F.col("_key").isNotNull())
    auth = authorities.select(
        "id", "name", "region_id", "ita_id", "ons_code", name_match_key(F.col("name")).alias("_key")
    ).where(F.col("_key").isNotNull())
    pairs = filter_profile_scope(reg.join(auth, "_key", "inner")).withColumn(
        "_ons", strip_ws(F.col("ons_code")))
    lengths = road_lengths.select(
        strip_ws(F.col("ons_area_code")).alias("_ons"),
        *[_measure(c).alias(c) for c in ROAD_LENGTH_COLUMNS],
    )
    flows = traffic_flows.select(
        strip_ws(F.col("local_authority_or_region_code")).alias("_ons"),
        *[_measure(f"flow_{y}").alias(f"traffic_flow_{y}") for y in TRAFFIC_YEARS],
    )
    joined = (
        pairs.join(lengths, "_ons", "left")
        .join(flows, "_ons", "left")
    )
    return joined.select(
        "swa_code", "account_name", "prefix", "account_type", "id", "name", "region_id", "ita_id",
        "ons_code", *ROAD_LENGTH_COLUMNS, *[f"traffic_flow_{y}" for y in TRAFFIC_YEARS],
    )


def network_importance(profile: DataFrame, year: int = TRAFFIC_YEAR) -> DataFrame:
    """Traffic density (flow / length) per profile row and its share of the largest density.

    The maximum is a scalar subquery (one small aggregate, evaluated once), not a window over
    one partition. Zero or NULL divisors give NULL.
    """
    flow = f"traffic_flow_{year}"
    dens = profile.select(
        F.lower(F.col("swa_code")).alias("swa_code"),
        "total_road_length",
        F.col(flow).alias("traffic_flow_2023") if year == 2023 else F.col(flow),
        F.try_divide(F.col(flow), F.col("total_road_length")).alias("traffic_density"),
    )
    top = dens.select(F.max("traffic_density")).scalar()
    return dens.withColumn(
        "network_importance_factor", F.try_divide(F.col("traffic_density"), F.nullif(top, F.lit(0.0)))
    )
