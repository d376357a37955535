"""Street impact scores: raw and network-weighted disruption per street, and reports on them.

A permit scores category + TTRO + traffic sensitivity + traffic management + property band.
The property band and the geometry depend only on the street number, so the aggregation runs on
the unenriched permit rows (map-side partial sums absorb busy streets) and the street lookup is
joined once per score row afterwards, not once per permit: late materialisation of the wide
geometry text. `by` keys (year, month) score many months in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import street_number
from ..functions.scoring import property_band_points, works_points
from ..functions.times import clock_column
from ..schemas import SCORE_COLUMNS, SCORE_KEY_COLUMNS

GROUP_COLUMNS = ("usrn", "street_name", "highway_authority", "highway_authority_swa_code")
TOP_STREETS = 10


def raw_street_scores(permits: DataFrame, street_dim: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact decimal score totals per (usrn, street name, authority, authority code, count, geometry)."""
    pts = permits.select(
        *by, *GROUP_COLUMNS,
        street_number(F.col("usrn")).alias("_street"),
        works_points(F.col("work_category"), F.col("is_ttro_required"), F.col("is_traffic_sensitive"),
                     F.col("traffic_management_type_ref")).alias("_pts"),
    )
    sums = pts.groupBy(*by, *GROUP_COLUMNS, "_street").agg(
        F.sum("_pts").alias("_pts"), F.count(F.lit(1)).alias("_permits")
    )
    streets = street_dim.select(F.col("usrn").alias("_street"), "geometry", "uprn_count")
    with_street = sums.join(streets, "_street", "left").withColumn(
        "uprn_count", F.coalesce(F.col("uprn_count"), F.lit(0)).cast("bigint")
    )
    total = F.col("_pts") + F.col("_permits") * property_band_points(F.col("uprn_count"))
    return with_street.select(*by, *SCORE_KEY_COLUMNS, total.alias("total_impact_decimal"))


def impact_scores(permits: DataFrame, street_dim: DataFrame, network: DataFrame, clock=None,
                  by: Sequence[str] = ()) -> DataFrame:
    """Score table of the listed permits, weighted by the authority's network importance.

    `network` is `network_importance` over the whole profile, joined on the lower-cased authority
    code as text; no match gives NULL weights. Two road authorities may share a name and thus a
    code: the one with the denser traffic then stands for it, so that no score row repeats.
    """
    raw = raw_street_scores(permits, street_dim, by).select(
        *by, "usrn", "street_name", "highway_authority",
        F.lower(F.col("highway_authority_swa_code")).alias("highway_authority_swa_code"),
        "uprn_count", "geometry",
        F.col("total_impact_decimal").cast("double").alias("total_impact_level"),
    )
    measures = ("traffic_density", "network_importance_factor", "total_road_length", "traffic_flow_2023")
    net = (
        network.groupBy(F.col("swa_code").alias("highway_authority_swa_code"))
        .agg(F.max(F.struct(*measures)).alias("_densest"))
        .select("highway_authority_swa_code", "_densest.*")
    )
    scored = raw.join(net, "highway_authority_swa_code", "left")
    return scored.select(
        *SCORE_COLUMNS[:-2],
        (F.col("total_impact_level") * (F.lit(1.0) + F.col("network_importance_factor"))).alias("weighted_impact_level"),
        clock_column(clock).alias("date_processed"),
        *by,
    )


def _exact_sum(c):
    """Sum of raw scores (one decimal place each) in exact decimal arithmetic, as a double."""
    return F.sum(c.cast("decimal(20,1)")).cast("double")


def top_disrupted_streets(scores: DataFrame, n: int = TOP_STREETS) -> DataFrame:
    """The `n` highest weighted scores per authority code; ties at the boundary are all kept.

    `rank() <= n` lets Spark cut each authority to its top rows before the shuffle
    (a partial window-group limit), so a large authority does not move all its rows.
    """
    w = Window.partitionBy("highway_authority_swa_code").orderBy(F.desc("weighted_impact_level"))
    ranked = scores.where(F.col("weighted_impact_level").isNotNull()).withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= n).select(
        *SCORE_KEY_COLUMNS, "total_impact_level", "weighted_impact_level", F.col("rank").cast("int")
    )


def authority_impact_summary(scores: DataFrame) -> DataFrame:
    """Per authority code: streets scored, raw and weighted score sums, largest weighted score."""
    return scores.groupBy("highway_authority_swa_code").agg(
        F.count(F.lit(1)).alias("streets"),
        _exact_sum(F.col("total_impact_level")).alias("total_impact"),
        F.sum("weighted_impact_level").alias("weighted_impact"),
        F.max("weighted_impact_level").alias("max_weighted"),
    )


def approx_score_quantiles(scores: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of weighted scores per authority code.

    `percentile_approx` keeps a bounded-size sketch per group (relative rank error
    1/`accuracy`), merged across partitions, so no group is sorted or collected whole.
    """
    q = scores.where(F.col("weighted_impact_level").isNotNull()).groupBy("highway_authority_swa_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("weighted_impact_level", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("highway_authority_swa_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def score_change(scores_by_month: DataFrame, year: int, month: int, prev_year: int, prev_month: int) -> DataFrame:
    """Per street number: summed raw score in the current and previous month and the change.

    `scores_by_month` carries `year, month` columns; one aggregation splits the two months.
    """
    is_cur = (F.col("year") == year) & (F.col("month") == month)
    is_prev = (F.col("year") == prev_year) & (F.col("month") == prev_month)
    agg = scores_by_month.where(F.col("usrn").isNotNull() & (is_cur | is_prev)).groupBy("usrn").agg(
        F.coalesce(_exact_sum(F.when(is_cur, F.col("total_impact_level"))), F.lit(0.0)).alias("total_current"),
        F.coalesce(_exact_sum(F.when(is_prev, F.col("total_impact_level"))), F.lit(0.0)).alias("total_previous"),
    )
    return agg.withColumn("change", F.col("total_current") - F.col("total_previous"))


def authority_score_trend(scores_by_month: DataFrame) -> DataFrame:
    """Per file month and authority code: streets scored, raw and weighted score sums."""
    return scores_by_month.groupBy("year", "month", "highway_authority_swa_code").agg(
        F.count(F.lit(1)).alias("streets"),
        _exact_sum(F.col("total_impact_level")).alias("total_impact"),
        F.sum("weighted_impact_level").alias("weighted_impact"),
    )
