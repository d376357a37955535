"""The risk that works run past their proposed end, learned from completed works.

What counts is how many days were left until the proposed end when the works started; works without
a known start count from their proposed one. Completed works are reduced to counts per number of days
before a logistic regression is fitted to them, so fitting costs the same at any size.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import iso_date, utc_date
from .works import PERMIT

BENDS = (-1, 0, 1, 2, 3, 5, 8, 13, 21)  # days left at which the risk curve may bend
MOST_DAYS = 34  # more days left count as so many


def with_start_outlook(works: DataFrame) -> DataFrame:
    """(permit, overran, days_left) of works with a readable proposed end. `overran` is NULL where the
    actual end is; `days_left` where neither start is known."""
    proposed_end = iso_date(F.col("proposed_end_date"))
    started = F.coalesce(utc_date(F.col("actual_start_date_time")), iso_date(F.col("proposed_start_date")))
    left = F.greatest(F.least(F.datediff(proposed_end, started), F.lit(MOST_DAYS)), F.lit(BENDS[0] - 1))
    return works.where(proposed_end.isNotNull()).select(
        PERMIT, F.col("list"), (utc_date(F.col("actual_end_date_time")) > proposed_end).alias("overran"),
        F.when(proposed_end.isNotNull() & started.isNotNull(), left).alias("days_left"),
    )


def _curve(days_left: Column) -> list[Column]:
    """Features between which the log-odds are a line: days left beyond each bend, and whether unknown."""
    beyond = [F.coalesce(F.greatest(days_left - bend, F.lit(0)), F.lit(0)).cast("double") for bend in (BENDS[0] - 1, *BENDS)]
    return [*beyond, days_left.isNull().cast("double")]


def fit_risk(earlier: DataFrame) -> Column:
    """Risk as an expression over `days_left`, fitted to completed works with columns (overran,
    days_left). Half a work of either outcome is added, so that there is an answer without any."""
    counts = earlier.where("overran is not null").groupBy("days_left", F.col("overran").cast("double").alias("label")).agg(
        F.count("*").cast("double").alias("works")
    )
    prior = earlier.sparkSession.createDataFrame([(None, 0.0, 0.5), (None, 1.0, 0.5)], "days_left int, label double, works double")
    names = [f"f{i}" for i in range(len(BENDS) + 2)]
    rows = counts.unionByName(prior).select(
        "label", "works", *[f.alias(n) for f, n in zip(_curve(F.col("days_left")), names, strict=True)]
    )
    # at most two rows per number of days
    data = VectorAssembler(inputCols=names, outputCol="features").transform(rows.coalesce(1))
    model = LogisticRegression(weightCol="works", regParam=1e-4, maxIter=200).fit(data)
    odds = sum((f * float(w) for f, w in zip(_curve(F.col("days_left")), model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-odds))


def overrun_risk(listed: DataFrame, earlier: DataFrame) -> DataFrame:
    """One row per listed works with a readable proposed end: the permit, whether it overran (NULL
    while in progress or without a readable end) and its risk, never NULL, by what `earlier`
    completed works tell."""
    risk = fit_risk(with_start_outlook(earlier).where(F.col("list") == "completed"))
    return with_start_outlook(listed).select(
        PERMIT, F.when(F.col("list") == "completed", F.col("overran")).alias("overran"), risk.alias("overrun_risk")
    )
