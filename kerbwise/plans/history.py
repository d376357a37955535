"""The past of permits: dated versions of each one, and how long authorities take to grant them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import number_form
from ..functions.times import hours_between, iso_timestamp, utc_date
from .works import PERMIT

TRACKED = (
    "work_status_ref", "permit_status", "work_category", "traffic_management_type_ref",
    "proposed_start_date", "proposed_end_date",
)


def permit_history(events: DataFrame) -> DataFrame:
    """Versions of every permit: a new one starts whenever a tracked value changes.

    Events without a permit or a readable time are left out; of events of a permit at the same
    time the one with the highest reference counts. Versions leave no gap and do not overlap.
    """
    moments = (
        events.select(PERMIT, iso_timestamp(F.col("event_time")).alias("valid_from"), "event_reference", *TRACKED)
        .where(F.col(PERMIT).isNotNull() & F.col("valid_from").isNotNull())
        .groupBy(PERMIT, "valid_from")
        .agg(F.max(F.struct("event_reference", F.struct(*TRACKED).alias("state"))).alias("last"))
    )
    in_time = Window.partitionBy(PERMIT).orderBy("valid_from")
    numbered = moments.select(
        PERMIT, "valid_from", F.col("last.state").alias("state"),
        F.row_number().over(in_time).alias("number"),
        F.lag("last.state").over(in_time).alias("before"),
        F.count("*").over(Window.partitionBy(PERMIT)).alias("moments"),
    )
    starts = numbered.where((F.col("number") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(
        PERMIT, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "state.*",
        (F.coalesce(F.lead("number").over(in_time), F.col("moments") + 1) - F.col("number")).alias("events"),
    )


def permit_decision_times(events: DataFrame) -> DataFrame:
    """Submitted, granted and deemed permits per highway authority and month of submission, with the
    median hours from submission to grant."""
    time = iso_timestamp(F.col("event_time")).alias("time")

    def first(*payload: Column) -> Column:
        return F.min(F.struct("time", "event_reference", *payload))

    known = events.where(F.col(PERMIT).isNotNull()).withColumn("time", time).where(F.col("time").isNotNull())
    submitted = (
        known.where(F.col("event_type") == "PERMIT_SUBMITTED")
        .groupBy(PERMIT)
        .agg(first(
            number_form(F.col("highway_authority_swa_code")).alias("authority_code"),
            utc_date(F.col("event_time")).alias("day"),
        ).alias("submission"))
    )
    granted = (
        known.where(F.col("event_type") == "PERMIT_GRANTED")
        .join(submitted, PERMIT)
        .where(F.col("time") >= F.col("submission.time"))
        .groupBy(PERMIT)
        .agg(first(F.col("is_deemed")).alias("grant"))
    )
    deemed = F.col("grant.is_deemed").rlike(r"(?i)^\s*yes\s*$")
    return (
        submitted.join(granted, PERMIT, "left")
        .groupBy(
            F.col("submission.authority_code").alias("authority_code"),
            F.year("submission.day").alias("year"), F.month("submission.day").alias("month"),
        )
        .agg(
            F.count("*").alias("submitted"), F.count("grant").alias("granted"), F.count_if(deemed).alias("deemed"),
            F.median(hours_between(F.col("submission.time"), F.col("grant.time"))).alias("median_hours"),
        )
    )
