"""Days on which works occupy streets: those that were, and those that next month's plans foresee."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import number_form, street_number
from ..functions.scoring import property_band_points, works_points
from ..functions.times import iso_date, utc_date
from .events import permit_latest_fields

EXPECTED_STATUSES = ("planned", "in_progress")


def road_occupation(events: DataFrame) -> DataFrame:
    """Occupied days per highway authority and calendar month, from each permit's latest event.

    Works without an end occupy the street up to their latest event. Days are counted per street
    and authority before they are compared, so a busy street meets as counts and not as permits.
    """
    latest = permit_latest_fields(
        events, ["usrn", "highway_authority_swa_code", "actual_start_date_time", "actual_end_date_time", "event_time"]
    )
    spans = latest.select(
        street_number(F.col("usrn")).alias("street"),
        number_form(F.col("highway_authority_swa_code")).alias("authority_code"),
        utc_date(F.col("actual_start_date_time")).alias("first"),
        F.coalesce(utc_date(F.col("actual_end_date_time")), utc_date(F.col("event_time"))).alias("last"),
    ).where(F.col("street").isNotNull() & (F.col("first") <= F.col("last")))
    days = (
        spans.select("street", "authority_code", F.explode(F.sequence("first", "last")).alias("day"))
        .groupBy("street", "day", "authority_code")
        .agg(F.count("*").alias("works"))
        .withColumn("all_works", F.sum("works").over(Window.partitionBy("street", "day")))
    )
    return days.groupBy("authority_code", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.sum("works").alias("work_days"),
        F.count("*").alias("street_days"),
        F.count_if(F.col("all_works") > 1).alias("shared_street_days"),
    )


def upcoming_disruption(events: DataFrame, street_dim: DataFrame, year: int, month: int) -> DataFrame:
    """Streets with works planned or still open in the month after the reporting month, with the
    first such day and the expected disruption score. Later file months are ignored."""
    begin = _dt.date(year + month // 12, month % 12 + 1, 1)
    end = F.last_day(F.lit(begin))
    known = events.where(F.col("year") * 12 + F.col("month") <= year * 12 + month)
    scored = ["work_category", "is_ttro_required", "is_traffic_sensitive", "traffic_management_type_ref"]
    latest = permit_latest_fields(known, ["usrn", "work_status_ref", "proposed_start_date", "proposed_end_date", *scored])
    expected = (
        latest.where(F.col("work_status_ref").isin(*EXPECTED_STATUSES))
        .select(
            street_number(F.col("usrn")).alias("usrn"),
            iso_date(F.col("proposed_start_date")).alias("first"),
            iso_date(F.col("proposed_end_date")).alias("last"),
            works_points(*map(F.col, scored)).alias("points"),
        )
        .where(F.col("usrn").isNotNull() & (F.col("first") <= F.col("last")))
        .where((F.col("first") <= end) & (F.col("last") >= F.lit(begin)))
        .groupBy("usrn")
        .agg(
            F.count("*").alias("works"),
            F.greatest(F.min("first"), F.lit(begin)).alias("first_day"),
            F.sum("points").alias("points"),
        )
    )
    impact = F.col("points") + F.col("works") * property_band_points(F.col("uprn_count"))
    return expected.join(street_dim.select("usrn", "uprn_count"), "usrn", "left").select(
        "usrn", "works", "first_day", impact.cast("double").alias("expected_impact")
    )
