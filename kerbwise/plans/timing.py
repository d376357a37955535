"""How long works take, whether they overrun, and how works on one street interact in time.

The street-level analyses split each street's timeline into time buckets so that a very busy
street is spread over many tasks instead of one: concurrency peaks are a two-level prefix sum
(per-day totals, then running counts within a day), repeat excavations answer within a day and
from a per-street prefix of each day's best two completions, and overlapping periods are an
equi-join on (street, week in which the later one starts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import number_form, street_number
from ..functions.times import hours_between, iso_date, iso_timestamp
from ..operators.latest import latest_per_key
from .works import PERMIT, is_completed_stop

DAY_MICROS = 86_400_000_000
# Fields of a permit's latest event that the street-interaction analyses read.
PROPOSED_PERIOD_FIELDS = ("usrn", "promoter_swa_code", "proposed_start_date", "proposed_end_date")
ACTUAL_PERIOD_FIELDS = ("usrn", "actual_start_date_time", "actual_end_date_time")
REPEAT_WINDOW_DAYS = 90


def work_durations(completed: DataFrame) -> DataFrame:
    """Completed-list rows with `hours` (end − start), NULL when unparseable or negative."""
    h = hours_between(iso_timestamp(F.col("actual_start_date_time")), iso_timestamp(F.col("actual_end_date_time")))
    return completed.withColumn("hours", F.when(h >= 0, h))


def overrun_days(completed: DataFrame) -> DataFrame:
    """Completed-list rows with `actual_end`, `proposed_end` dates and `overrun_days`."""
    return completed.select(
        "*",
        F.to_date(iso_timestamp(F.col("actual_end_date_time"))).alias("actual_end"),
        iso_date(F.col("proposed_end_date")).alias("_proposed_end"),
    ).withColumn("overrun_days", F.datediff("actual_end", "_proposed_end"))


def overrunning_works(completed: DataFrame) -> DataFrame:
    """Completed works that finished after their proposed end date."""
    return overrun_days(completed).where(F.col("overrun_days") > 0).select(
        PERMIT, "highway_authority", "promoter_organisation",
        F.col("_proposed_end").alias("proposed_end_date"), "actual_end",
        F.col("overrun_days").cast("int"),
    )


def works_duration_by_category(completed: DataFrame) -> DataFrame:
    """Count, mean, min and max duration in hours per work category."""
    return (
        work_durations(completed).where(F.col("hours").isNotNull())
        .groupBy("work_category")
        .agg(F.count(F.lit(1)).alias("permits"), F.avg("hours").alias("mean_hours"),
             F.min("hours").alias("min_hours"), F.max("hours").alias("max_hours"))
    )


def promoter_performance(completed: DataFrame) -> DataFrame:
    """Per promoter code number: completed works, overruns, overrun share and mean hours."""
    rows = work_durations(overrun_days(completed)).withColumn(
        "promoter_code", number_form(F.col("promoter_swa_code"))
    )
    agg = rows.groupBy("promoter_code").agg(
        F.count(F.lit(1)).alias("completed"),
        F.count_if(F.col("overrun_days") > 0).alias("overran"),
        F.avg("hours").alias("mean_hours"),
    )
    return agg.select("promoter_code", "completed", "overran",
                      (F.col("overran") / F.col("completed")).alias("overrun_share"), "mean_hours")


def _completions(events: DataFrame) -> DataFrame:
    """Each permit's latest completed stop over all months, with street, promoter and time."""
    done = latest_per_key(
        events.where(F.col(PERMIT).isNotNull() & is_completed_stop()), [PERMIT],
        ["usrn", "promoter_swa_code", "event_time"],
    )
    return done.select(
        street_number(F.col("usrn")).alias("usrn"), PERMIT,
        number_form(F.col("promoter_swa_code")).alias("promoter"),
        iso_timestamp(F.col("event_time")).alias("completed_at"),
    ).where(F.col("usrn").isNotNull() & F.col("promoter").isNotNull() & F.col("completed_at").isNotNull())


def _other_promoter_positions(rows: DataFrame, part: list[str], pos: str, run: str, prev_other: str) -> DataFrame:
    """Number rows best-last (time ascending, then permit descending) within `part`, and give each
    row the position just before its run of equal promoters (0 when none)."""
    order = Window.partitionBy(*part).orderBy(F.col("t").asc(), F.col(PERMIT).desc())
    rows = rows.withColumn(pos, F.row_number().over(order))
    changed = F.coalesce(F.lag("promoter").over(order) != F.col("promoter"), F.lit(True))
    rows = rows.withColumn(run, F.sum(changed.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.withColumn(prev_other, F.min(pos).over(Window.partitionBy(*part, run)) - 1)


def street_repeat_excavations(events: DataFrame) -> DataFrame:
    """Completions preceded, within 90 days on the same street, by another promoter's completion.

    The answer for a completion is the best (latest, then smallest permit) strictly earlier
    completion whose promoter differs. Candidates are numbered best-last; for a target, the
    best earlier candidate sits just before the target's own time group, and if it shares the
    target's promoter the answer is the position just before that candidate's run of equal
    promoters. This runs in two levels so that no task holds more than one street-day:

    - same day: positions inside (street, day) partitions;
    - earlier days: each street-day keeps only its best two completions of distinct promoters
      (enough to answer any promoter), and a per-street window over those few rows gives, for
      every day, the best two distinct-promoter completions of all earlier days.

    Answers are fetched by equi-joins on positions; no pairs are formed. A same-day answer is
    always later than an earlier-day one, so it wins; the 90-day limit is checked last.
    """
    c = _completions(events).withColumn("t", F.unix_micros("completed_at"))
    c = c.withColumn("day", F.floor(F.col("t") / F.lit(DAY_MICROS)).cast("long")).select(
        "usrn", "day", PERMIT, "promoter", "t")
    day_part = ["usrn", "day"]
    rows = _other_promoter_positions(c, day_part, "pos", "run", "prev_other")
    rows = rows.withColumn("before", F.min("pos").over(Window.partitionBy(*day_part, "t")) - 1)
    day = Window.partitionBy(*day_part)
    rows = rows.withColumn("_last", F.max("pos").over(day))
    rows = rows.withColumn("_last_prev_other", F.max(F.when(F.col("pos") == F.col("_last"), F.col("prev_other"))).over(day))

    # same-day answers
    at = rows.select(*day_part, F.col("pos").alias("_k"), F.col("promoter").alias("_k_promoter"),
                     F.col("prev_other").alias("_k_prev_other"))
    same = rows.where(F.col("before") >= 1).select(*day_part, PERMIT, "promoter", F.col("before").alias("_k")).join(
        at, [*day_part, "_k"]
    ).select(*day_part, PERMIT,
             F.when(F.col("_k_promoter") != F.col("promoter"), F.col("_k")).otherwise(F.col("_k_prev_other")).alias("pos"))
    found = rows.select(*day_part, "pos", F.col(PERMIT).alias("_same_permit"), F.col("t").alias("_same_t"))
    same = same.where(F.col("pos") >= 1).join(found, [*day_part, "pos"]).select(*day_part, PERMIT, "_same_permit", "_same_t")

    # earlier days: best two distinct-promoter completions per street-day, prefixed per street
    cand = rows.where((F.col("pos") == F.col("_last")) | (F.col("pos") == F.col("_last_prev_other"))).select(
        "usrn", "day", PERMIT, "promoter", "t")
    cand = _other_promoter_positions(cand, ["usrn"], "cpos", "crun", "cprev_other")
    first_of_day = cand.groupBy("usrn", "day").agg((F.min("cpos") - 1).alias("_k"))
    cat = cand.select("usrn", F.col("cpos").alias("_k"), F.col(PERMIT).alias("_b1_permit"), F.col("t").alias("_b1_t"),
                      F.col("promoter").alias("_b1_promoter"), F.col("cprev_other").alias("_b2_pos"))
    second = cand.select("usrn", F.col("cpos").alias("_b2_pos"), F.col(PERMIT).alias("_b2_permit"), F.col("t").alias("_b2_t"))
    prefix = first_of_day.where(F.col("_k") >= 1).join(cat, ["usrn", "_k"]).join(second, ["usrn", "_b2_pos"], "left")

    targets = c.join(same, [*day_part, PERMIT], "left").join(prefix.drop("_k", "_b2_pos"), day_part, "left")
    earlier_permit = F.when(F.col("_b1_promoter") != F.col("promoter"), F.col("_b1_permit")).otherwise(F.col("_b2_permit"))
    earlier_t = F.when(F.col("_b1_promoter") != F.col("promoter"), F.col("_b1_t")).otherwise(F.col("_b2_t"))
    answer = targets.select(
        "usrn", PERMIT, "t",
        F.coalesce(F.col("_same_permit"), earlier_permit).alias("previous_permit"),
        F.coalesce(F.col("_same_t"), earlier_t).alias("_prev_t"),
    )
    answer = answer.where(F.col("_prev_t").isNotNull() & (F.col("t") - F.col("_prev_t") <= F.lit(REPEAT_WINDOW_DAYS * DAY_MICROS)))
    return answer.select(
        "usrn", PERMIT, F.timestamp_micros("t").alias("completed_at"), "previous_permit",
        ((F.col("t") - F.col("_prev_t")) / F.lit(float(DAY_MICROS))).alias("days_since"),
    )


def _proposed_periods(state: DataFrame) -> DataFrame:
    p = state.select(
        street_number(F.col("usrn")).alias("usrn"), PERMIT,
        number_form(F.col("promoter_swa_code")).alias("promoter"),
        iso_date(F.col("proposed_start_date")).alias("start"),
        iso_date(F.col("proposed_end_date")).alias("end"),
    )
    return p.where(
        F.col("usrn").isNotNull() & F.col("promoter").isNotNull() & F.col("start").isNotNull()
        & F.col("end").isNotNull() & (F.col("end") >= F.col("start"))
    )


def collaboration_opportunities(state: DataFrame, bucket_days: int = 7) -> DataFrame:
    """Pairs of permits on one street, different promoters, whose proposed periods share a day.

    `state` holds each permit's latest event (`permit_current_state`, or just the
    `PROPOSED_PERIOD_FIELDS` of it). Periods overlap when the later one starts inside the earlier
    one, so the later permit is listed only under the week it starts in and the earlier one under
    the weeks of its period in which some permit of the street starts. Each pair meets once, and a
    period without a sensible end adds no more rows than the street has such weeks.
    """
    p = _proposed_periods(state)
    epoch = F.lit("1970-01-01").cast("date")

    def bucket(day: str) -> Column:
        return F.floor(F.datediff(day, epoch) / bucket_days).cast("long")

    later = p.select("usrn", bucket("start").alias("bucket"), *[
        F.col(c).alias(f"{c}_b") for c in (PERMIT, "promoter", "start", "end")])
    weeks = later.groupBy("usrn").agg(F.collect_set("bucket").alias("_weeks"))
    within = F.filter("_weeks", lambda w: w.between(bucket("start"), bucket("end")))
    earlier = p.join(weeks, "usrn").select("usrn", F.explode(within).alias("bucket"), *[
        F.col(c).alias(f"{c}_a") for c in (PERMIT, "promoter", "start", "end")])
    pairs = earlier.join(later, ["usrn", "bucket"]).where(
        (F.struct("start_a", f"{PERMIT}_a") < F.struct("start_b", f"{PERMIT}_b"))
        & (F.col("start_b") <= F.col("end_a")) & (F.col("promoter_a") != F.col("promoter_b"))
    )
    swap = F.col(f"{PERMIT}_a") > F.col(f"{PERMIT}_b")

    def ordered(name: str, first: str, second: str) -> Column:
        return F.when(swap, F.col(f"{name}_{second}")).otherwise(F.col(f"{name}_{first}"))

    return pairs.select(
        "usrn", ordered(PERMIT, "a", "b").alias("permit_a"), ordered(PERMIT, "b", "a").alias("permit_b"),
        ordered("promoter", "a", "b").alias("promoter_a"), ordered("promoter", "b", "a").alias("promoter_b"),
        (F.datediff(F.least("end_a", "end_b"), F.col("start_b")) + 1).cast("int").alias("overlap_days"),
    )


def concurrent_works_peak(state: DataFrame, bucket_days: int = 1) -> DataFrame:
    """Per street: works, the largest number of simultaneously active works, and when it first occurred.

    Intervals are [actual start, actual end). Start and end points are counted as +1/−1 changes;
    at equal instants ends apply before starts. Running counts are a two-level prefix sum: per
    (street, bucket) totals give each bucket's starting level, and a window within each
    (street, bucket) adds the local running sum, so no task holds a whole busy street. With
    one-day buckets a task holds at most one street-day of changes, and the per-street offset
    window sees one row per day with changes.
    """
    iv = state.select(
        street_number(F.col("usrn")).alias("usrn"),
        iso_timestamp(F.col("actual_start_date_time")).alias("s"),
        iso_timestamp(F.col("actual_end_date_time")).alias("e"),
    ).where(F.col("usrn").isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("e") > F.col("s")))
    works = iv.groupBy("usrn").agg(F.count(F.lit(1)).alias("works"))
    points = iv.select("usrn", F.unix_micros("s").alias("t"), F.lit(1).alias("d")).unionByName(
        iv.select("usrn", F.unix_micros("e").alias("t"), F.lit(-1).alias("d"))
    )
    per_instant = points.groupBy("usrn", "t").agg(F.sum("d").alias("d"))
    bucket_len = bucket_days * DAY_MICROS
    per_instant = per_instant.withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_len)).cast("long"))
    totals = per_instant.groupBy("usrn", "bucket").agg(F.sum("d").alias("bucket_total"))
    offsets = totals.withColumn(
        "offset",
        F.coalesce(F.sum("bucket_total").over(
            Window.partitionBy("usrn").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        ), F.lit(0)),
    ).select("usrn", "bucket", "offset")
    local = per_instant.withColumn(
        "running", F.sum("d").over(Window.partitionBy("usrn", "bucket").orderBy("t").rowsBetween(Window.unboundedPreceding, 0))
    )
    level = local.join(offsets, ["usrn", "bucket"]).withColumn("active", F.col("running") + F.col("offset"))
    peak = level.groupBy("usrn").agg(F.min(F.struct((-F.col("active")).alias("neg"), F.col("t"))).alias("_p"))
    return works.join(peak, "usrn").select(
        "usrn", "works", (-F.col("_p.neg")).cast("int").alias("peak"),
        F.timestamp_micros(F.col("_p.t")).alias("peak_start"),
    )


def overdue_in_progress_works(in_progress: DataFrame, year: int, month: int) -> DataFrame:
    """In-progress works still open after their proposed end date, as of the month's last day.

    `days_overdue` counts days from the proposed end date to the last day of the reporting
    month; rows without a readable proposed end date are left out.
    """
    month_end = F.last_day(F.make_date(F.lit(year), F.lit(month), F.lit(1)))
    rows = in_progress.select(
        PERMIT, "highway_authority", "promoter_organisation", "work_category",
        iso_date(F.col("proposed_end_date")).alias("proposed_end_date"),
    ).withColumn("days_overdue", F.datediff(month_end, F.col("proposed_end_date")).cast("int"))
    return rows.where(F.col("days_overdue") > 0)
