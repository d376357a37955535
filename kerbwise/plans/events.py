"""Plans over the whole event history: deduplication, validation, typing, permit state and drift.

Published events can arrive twice (exact copies share an `event_reference`), late (in a later
monthly file than the month they happened) or dirty. These plans scan the full partitioned
event table; every aggregation is map-side combinable, and distinct counts are exact unless the
name says approximate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import number_form, street_number
from ..functions.times import iso_date, iso_timestamp
from ..operators.latest import latest_per_key, latest_struct
from ..schemas import EVENT_COLUMNS
from .works import NEW_CONNECTION, PERMIT, is_completed_stop

KNOWN_STATUSES = ("planned", "in_progress", "completed", "cancelled")
TIMESTAMP_FIELDS = (
    "event_time", "current_traffic_management_update_date", "proposed_start_time",
    "proposed_end_time", "actual_start_date_time", "actual_end_date_time",
)
DATE_FIELDS = ("proposed_start_date", "proposed_end_date")
FLAG_FIELDS = ("is_ttro_required", "is_covid_19_response", "is_traffic_sensitive", "is_deemed")


REFERENCE_GROUPS = 1 << 22


def dedupe_permit_events(events: DataFrame) -> DataFrame:
    """Exact repeated rows removed (all 48 columns compared, NULL equal to NULL).

    Equal rows share their event reference, so a row whose reference occurs once has no copy and
    stays where it is. References are put into `REFERENCE_GROUPS` groups by hash. Only rows of groups
    with a repeated reference are shuffled and compared; the list of those groups has a fixed largest
    size, however many events there are.
    """
    rows = events.select(*EVENT_COLUMNS)
    group = F.pmod(F.xxhash64("event_reference"), F.lit(REFERENCE_GROUPS)).cast("int")
    repeated = F.broadcast(
        rows.groupBy("event_reference").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
        .select(group.alias("_group")).distinct()
    )
    grouped = rows.withColumn("_group", group)
    single = grouped.join(repeated, "_group", "left_anti").select(*EVENT_COLUMNS)
    return single.union(grouped.join(repeated, "_group", "left_semi").select(*EVENT_COLUMNS).distinct())


def event_problems(events: DataFrame) -> Column:
    """Sorted array of the problems of an event row (empty when none)."""
    checks = [
        ("null_permit_reference", F.col(PERMIT).isNull()),
        ("bad_event_time", iso_timestamp(F.col("event_time")).isNull()),
        ("bad_usrn", street_number(F.col("usrn")).isNull()),
        ("bad_promoter_code", number_form(F.col("promoter_swa_code")).isNull()),
        ("unknown_status", F.coalesce(~F.col("work_status_ref").isin(*KNOWN_STATUSES), F.lit(True))),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))


def validate_permit_events(events: DataFrame) -> DataFrame:
    """Event rows with at least one problem, one row per event reference, with the reasons."""
    flagged = events.select("event_reference", "year", "month", event_problems(events).alias("problems"))
    return flagged.where(F.size("problems") > 0).dropDuplicates(["event_reference"])


def split_valid_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows without problems, unchanged; problem rows as in `validate_permit_events`)."""
    tagged = events.withColumn("_problems", event_problems(events))
    valid = tagged.where(F.size("_problems") == 0).drop("_problems")
    return valid, validate_permit_events(events)


def typed_events(events: DataFrame) -> DataFrame:
    """The all-text event table with timestamps, dates, booleans and a numeric street number."""
    def typed(name: str) -> Column:
        c = F.col(name)
        if name in TIMESTAMP_FIELDS:
            return iso_timestamp(c).alias(name)
        if name in DATE_FIELDS:
            return iso_date(c).alias(name)
        if name in FLAG_FIELDS:
            v = F.lower(F.trim(c))
            return F.when(v == F.lit("yes"), F.lit(True)).when(v == F.lit("no"), F.lit(False)).alias(name)
        if name == "usrn":
            return street_number(c).alias(name)
        return c
    return events.select(*[typed(n) for n in EVENT_COLUMNS])


def distinct_events_per_permit(events: DataFrame) -> DataFrame:
    """Distinct event references per non-NULL permit, from the two narrow key columns only."""
    return events.where(F.col(PERMIT).isNotNull()).select(PERMIT, "event_reference").groupBy(PERMIT).agg(
        F.count_distinct("event_reference").alias("events")
    )


def permit_current_state(events: DataFrame) -> DataFrame:
    """Per permit: its latest event over all months (all 48 columns) and its distinct event count.

    The wide latest row is one map-side-combined aggregation (a single shuffle of full rows);
    the distinct count runs on the narrow (permit, reference) pairs and is joined on the permit.
    """
    payload = [c for c in EVENT_COLUMNS if c != PERMIT]
    latest = events.where(F.col(PERMIT).isNotNull()).groupBy(PERMIT).agg(latest_struct(payload).alias("_latest"))
    rows = latest.select(*[F.col(PERMIT) if c == PERMIT else F.col(f"_latest.{c}").alias(c) for c in EVENT_COLUMNS])
    return rows.join(distinct_events_per_permit(events), PERMIT).select(*EVENT_COLUMNS, "events")


def permit_latest_fields(events: DataFrame, columns) -> DataFrame:
    """Per non-NULL permit: the given columns of its latest event (the same choice as
    `permit_current_state`, carrying only what the caller needs through the shuffle)."""
    return latest_per_key(events.where(F.col(PERMIT).isNotNull()), [PERMIT], list(columns))


def permit_lifecycle(events: DataFrame) -> DataFrame:
    """Per permit: first and last event time, events, months touched, started, completed, final status."""
    ts = iso_timestamp(F.col("event_time"))
    agg = events.where(F.col(PERMIT).isNotNull()).groupBy(PERMIT).agg(
        F.min(ts).alias("first_event_time"),
        F.max(ts).alias("last_event_time"),
        F.count_distinct("event_reference").alias("events"),
        # months of one permit are bounded by the months in the table
        F.size(F.collect_set(F.col("year") * 100 + F.col("month"))).alias("months"),
        F.max(F.col("event_type") == F.lit("WORK_START")).alias("started"),
        F.max(F.coalesce(is_completed_stop(), F.lit(False))).alias("completed"),
        latest_struct(["work_status_ref"]).alias("_latest"),
    )
    return agg.select(
        PERMIT, "first_event_time", "last_event_time", "events", F.col("months").cast("int"),
        F.coalesce(F.col("started"), F.lit(False)).alias("started"), "completed",
        F.col("_latest.work_status_ref").alias("final_status"),
    )


def late_arriving_events(events: DataFrame) -> DataFrame:
    """Events whose event month is before the month of the file that delivered them."""
    ts = iso_timestamp(F.col("event_time"))
    late = events.select(
        "event_reference", "event_time", "year", "month",
        ((F.col("year") * 12 + F.col("month")) - (F.year(ts) * 12 + F.month(ts))).alias("months_late"),
    ).where(F.col("months_late") > 0)
    return late.dropDuplicates(["event_reference"]).select(
        "event_reference", "event_time", "year", "month", F.col("months_late").cast("int")
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Event references delivered in two or more rows, with their file month."""
    return (
        events.groupBy("event_reference")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("year").alias("year"), F.min("month").alias("month"))
        .where(F.col("copies") >= 2)
        .select("event_reference", "year", "month", "copies")
    )


def _event_and_permit_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count_distinct("event_reference").alias("events"), F.count_distinct(PERMIT).alias("permits")
    )


def unmatched_promoter_codes(events: DataFrame, organisations: DataFrame) -> DataFrame:
    """Promoter code texts whose number form matches no register code (or that have none).

    Counts are taken per code text first (map-side combined), so the anti join against the
    register's code numbers sees one row per distinct text, however busy a promoter is.
    """
    codes = organisations.select(number_form(F.nullif(F.col("swa_code"), F.lit("nan"))).alias("_code")).where(
        F.col("_code").isNotNull()
    ).distinct()
    counts = _event_and_permit_counts(events, ["promoter_swa_code"]).withColumn(
        "_code", number_form(F.col("promoter_swa_code"))
    )
    return counts.join(codes, "_code", "left_anti").select("promoter_swa_code", "events", "permits")


def unmatched_streets(events: DataFrame, streets: DataFrame) -> DataFrame:
    """Street number texts that are not numbers or match no street.

    Counts are taken per street text first, then the small per-text table is anti-joined with
    the street numbers, so a very busy street never concentrates event rows in one join task.
    """
    known = streets.select(F.col("usrn").alias("_street")).distinct()
    counts = _event_and_permit_counts(events, ["usrn"]).withColumn("_street", street_number(F.col("usrn")))
    return counts.join(known, "_street", "left_anti").select("usrn", "events", "permits")


def promoter_activity_monthly(events: DataFrame) -> DataFrame:
    """Distinct events and permits per file month and promoter code number."""
    ev = events.withColumn("promoter_code", number_form(F.col("promoter_swa_code")))
    return _event_and_permit_counts(ev, ["year", "month", "promoter_code"])


def approx_distinct_permits(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct permits and exact rows per file month and authority code.

    Uses mergeable HLL sketches, so per-partition sketches combine without shuffling permit
    references. Small groups stay in the sketch's exact coupon mode; large ones use at most
    2^14 four-bit registers (8 KiB) with about 0.8% relative standard error, which keeps the
    5% accuracy bound about six standard errors away.
    """
    agg = events.groupBy("year", "month", "highway_authority_swa_code").agg(
        F.hll_sketch_agg(F.col(PERMIT), lg_config_k).alias("_sketch"),
        F.count(F.lit(1)).alias("events"),
    )
    return agg.select(
        "year", "month", "highway_authority_swa_code",
        F.hll_sketch_estimate("_sketch").alias("permits"), "events",
    )


def new_connections_monthly(events: DataFrame) -> DataFrame:
    """Completed new connections per file month and authority (authority of the latest such event)."""
    qualifying = events.where(
        F.col(PERMIT).isNotNull() & is_completed_stop() & (F.col("activity_type") == F.lit(NEW_CONNECTION))
    )
    latest = qualifying.groupBy("year", "month", PERMIT).agg(latest_struct(["highway_authority"]).alias("_l"))
    return latest.groupBy("year", "month", F.col("_l.highway_authority").alias("highway_authority")).agg(
        F.count(F.lit(1)).alias("connections")
    )
