"""Monthly work lists: one row per permit completed, or in progress and not completed.

Both lists of a month come from one aggregation per permit. The month's qualifying events are
scanned once and shuffled once by permit reference; per permit the aggregation keeps the latest
completed `WORK_STOP` and the latest in-progress event (map-side partial aggregation first). A
permit with any completed stop that month leaves the in-progress list (England); for London only
a completion under the same authority counts, so that variant aggregates per (permit, authority)
first. Enrichment then attaches the street (geometry, property count) and the promoter's
licences to one row per permit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import number_form, street_number
from ..functions.times import clock_column
from ..operators.latest import latest_per_key, latest_struct
from ..schemas import LICENCE_COLUMNS, WORK_LIST_COLUMNS, WORK_LIST_EVENT_COLUMNS

DEFAULT_YEAR = 2025
DEFAULT_MONTH = 6
NEW_CONNECTION = "New service connection"
IMMEDIATE_CATEGORIES = ("Immediate - emergency", "Immediate - urgent")

# The 34 highway authorities of Greater London, as the publisher spells them (exact text).
LONDON_AUTHORITIES: tuple[str, ...] = (
    "TRANSPORT FOR LONDON (TFL)",
    "CITY OF WESTMINSTER",
    "CITY OF LONDON CORPORATION",
    "ROYAL BOROUGH OF GREENWICH",
    "ROYAL BOROUGH OF KENSINGTON AND CHELSEA",
    "ROYAL BOROUGH OF KINGSTON UPON THAMES",
    "LONDON BOROUGH OF BARKING AND DAGENHAM",
    "LONDON BOROUGH OF BARNET",
    "LONDON BOROUGH OF BEXLEY",
    "LONDON BOROUGH OF BRENT",
    "LONDON BOROUGH OF BROMLEY",
    "LONDON BOROUGH OF CAMDEN",
    "LONDON BOROUGH OF CROYDON",
    "LONDON BOROUGH OF EALING",
    "LONDON BOROUGH OF ENFIELD",
    "LONDON BOROUGH OF HACKNEY",
    "LONDON BOROUGH OF HAMMERSMITH & FULHAM",
    "LONDON BOROUGH OF HARINGEY",
    "LONDON BOROUGH OF HARROW",
    "LONDON BOROUGH OF HAVERING",
    "LONDON BOROUGH OF HILLINGDON",
    "LONDON BOROUGH OF HOUNSLOW",
    "LONDON BOROUGH OF ISLINGTON",
    "LONDON BOROUGH OF LAMBETH",
    "LONDON BOROUGH OF LEWISHAM",
    "LONDON BOROUGH OF MERTON",
    "LONDON BOROUGH OF NEWHAM",
    "LONDON BOROUGH OF REDBRIDGE",
    "LONDON BOROUGH OF RICHMOND UPON THAMES",
    "LONDON BOROUGH OF SOUTHWARK",
    "LONDON BOROUGH OF SUTTON",
    "LONDON BOROUGH OF TOWER HAMLETS",
    "LONDON BOROUGH OF WALTHAM FOREST",
    "LONDON BOROUGH OF WANDSWORTH",
)
REGIONS = ("england", "london")

PERMIT = "permit_reference_number"


def is_completed_stop() -> Column:
    return (F.col("work_status_ref") == F.lit("completed")) & (F.col("event_type") == F.lit("WORK_STOP"))


def is_in_progress() -> Column:
    return F.col("work_status_ref") == F.lit("in_progress")


def completed_events(events: DataFrame) -> DataFrame:
    """Completed `WORK_STOP` events (exact text), with the 22 work-list columns."""
    return events.where(is_completed_stop()).select(*WORK_LIST_EVENT_COLUMNS)


def in_progress_events(events: DataFrame) -> DataFrame:
    """In-progress events of any type, with the 22 work-list columns."""
    return events.where(is_in_progress()).select(*WORK_LIST_EVENT_COLUMNS)


def exclude_completed(open_events: DataFrame, done_events: DataFrame, same_authority: bool = False,
                      null_aware: bool = False) -> DataFrame:
    """Drop open events whose permit has a completion (under the same authority if asked).

    A shuffle anti join on the permit reference (and authority); NULL references never exclude.
    With `null_aware` the exact `NOT IN` rule applies instead: one NULL completed reference
    empties the result, and a NULL open reference survives only when there are no completions.
    The two whole-set facts are scalar subqueries, evaluated once.
    """
    keys = [PERMIT, "highway_authority"] if same_authority else [PERMIT]
    done = done_events.select(*keys)
    known = done.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).distinct()
    kept = open_events.join(known, keys, "left_anti")
    if not null_aware:
        return kept
    any_null = done.select(F.coalesce(F.max(F.col(PERMIT).isNull().cast("int")), F.lit(0))).scalar()
    done_rows = done.select(F.count(F.lit(1))).scalar()
    return kept.where((any_null == 0) & (F.col(PERMIT).isNotNull() | (done_rows == 0)))


def scan_month(events: DataFrame, year: int, month: int) -> DataFrame:
    """Events of one file month (a partition filter on a partitioned event table)."""
    return events.where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))


def scan_month_range(events: DataFrame, year: int, start: int = 1, end: int = 13) -> DataFrame:
    """Events of the file months [start, end) of a year that exist."""
    return events.where(
        (F.col("year") == F.lit(year)) & (F.col("month") >= F.lit(start)) & (F.col("month") < F.lit(end))
    )


def filter_region(events: DataFrame, region: str) -> DataFrame:
    """England has no geographic filter; London keeps its 34 authorities by exact name."""
    if region == "england":
        return events
    if region == "london":
        return events.where(F.col("highway_authority").isin(*LONDON_AUTHORITIES))
    raise ValueError(f"unknown region: {region}")


def permit_lists(events: DataFrame, same_authority_exclusion: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Per permit of `events` (already restricted to a month and region): the latest completed
    stop as struct `completed` and the latest remaining in-progress event as `in_progress`.

    Struct fields are the 22 work-list event columns. `in_progress` is NULL when the permit was
    completed (anywhere, or under the same authority with `same_authority_exclusion`). `by`
    adds grouping keys (such as `year, month`) to build the lists of many months in one job.
    """
    qualifying = events.where(F.col(PERMIT).isNotNull() & (is_completed_stop() | is_in_progress()))
    payload = list(WORK_LIST_EVENT_COLUMNS)
    keys = [*by, PERMIT]
    if not same_authority_exclusion:
        agg = qualifying.groupBy(*keys).agg(
            latest_struct(payload, is_completed_stop()).alias("completed"),
            latest_struct(payload, is_in_progress()).alias("in_progress"),
        )
        return agg.select(
            *keys, "completed",
            F.when(F.col("completed").isNull(), F.col("in_progress")).alias("in_progress"),
        )
    per_authority = qualifying.groupBy(*keys, "highway_authority").agg(
        latest_struct(payload, is_completed_stop()).alias("completed"),
        latest_struct(payload, is_in_progress()).alias("in_progress"),
    )
    return per_authority.groupBy(*keys).agg(
        F.max("completed").alias("completed"),
        F.max(F.when(F.col("completed").isNull(), F.col("in_progress"))).alias("in_progress"),
    )


def listed_rows(lists: DataFrame, which: tuple[str, ...] = ("in_progress", "completed"),
                by: Sequence[str] = ()) -> DataFrame:
    """Rows of the chosen lists as plain event rows, with `list` naming the list of each row."""
    tagged = F.array(*[
        F.when(F.col(w).isNotNull(), F.struct(F.lit(w).alias("list"), F.col(w).alias("e"))) for w in which
    ])
    rows = lists.select(*by, F.inline(F.filter(tagged, lambda x: x.isNotNull())))
    return rows.select(*by, "list", "e.*")


def history_lists(events: DataFrame, region: str = "england") -> DataFrame:
    """`permit_lists` of every file month at once, keyed by (year, month, permit)."""
    return permit_lists(filter_region(events, region), region == "london", by=("year", "month"))


def enrich(rows: DataFrame, street_dim: DataFrame, licences: DataFrame, clock=None,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Attach geometry, property count and promoter licences to work rows.

    `street_dim` has one row per street number (it grows with the data and is joined by shuffle,
    or broadcast by AQE when it proves small); `licences` has one row per code number,
    which Spark broadcasts while it is small.
    """
    r = rows.withColumn("_street", street_number(F.col("usrn"))).withColumn(
        "_code", number_form(F.col("promoter_swa_code"))
    )
    streets = street_dim.select(F.col("usrn").alias("_street"), "geometry", "uprn_count")
    lic = licences.withColumnRenamed("code_int", "_code")
    joined = r.join(streets, "_street", "left").join(lic, "_code", "left")
    return joined.select(
        *keep,
        *WORK_LIST_EVENT_COLUMNS, "geometry", *LICENCE_COLUMNS,
        F.coalesce(F.col("uprn_count"), F.lit(0)).cast("bigint").alias("uprn_count"),
        clock_column(clock).alias("date_processed"),
    )


@dataclass
class Dimensions:
    """The lookups every work list needs, built once per run from the stored tables."""

    register: DataFrame      # cleaned register, every row
    licences: DataFrame      # one row per code number
    street_dim: DataFrame    # one row per street number


class MonthlyWorks:
    """The work lists of one reporting month and region.

    `lists` is the shared per-permit aggregation; the list methods project from it, so a job
    building several lists of the same month plans one scan and one shuffle of the events.
    """

    def __init__(self, events: DataFrame, dims: Dimensions, year: int = DEFAULT_YEAR,
                 month: int = DEFAULT_MONTH, region: str = "england", clock=None):
        self.dims = dims
        self.year, self.month, self.region, self.clock = year, month, region, clock
        month_events = filter_region(scan_month(events, year, month), region)
        self.lists = permit_lists(month_events, same_authority_exclusion=(region == "london"))
        self._frames: dict[tuple, DataFrame] = {}

    def keep_lists(self, path: str) -> None:
        """Store the shared aggregation at `path`, so that everything built on it from now on reads
        that instead of the events."""
        self.lists.write.mode("overwrite").parquet(path)
        self.lists = self.lists.sparkSession.read.schema(self.lists.schema).parquet(path)
        self._frames.clear()

    def plain(self, which: tuple[str, ...] = ("in_progress", "completed")) -> DataFrame:
        """Unenriched event rows of the chosen lists (with the `list` column)."""
        key = ("plain", which)
        if key not in self._frames:
            self._frames[key] = listed_rows(self.lists, which)
        return self._frames[key]

    def enriched(self, which: tuple[str, ...] = ("in_progress", "completed")) -> DataFrame:
        """Enriched rows of the chosen lists, with the `list` column first."""
        key = ("enriched", which)
        if key not in self._frames:
            self._frames[key] = enrich(self.plain(which), self.dims.street_dim, self.dims.licences,
                                       self.clock, keep=("list",))
        return self._frames[key]

    def completed(self) -> DataFrame:
        return self.enriched(("completed",)).select(*WORK_LIST_COLUMNS)

    def in_progress(self) -> DataFrame:
        return self.enriched(("in_progress",)).select(*WORK_LIST_COLUMNS)


def annual_new_connections(events: DataFrame, dims: Dimensions, year: int = 2024, clock=None) -> DataFrame:
    """Completed new service connections of a year's file months, one row per permit.

    The activity filter applies before the latest event is chosen.
    """
    qualifying = scan_month_range(events, year).where(
        F.col(PERMIT).isNotNull() & is_completed_stop() & (F.col("activity_type") == F.lit(NEW_CONNECTION))
    )
    latest = latest_per_key(qualifying, [PERMIT], list(WORK_LIST_EVENT_COLUMNS))
    return enrich(latest, dims.street_dim, dims.licences, clock).select(*WORK_LIST_COLUMNS)
