"""Job entry points: each takes a Spark session and the folder of stored tables.

Every job reads the stored Parquet tables under `root` (see `sources.tables.Tables`) and returns
a DataFrame. Reporting jobs take the reporting month (default June 2025) and a run clock; the
default clock is the scheduled run time of the month (midnight UTC on the first day of the next
month), so rebuilding a month gives identical tables. Report jobs only compute; `monthly_run`
stores every report in order (archive before replacing scores). Jobs whose purpose is a write
(loaders, archive, permit state, streams) write under a `store` folder, by default a fresh folder
under the session's shared checkpoint folder, and return what they stored.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import cached_property, reduce, wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.times import archive_period, clock_column, previous_month
from .plans import archive as arc
from .plans import events as ev
from .plans import grid
from .plans import history as hist
from .plans import impact as imp
from .plans import network as net
from .plans import occupation as occ
from .plans import quality as qa
from .plans import register as reg
from .plans import loads as ld
from .plans import reports as rep
from .plans import risk
from .plans import state as pst
from .plans import streets as st
from .plans import timing as tm
from .plans import works as wk
from .schemas import EVENT_SCHEMA
from .session import fresh_dir
from .sinks.tables import read_table, replace_partitions, replace_table
from .sources import documents as docs_src
from .sources.tables import Tables
from .streaming import ingest as sing
from .streaming import live

DEFAULT_YEAR, DEFAULT_MONTH = wk.DEFAULT_YEAR, wk.DEFAULT_MONTH


def scheduled_run_clock(year: int, month: int) -> _dt.datetime:
    """Midnight UTC on the first day of the month after the reporting month."""
    return _dt.datetime(year + (month == 12), month % 12 + 1, 1)


class Run:
    """Inputs and shared intermediate results of one reporting run."""

    def __init__(self, spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                 month: int = DEFAULT_MONTH, clock=None, events: DataFrame | None = None):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.events = events if events is not None else self.tables.permit_events
        self.year, self.month = year, month
        self.clock = clock if clock is not None else scheduled_run_clock(year, month)

    @cached_property
    def register(self) -> DataFrame:
        return reg.load_organisations(self.tables.organisations, self.clock)

    @cached_property
    def dims(self) -> wk.Dimensions:
        t = self.tables
        return wk.Dimensions(self.register, reg.licences_by_code(self.register),
                             st.street_dimension(t.streets, t.property_links))

    @cached_property
    def profile(self) -> DataFrame:
        t = self.tables
        return net.authority_profile(self.register, t.authorities, t.road_lengths, t.traffic_flows)

    @cached_property
    def network(self) -> DataFrame:
        return net.network_importance(self.profile)

    def works(self, region: str = "england", year: int | None = None, month: int | None = None) -> wk.MonthlyWorks:
        y, m = year or self.year, month or self.month
        key = (region, y, m)
        cache = self.__dict__.setdefault("_works", {})
        if key not in cache:
            clock = self.clock if (y, m) == (self.year, self.month) else scheduled_run_clock(y, m)
            cache[key] = wk.MonthlyWorks(self.events, self.dims, y, m, region, clock)
        return cache[key]

    def scores(self, region: str = "england", year: int | None = None, month: int | None = None) -> DataFrame:
        w = self.works(region, year, month)
        return imp.impact_scores(w.plain(), self.dims.street_dim, self.network, w.clock)

    def history_scores(self, region: str = "england", months: list[tuple[int, int]] | None = None) -> DataFrame:
        """Scores of every file month (or of `months`) in one job, with `year, month` columns."""
        events = self.events
        if months:
            cond = None
            for y, m in months:
                c = (F.col("year") == y) & (F.col("month") == m)
                cond = c if cond is None else cond | c
            events = events.where(cond)
        lists = wk.history_lists(events, region)
        rows = wk.listed_rows(lists, by=("year", "month"))
        return imp.impact_scores(rows, self.dims.street_dim, self.network, run_clock_of_month(), by=("year", "month"))

    def lists(self) -> dict[str, DataFrame]:
        out = {}
        for region in wk.REGIONS:
            w = self.works(region)
            out[f"completed_works_{region}"] = w.completed()
            out[f"in_progress_works_{region}"] = w.in_progress()
        return out


def run_clock_of_month():
    """Column form of `scheduled_run_clock` for rows carrying `year, month`."""
    return F.add_months(F.make_date(F.col("year"), F.col("month"), F.lit(1)), 1).cast("timestamp")


def _month_params(year, month):
    return (DEFAULT_YEAR if year is None else year, DEFAULT_MONTH if month is None else month)


def _archive_stored_scores(region: str) -> Callable:
    """Archives the region's stored scores of another run, under this run's label, before they are
    replaced. A month that runs again leaves the archive as it is."""
    def archive(spark: SparkSession, store: str, year=None, month=None, clock=None) -> None:
        year, month = _month_params(year, month)
        try:
            previous = read_table(spark, f"{store}/impact_scores_{region}")
        except AnalysisException:  # no scores stored yet
            return
        # scores carry the clock of the run that made them
        if previous.where(F.col("date_processed") == clock_column(clock or scheduled_run_clock(year, month))).isEmpty():
            arc.archive_scores(previous, region, year, month, f"{store}/archive_scores_{region}")

    return archive


def stored_report(*order: str, before: Callable | None = None) -> Callable:
    """A job whose result replaces the stored table of its name, `<store>/<name>`, and is read back
    from it, sorted by `order` if given. `before` runs first, with the store and the job's arguments."""
    def store_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(compute)
        def job(spark: SparkSession, root: str, *args, store: str | None = None, **kwargs) -> DataFrame:
            report = compute(spark, root, *args, **kwargs)
            store = store or fresh_dir(spark, "reports")
            if before is not None:
                before(spark, store, *args, **kwargs)
            table = replace_table(report, f"{store}/{compute.__name__}")
            return rep.sort_report(table, order) if order else table

        job.compute = compute
        return job

    return store_result


# --- dimensions and register -------------------------------------------------------------------

@stored_report()
def load_organisations(spark: SparkSession, root: str, clock=None) -> DataFrame:
    """Cleaned 18-column register."""
    return Run(spark, root, clock=clock).register


def street_property_counts(spark: SparkSession, root: str) -> DataFrame:
    """Properties linked to each known street: the input to the property band of the score."""
    t = Tables(spark, root)
    return st.street_property_counts(t.streets, t.property_links)


def dedupe_streets(spark: SparkSession, root: str) -> DataFrame:
    """One row per street number, so joins on streets cannot multiply works."""
    return st.dedupe_streets(Tables(spark, root).streets)


def orphan_property_links(spark: SparkSession, root: str) -> DataFrame:
    """Property links pointing at streets missing from the street table, counted per street number."""
    t = Tables(spark, root)
    return st.orphan_property_links(t.streets, t.property_links)


def authority_profile(spark: SparkSession, root: str) -> DataFrame:
    """Identity, road lengths and traffic flows per matched authority, used to weight scores."""
    return Run(spark, root).profile


def network_importance(spark: SparkSession, root: str) -> DataFrame:
    """Traffic density per authority and its share of the busiest authority's density."""
    return Run(spark, root).network


def register_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Register codes carried by several rows, which can give a permit two sectors or licences."""
    return reg.register_code_conflicts(Tables(spark, root).organisations)


def promoter_sectors(spark: SparkSession, root: str) -> DataFrame:
    """The utility sectors each register code implies, exposing codes with conflicting sectors."""
    return reg.promoter_sectors(Run(spark, root).register)


def authority_match_report(spark: SparkSession, root: str) -> DataFrame:
    """Register authorities whose name matches no DfT authority and so get no network weighting."""
    r = Run(spark, root)
    return reg.authority_match_report(r.register, r.tables.authorities)


def resolve_successor_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each organisation code's final successor, following new-company code chains."""
    return reg.resolve_successor_codes(Tables(spark, root).organisations)


def check_unique_profile_codes(spark: SparkSession, root: str) -> DataFrame:
    """Authority codes occurring more than once in the profile (network weighting must join one row)."""
    profile = Run(spark, root).profile.select(F.lower(F.col("swa_code")).alias("swa_code"))
    return (
        profile.where(F.col("swa_code").isNotNull()).groupBy("swa_code")
        .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    )


# --- monthly work lists ------------------------------------------------------------------------

@stored_report()
def completed_works_england(spark, root, year=None, month=None, clock=None) -> DataFrame:
    """One enriched row per permit completed in the reporting month."""
    return Run(spark, root, *_month_params(year, month), clock).works("england").completed()


@stored_report()
def in_progress_works_england(spark, root, year=None, month=None, clock=None) -> DataFrame:
    """One enriched row per permit in progress in the reporting month and not completed in it."""
    return Run(spark, root, *_month_params(year, month), clock).works("england").in_progress()


@stored_report()
def completed_works_london(spark, root, year=None, month=None, clock=None) -> DataFrame:
    """The completed list restricted to London's highway authorities."""
    return Run(spark, root, *_month_params(year, month), clock).works("london").completed()


@stored_report()
def in_progress_works_london(spark, root, year=None, month=None, clock=None) -> DataFrame:
    """The in-progress list for London; only a completion under the same authority removes a permit."""
    return Run(spark, root, *_month_params(year, month), clock).works("london").in_progress()


@stored_report()
def annual_new_connections(spark, root, year: int = 2024, clock=None) -> DataFrame:
    """Completed new service connections of a year's monthly files, one enriched row per permit."""
    r = Run(spark, root, year, 12, clock)
    return wk.annual_new_connections(r.tables.permit_events, r.dims, year, r.clock)


# --- impact scores -----------------------------------------------------------------------------

@stored_report(before=_archive_stored_scores("england"))
def impact_scores_england(spark, root, year=None, month=None, clock=None) -> DataFrame:
    """Raw and network-weighted disruption per street for the reporting month (the flagship)."""
    return Run(spark, root, *_month_params(year, month), clock).scores("england")


@stored_report(before=_archive_stored_scores("london"))
def impact_scores_london(spark, root, year=None, month=None, clock=None) -> DataFrame:
    """Street scores over the London lists, weighted against the national busiest network."""
    return Run(spark, root, *_month_params(year, month), clock).scores("london")


# --- reports -----------------------------------------------------------------------------------

@stored_report()
def street_permit_details_england(spark, root, year=None, month=None, clock=None) -> DataFrame:
    """Per-permit drill-down behind the street scores."""
    r = Run(spark, root, *_month_params(year, month), clock)
    return rep.street_permit_details(r.works("england").enriched(), r.clock)


@stored_report()
def street_permit_details_london(spark, root, year=None, month=None, clock=None) -> DataFrame:
    """Per-permit drill-down behind the London street scores."""
    r = Run(spark, root, *_month_params(year, month), clock)
    return rep.street_permit_details(r.works("london").enriched(), r.clock)


@stored_report("highway_authority", "sector")
def collaboration_overview(spark, root, year=None, month=None) -> DataFrame:
    """Collaborative, non-collaborative and total permits by authority and promoter sector."""
    r = Run(spark, root, *_month_params(year, month))
    return rep.collaboration_overview(r.works("england").plain(), r.register)


@stored_report("highway_authority", "sector", "work_category")
def emergency_overview(spark, root, year=None, month=None) -> DataFrame:
    """Emergency and urgent works by authority, promoter sector and category."""
    r = Run(spark, root, *_month_params(year, month))
    return rep.emergency_overview(r.works("england").plain(), r.register)


@stored_report("highway_authority", "promoter_organisation", "sector", "activity_type")
def new_connections_overview(spark, root, year=None, month=None) -> DataFrame:
    """New service connections by authority, promoter, sector and activity."""
    r = Run(spark, root, *_month_params(year, month))
    return rep.new_connections_overview(r.works("england").plain(), r.register)


def authority_sector_pivot(spark, root, year=None, month=None) -> DataFrame:
    """Permits per authority with one column per promoter sector."""
    r = Run(spark, root, *_month_params(year, month))
    collab = rep.collaboration_overview(r.works("england").plain(), r.register)
    return rep.authority_sector_pivot(collab)


def emergency_share_by_authority(spark, root, year=None, month=None) -> DataFrame:
    """Share of each authority's listed permits that were emergency or urgent works."""
    r = Run(spark, root, *_month_params(year, month))
    return rep.emergency_share_by_authority(r.works("england").plain())


# --- quality -----------------------------------------------------------------------------------

def check_unique_permits(spark, root, year=None, month=None) -> DataFrame:
    """Permits listed twice in any of the four work lists (none means the check passes)."""
    r = Run(spark, root, *_month_params(year, month))
    parts = [qa.check_unique(df.select(wk.PERMIT), wk.PERMIT, name) for name, df in r.lists().items()]
    return qa.union_all(parts)


def check_not_null_lists(spark, root, year=None, month=None) -> DataFrame:
    """NULLs in the tested columns of the work lists and score tables (none means it passes)."""
    r = Run(spark, root, *_month_params(year, month))
    parts = [qa.check_not_null(df, [wk.PERMIT, "uprn_count"], name) for name, df in r.lists().items()]
    for region in wk.REGIONS:
        parts.append(qa.check_not_null(r.scores(region), ["total_impact_level", "uprn_count"], f"impact_scores_{region}"))
    return qa.union_all(parts)


def check_lists_disjoint_england(spark, root, year=None, month=None) -> DataFrame:
    """Permits both in progress and completed in the England lists (none means it passes)."""
    w = Run(spark, root, *_month_params(year, month)).works("england")
    return qa.check_lists_disjoint(w.plain(("in_progress",)), w.plain(("completed",)))


def check_lists_disjoint_london(spark, root, year=None, month=None) -> DataFrame:
    """Permits both in progress and completed in the London lists (none means it passes)."""
    w = Run(spark, root, *_month_params(year, month)).works("london")
    return qa.check_lists_disjoint(w.plain(("in_progress",)), w.plain(("completed",)))


def quality_report(spark, root, year=None, month=None, fail_on_quality: bool = False) -> DataFrame:
    """Failure counts of the eighteen assertions over lists and scores, one row each. With
    `fail_on_quality`, raises `QualityFailure` when an assertion fails."""
    r = Run(spark, root, *_month_params(year, month))
    for region in wk.REGIONS:
        r.works(region).keep_lists(fresh_dir(spark, f"lists-{region}"))
    report = _quality_report(r)
    if fail_on_quality:
        qa.assert_quality(report)
    return report


def _quality_report(r: Run, lists=None, scores=None) -> DataFrame:
    lists = lists or r.lists()
    scores = scores or {f"impact_scores_{g}": r.scores(g) for g in wk.REGIONS}
    overlaps = {}
    for region in wk.REGIONS:
        w = r.works(region)
        overlaps[region] = qa.check_lists_disjoint(w.plain(("in_progress",)), w.plain(("completed",)))
    return qa.quality_report(lists, scores, overlaps)


# --- more reports over the month's lists --------------------------------------------------------

def top_disrupted_streets(spark, root, year=None, month=None) -> DataFrame:
    """The ten most disrupted streets of each authority by weighted score (ties kept)."""
    return imp.top_disrupted_streets(Run(spark, root, *_month_params(year, month)).scores("england"))


def authority_impact_summary(spark, root, year=None, month=None) -> DataFrame:
    """Streets affected and raw and weighted score sums per authority."""
    return imp.authority_impact_summary(Run(spark, root, *_month_params(year, month)).scores("england"))


def approx_score_quantiles(spark, root, year=None, month=None) -> DataFrame:
    """Approximate median and 90th percentile of weighted street scores per authority."""
    return imp.approx_score_quantiles(Run(spark, root, *_month_params(year, month)).scores("england"))


def impact_score_month_over_month(spark, root, year=None, month=None) -> DataFrame:
    """Change in each street's raw score against the month before."""
    y, m = _month_params(year, month)
    py, pm = previous_month(y, m)
    scores = Run(spark, root, y, m).history_scores("england", [(y, m), (py, pm)])
    return imp.score_change(scores, y, m, py, pm)


def impact_scores_all_months(spark, root) -> DataFrame:
    """Street scores of every loaded month, built in one job, for history and trends."""
    return Run(spark, root).history_scores("england")


def monthly_works_trend(spark, root) -> DataFrame:
    """Completed and in-progress permit counts per authority for every loaded month."""
    r = Run(spark, root)
    rows = wk.listed_rows(wk.history_lists(r.events, "england"), by=("year", "month"))
    return rows.groupBy("year", "month", "highway_authority").agg(
        F.count_if(F.col("list") == "completed").alias("completed"),
        F.count_if(F.col("list") == "in_progress").alias("in_progress"),
    )


def overrunning_works(spark, root, year=None, month=None) -> DataFrame:
    """Completed works of the month that finished after their proposed end date."""
    return tm.overrunning_works(completed_works_england.compute(spark, root, year, month))


def works_duration_by_category(spark, root, year=None, month=None) -> DataFrame:
    """How long completed works of the month took, per work category."""
    return tm.works_duration_by_category(completed_works_england.compute(spark, root, year, month))


def promoter_performance(spark, root, year=None, month=None) -> DataFrame:
    """Per promoter: completed works, overruns, overrun share and mean duration."""
    return tm.promoter_performance(completed_works_england.compute(spark, root, year, month))


# --- the whole event history -------------------------------------------------------------------

def dedupe_permit_events(spark, root) -> DataFrame:
    """The event table with exact repeated rows removed."""
    return ev.dedupe_permit_events(Tables(spark, root).permit_events)


def validate_permit_events(spark, root, store: str | None = None) -> DataFrame:
    """Event rows with problems. They are written to the quarantine table of the store, and the
    other rows, unchanged, to its validated event table (both by file month)."""
    paths = ld.StorePaths(store or fresh_dir(spark, "store"))
    valid, problems = ev.split_valid_events(Tables(spark, root).permit_events)
    replace_partitions(problems, paths.event_problems, ["year", "month"])
    replace_partitions(valid, paths.valid_events, ["year", "month"])
    return spark.read.parquet(paths.event_problems).select("event_reference", "year", "month", "problems")


def typed_permit_events(spark, root) -> DataFrame:
    """The all-text event table with timestamps, dates, booleans and a numeric street number."""
    return ev.typed_events(Tables(spark, root).permit_events)


def permit_current_state(spark, root) -> DataFrame:
    """Each permit's latest event across all months, with its distinct event count."""
    return ev.permit_current_state(Tables(spark, root).permit_events)


def permit_lifecycle(spark, root) -> DataFrame:
    """Each permit's first and last event, months touched, start, completion and final status."""
    return ev.permit_lifecycle(Tables(spark, root).permit_events)


def late_arriving_events(spark, root) -> DataFrame:
    """Events delivered in a later monthly file than the month they happened in."""
    return ev.late_arriving_events(Tables(spark, root).permit_events)


def duplicate_events(spark, root) -> DataFrame:
    """Events delivered more than once, with their copy count."""
    return ev.duplicate_events(Tables(spark, root).permit_events)


def unmatched_promoter_codes(spark, root) -> DataFrame:
    """Promoter codes matching no register organisation, so their works get no sector."""
    t = Tables(spark, root)
    return ev.unmatched_promoter_codes(t.permit_events, t.organisations)


def unmatched_streets(spark, root) -> DataFrame:
    """Street numbers matching no street, so their works get no geometry or property count."""
    t = Tables(spark, root)
    return ev.unmatched_streets(t.permit_events, t.streets)


def promoter_activity_monthly(spark, root) -> DataFrame:
    """Distinct events and permits per promoter per file month."""
    return ev.promoter_activity_monthly(Tables(spark, root).permit_events)


def approx_distinct_permits(spark, root) -> DataFrame:
    """Approximate distinct permits and exact events per authority code and file month."""
    return ev.approx_distinct_permits(Tables(spark, root).permit_events)


def new_connections_monthly(spark, root) -> DataFrame:
    """Completed new service connections per authority for every file month."""
    return ev.new_connections_monthly(Tables(spark, root).permit_events)


def street_repeat_excavations(spark, root) -> DataFrame:
    """Streets dug up again by a different promoter within 90 days of an earlier completion."""
    return tm.street_repeat_excavations(Tables(spark, root).permit_events)


def collaboration_opportunities(spark, root) -> DataFrame:
    """Pairs of permits on one street by different promoters with overlapping proposed periods."""
    state = ev.permit_latest_fields(Tables(spark, root).permit_events, tm.PROPOSED_PERIOD_FIELDS)
    return tm.collaboration_opportunities(state)


def concurrent_works_peak(spark, root) -> DataFrame:
    """Per street, the most works under way at one moment and when that first happened."""
    state = ev.permit_latest_fields(Tables(spark, root).permit_events, tm.ACTUAL_PERIOD_FIELDS)
    return tm.concurrent_works_peak(state)


# --- landed documents and loads ----------------------------------------------------------------

def event_document_rejects(spark, root) -> DataFrame:
    """Landed event documents that are not a single valid JSON object."""
    return docs_src.event_document_rejects(Tables(spark, root).permit_event_json)


def event_load_report(spark, root) -> DataFrame:
    """Per landed archive: documents read, loaded and rejected."""
    return docs_src.event_load_report(Tables(spark, root).permit_event_json)


def unknown_document_keys(spark, root) -> DataFrame:
    """Keys in landed documents outside the declared event fields (schema drift)."""
    return docs_src.unknown_document_keys(Tables(spark, root).permit_event_json)


def load_permit_events(spark, root, store: str | None = None) -> DataFrame:
    """Load the landed documents into the partitioned event table of `store` (a fresh folder
    under the shared checkpoint folder by default) and return the loaded months' rows."""
    paths = ld.StorePaths(store or fresh_dir(spark, "store"))
    docs = Tables(spark, root).permit_event_json
    return ld.load_event_documents(docs, paths.events, paths.event_quarantine)


def load_property_links(spark, root, store: str | None = None) -> DataFrame:
    """Replace the stored link table with the given links; returns the stored rows."""
    paths = ld.StorePaths(store or fresh_dir(spark, "store"))
    stored, _report = ld.load_property_link_rows(Tables(spark, root).property_links, paths.property_links,
                                                 paths.property_link_rejects)
    return stored


def upsert_permit_state(spark, root, store: str | None = None) -> DataFrame:
    """Merge every file month, in order, into a stored permit-state table."""
    target = store or fresh_dir(spark, "permit-state")
    return pst.upsert_permit_state(Tables(spark, root).permit_events, target)


def archive_scores_england(spark, root, year=None, month=None, store: str | None = None) -> DataFrame:
    """The previous run's England scores, labelled and written to the score archive."""
    return _archive_previous(spark, root, "england", year, month, store)


def archive_scores_london(spark, root, year=None, month=None, store: str | None = None) -> DataFrame:
    """The previous run's London scores, labelled and written to the score archive."""
    return _archive_previous(spark, root, "london", year, month, store)


def _archive_previous(spark, root, region, year, month, store) -> DataFrame:
    """The previous run's scores (the month before) archived under this run's label."""
    y, m = _month_params(year, month)
    py, pm = previous_month(y, m)
    paths = ld.StorePaths(store or fresh_dir(spark, "store"))
    previous = Run(spark, root, py, pm).scores(region)
    return arc.archive_scores(previous, region, y, m, paths.score_archive)


# --- streaming ---------------------------------------------------------------------------------

def streaming_hourly_event_counts(spark, root) -> DataFrame:
    """Run the live hourly count over the stored event files until caught up; return the table."""
    work = fresh_dir(spark, "hourly-counts")
    events = live.read_event_stream(spark, root, file_glob="permit_events.parquet")
    live.hourly_event_counts_query(events, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return live.read_hourly_event_counts(spark, f"{work}/table")


def streaming_permit_state(spark, root) -> DataFrame:
    """Run the live permit-state job over the stored event files until caught up; return the table."""
    work = fresh_dir(spark, "permit-state-stream")
    events = live.read_event_stream(spark, root, file_glob="permit_events.parquet")
    live.permit_state_query(events, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return live.read_permit_state(spark, f"{work}/table")


def ingest_new_archives(spark, landing: str, store: str, checkpoint: str) -> DataFrame:
    """Load archives that landed under `landing` since the last run (checkpointed); return the table."""
    paths = ld.StorePaths(store)
    sing.ingest_new_archives(spark, landing, paths.events, paths.event_quarantine, checkpoint)
    return spark.read.schema(EVENT_SCHEMA).parquet(paths.events)


# --- the monthly run ---------------------------------------------------------------------------

def monthly_run(spark, root, year=None, month=None, store: str | None = None, fail_on_quality: bool = True) -> DataFrame:
    """Load landed archives, rebuild every report table, archive scores before replacing them,
    and check quality. Returns the quality report; raises `QualityFailure` after writing when an
    assertion fails and `fail_on_quality` is set.

    `store` holds the stored tables (a fresh folder under the shared checkpoint folder by
    default). The event table is seeded from `root` on first use; the reporting month defaults
    to the latest file month after loading.
    """
    paths = ld.StorePaths(store or fresh_dir(spark, "store"))
    t = Tables(spark, root)
    try:
        spark.read.schema(EVENT_SCHEMA).parquet(paths.events).limit(1).collect()
    except AnalysisException:  # first run on this store: seed the event table
        replace_partitions(t.permit_events.select(*EVENT_SCHEMA.fieldNames()), paths.events, ["year", "month"])
    ld.load_event_documents(t.permit_event_json, paths.events, paths.event_quarantine)
    events = spark.read.schema(EVENT_SCHEMA).parquet(paths.events)
    if year is None or month is None:
        latest = events.agg(F.max(F.col("year") * 100 + F.col("month"))).first()[0]
        year, month = divmod(int(latest), 100)
    r = Run(spark, root, year, month, events=events)
    for region in wk.REGIONS:
        r.works(region).keep_lists(fresh_dir(spark, f"lists-{region}"))
    month_events = wk.scan_month(events, year, month)
    replace_partitions(ev.validate_permit_events(month_events), paths.event_problems, ["year", "month"])
    replace_table(r.register, paths.register)
    lists = {name: replace_table(df, f"{paths.lists}/{name}") for name, df in r.lists().items()}
    scores = {}
    for region in wk.REGIONS:
        score_path = f"{paths.scores}/{region}"
        try:
            stored = read_table(spark, score_path)
        except AnalysisException:  # no scores stored yet: nothing to archive
            stored = None
        # Scores of the same month come from an earlier run of it, which has archived its
        # predecessor's already.
        if stored is not None and not arc.reports_month(stored, year, month):
            arc.archive_scores(stored, region, year, month, paths.score_archive)
        scores[f"impact_scores_{region}"] = replace_table(arc.with_reporting_month(r.scores(region), year, month), score_path)
        replace_table(rep.street_permit_details(r.works(region).enriched(), r.clock),
                      f"{paths.reports}/street_permit_details_{region}")
    replace_table(wk.annual_new_connections(events, r.dims, year - 1, r.clock), f"{paths.reports}/annual_new_connections")
    replace_table(st.street_property_counts(t.streets, t.property_links), f"{paths.reports}/street_property_counts")
    replace_table(r.profile, f"{paths.reports}/authority_profile")
    plain = r.works("england").plain()
    replace_table(rep.collaboration_overview(plain, r.register), f"{paths.reports}/collaboration_overview")
    replace_table(rep.emergency_overview(plain, r.register), f"{paths.reports}/emergency_overview")
    replace_table(rep.new_connections_overview(plain, r.register), f"{paths.reports}/new_connections_overview")
    report = replace_table(_quality_report(r, lists, scores), paths.quality_report)
    if fail_on_quality:
        qa.assert_quality(report)
    return report


def rebuild_reports(spark, root, year=None, month=None, store: str | None = None) -> DataFrame:
    """Rebuild and store the sixteen report tables of a month, each under the name of its job, and
    return how many rows each holds.

    Stored scores of another month are archived under this run's label before they are replaced;
    a month that runs again leaves the archive as it is. A store without scores is first given
    those of the month before.
    """
    year, month = _month_params(year, month)
    store = store or fresh_dir(spark, "reports")
    r = Run(spark, root, year, month)
    before = Run(spark, root, *previous_month(year, month))
    t = r.tables
    period = archive_period(year, month)
    reports: dict[str, DataFrame] = {
        "street_property_counts": st.street_property_counts(t.streets, t.property_links),
        "authority_profile": r.profile,
        "annual_new_connections": annual_new_connections.compute(spark, root),
    }
    archived = {}
    for region in wk.REGIONS:
        works = r.works(region)
        works.keep_lists(fresh_dir(spark, f"lists-{region}"))
        try:
            read_table(spark, f"{store}/impact_scores_{region}")
        except AnalysisException:
            replace_table(before.scores(region), f"{store}/impact_scores_{region}")
        _archive_stored_scores(region)(spark, store, year, month)
        archived[f"archive_scores_{region}"] = f"{store}/archive_scores_{region}"
        reports |= {
            f"completed_works_{region}": works.completed(),
            f"in_progress_works_{region}": works.in_progress(),
            f"impact_scores_{region}": r.scores(region),
            f"street_permit_details_{region}": rep.street_permit_details(works.enriched(), r.clock),
        }
    plain = r.works("england").plain()
    reports |= {
        "collaboration_overview": rep.collaboration_overview(plain, r.register),
        "emergency_overview": rep.emergency_overview(plain, r.register),
        "new_connections_overview": rep.new_connections_overview(plain, r.register),
    }
    tables = {name: replace_table(report, f"{store}/{name}") for name, report in reports.items()}
    for name, path in archived.items():
        tables[name] = arc.archived(spark, path).where(F.col("period") == period)
    counts = [table.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, table in tables.items()]
    return reduce(DataFrame.union, counts)


# --- further reports ---------------------------------------------------------------------------

def overdue_in_progress_works(spark, root, year=None, month=None) -> DataFrame:
    """In-progress works of the month still open past their proposed end date."""
    y, m = _month_params(year, month)
    return tm.overdue_in_progress_works(in_progress_works_england.compute(spark, root, y, m), y, m)


def authority_score_trend(spark, root) -> DataFrame:
    """Disruption per authority code for every loaded month, from the all-months scores."""
    return imp.authority_score_trend(Run(spark, root).history_scores("england"))


def permit_history(spark, root) -> DataFrame:
    """Dated versions of every permit, to look up its state at any past moment."""
    return hist.permit_history(Tables(spark, root).permit_events)


def permit_decision_times(spark, root) -> DataFrame:
    """How long each highway authority takes to grant permits, by month of submission."""
    return hist.permit_decision_times(Tables(spark, root).permit_events)


def road_occupation(spark, root) -> DataFrame:
    """Days on which works occupied roads, and shared them, per highway authority and month."""
    return occ.road_occupation(Tables(spark, root).permit_events)


def upcoming_disruption(spark, root, year=None, month=None) -> DataFrame:
    """Streets that works planned or still open will disrupt in the month after the reporting month."""
    r = Run(spark, root, *_month_params(year, month))
    return occ.upcoming_disruption(r.events, r.dims.street_dim, r.year, r.month)


def disruption_map(spark, root, year=None, month=None) -> DataFrame:
    """Disruption of the month per one-kilometre map square, for a heat map of street works."""
    return grid.disruption_map(Run(spark, root, *_month_params(year, month)).scores("england"))


def overrun_risk(spark, root, year=None, month=None) -> DataFrame:
    """Risk of each listed works of the month to run past its proposed end, learned from the works
    completed in earlier file months."""
    r = Run(spark, root, *_month_params(year, month))
    before = r.events.where(F.col("year") * 100 + F.col("month") < r.year * 100 + r.month)
    earlier = wk.listed_rows(wk.history_lists(before, "england"), ("completed",), by=("year", "month"))
    return risk.overrun_risk(r.works("england").plain(), earlier)
