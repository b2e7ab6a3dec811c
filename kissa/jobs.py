"""Runnable jobs: each takes a session and a landing folder and returns a DataFrame.

A :class:`Workspace` reads the feeds of one folder and builds each shared
intermediate (the de-duplicated orders, the typed reservations, ...) once,
so a job that needs several of them plans one scan per feed.  With
``stage=True`` the two wide intermediates that feed many jobs are written
as Parquet to the shared checkpoint folder: later jobs read only the columns
they need instead of recomputing them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kissa.functions.datetime import parse_local_datetime
from kissa.operators.stores import PUBLISHED_MAX_CODE, StoreDim
from kissa.plans import analytics, audits, close, companies, erasure, events, forecast, gaps, identity, invitations, lineage
from kissa.plans import marts, meetups, orders, prediction, profiles, refresh, reports, restatements, returns
from kissa.plans import sheets, standings
from kissa.session import scratch_path, staged
from kissa.sources.feeds import Feeds
from kissa.sources.landed import LandedFeeds
from kissa.sources.published import new_run_id, publish, read_published

PIECE_SIZE = "spark.sql.files.maxPartitionBytes"
#: How much of a feed one task reads for a staged table. Each task sorts what it has read before
#: copies are dropped, and feeds with many repeated texts take over ten times their file size in memory.
PIECE = "16m"


class Workspace:
    """Feeds and derived tables of one landing folder."""

    def __init__(self, spark: SparkSession, root: str, stage: bool = False, feeds: Callable[[SparkSession, str], Feeds] = Feeds):
        self.spark = spark
        self.root = root
        self.stage = stage
        self.feeds = feeds(spark, root)
        self.built: dict[str, DataFrame] = {}

    def _staged(self, df: DataFrame) -> DataFrame:
        if not self.stage:
            return df
        path, before = scratch_path(self.spark, "staged"), self.spark.conf.get(PIECE_SIZE)
        self.spark.conf.set(PIECE_SIZE, PIECE)
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            self.spark.conf.set(PIECE_SIZE, before)
        return self.spark.read.schema(df.schema).parquet(path)

    @cached_property
    def stores(self) -> StoreDim:
        return StoreDim(self.feeds.stores)

    # Orders
    @cached_property
    def distinct_orders(self) -> DataFrame:
        if not self.stage:
            return orders.distinct_orders(self.feeds.drink_orders, self.stores)
        return orders.with_person_day(self._staged(orders.orders_by_person(self.feeds.drink_orders, self.stores)))

    @cached_property
    def orders_wide(self) -> DataFrame:
        return orders.order_wide(self.distinct_orders)

    @cached_property
    def order_table(self) -> DataFrame:
        return orders.order_table(self.orders_wide)

    @cached_property
    def daily_visits(self) -> DataFrame:
        return orders.daily_visits(self.distinct_orders)

    @cached_property
    def monthly_person_days(self) -> DataFrame:
        return orders.monthly_person_days(self.distinct_orders)

    # Reservations and events
    @cached_property
    def meetups_wide(self) -> DataFrame:
        return self._staged(meetups.meetup_wide(self.feeds.meetup_reservations,
                                                self.feeds.meetup_exclusions, self.feeds.clubs,
                                                self.stores))

    @cached_property
    def meetup_table(self) -> DataFrame:
        return meetups.meetup_table(self.meetups_wide)

    @cached_property
    def event_table(self) -> DataFrame:
        return events.event_table(self.feeds.hosted_events)

    # Sheets
    @cached_property
    def views_table(self) -> DataFrame:
        return sheets.views_table(self.feeds.view_counts)

    @cached_property
    def daily_views(self) -> DataFrame:
        return sheets.daily_views(self.views_table)

    @cached_property
    def brochure_table(self) -> DataFrame:
        return sheets.brochure_table(self.feeds.brochure_actions, self.stores)

    @cached_property
    def daily_goal_table(self) -> DataFrame:
        return sheets.daily_goal_table(self.feeds.daily_targets, self.stores)

    @cached_property
    def monthly_goal_table(self) -> DataFrame:
        return sheets.monthly_goal_table(self.feeds.monthly_targets)

    # Shift reports
    @cached_property
    def shift_reports_wide(self) -> DataFrame:
        return reports.shift_reports_wide(self.feeds.form_responses, self.feeds.form_items, self.stores)

    @cached_property
    def shift_report_table(self) -> DataFrame:
        return reports.shift_report_table(self.shift_reports_wide)

    # Marts
    @cached_property
    def daily_store_mart(self) -> DataFrame:
        return marts.daily_store_mart(self.orders_wide, self.meetup_table, self.stores,
                                      views=self.views_table, goals=self.daily_goal_table)

    @cached_property
    def monthly_store_mart(self) -> DataFrame:
        return marts.monthly_store_mart(self.orders_wide, self.meetup_table, self.stores,
                                        goals=self.monthly_goal_table, views=self.views_table,
                                        brochures=self.brochure_table)

    # Parameters derived from the data
    @cached_property
    def latest_day(self) -> date:
        """The last order day loaded: the default as-of date of the profiles.

        De-duplication never changes the latest time. So this reads the staged orders,
        or else the raw feed: one scan and one aggregate, not the whole order job.
        """
        if self.stage:
            return self.distinct_orders.agg(F.max(F.to_date("ordered_at"))).first()[0] or date.today()
        parsed = parse_local_datetime(F.col("registered_at"))
        value = self.feeds.drink_orders.agg(F.max(F.to_date(parsed))).first()[0]
        return value or date.today()

    def default_period(self) -> close.Period:
        """The quarter of months ending with the month of the latest order."""
        last = self.latest_day
        first_year, first_month = (last.year, last.month - 2) if last.month > 2 else \
            (last.year - 1, last.month + 10)
        return close.Period.from_yyyymm(f"{first_year:04d}{first_month:02d}",
                                        f"{last.year:04d}{last.month:02d}")


def _ws(spark: SparkSession, root: str) -> Workspace:
    return Workspace(spark, root)


# Published feed tables
def order_table(spark, root):
    return Workspace(spark, root, stage=True).order_table


def meetup_table(spark, root):
    return _ws(spark, root).meetup_table


def event_table(spark, root):
    return _ws(spark, root).event_table


def views_table(spark, root):
    return _ws(spark, root).views_table


def brochure_table(spark, root):
    return _ws(spark, root).brochure_table


def daily_goal_table(spark, root):
    return _ws(spark, root).daily_goal_table


def monthly_goal_table(spark, root):
    return _ws(spark, root).monthly_goal_table


def shift_report_table(spark, root):
    return _ws(spark, root).shift_report_table


# Order marts
def visit_sequence(spark, root):
    return orders.visit_sequence(Workspace(spark, root, stage=True).orders_wide)


def daily_visits(spark, root):
    return _ws(spark, root).daily_visits


def monthly_person_days(spark, root):
    return _ws(spark, root).monthly_person_days


def approx_monthly_person_days(spark, root):
    """Approximate person-days per month, from sketches that are stored per day and store."""
    sketches = staged(orders.person_day_sketches(_ws(spark, root).distinct_orders), "person-day-sketches")
    return orders.approx_monthly_person_days(sketches)


def approx_daily_visit_quantiles(spark, root):
    return orders.approx_daily_visit_quantiles(_ws(spark, root).daily_visits)


def store_ranking_monthly(spark, root):
    return orders.store_ranking_monthly(_ws(spark, root).monthly_person_days)


def drink_mix_monthly(spark, root):
    return orders.drink_mix_monthly(_ws(spark, root).orders_wide)


def hourly_order_profile(spark, root):
    return orders.hourly_order_profile(_ws(spark, root).orders_wide)


# Reservation marts
def daily_attendance(spark, root, flag_cancel: bool = False):
    return meetups.daily_attendance(_ws(spark, root).meetup_table, flag_cancel=flag_cancel)


def monthly_attendance_points(spark, root):
    return meetups.monthly_attendance_points(_ws(spark, root).meetup_table)


def no_show_rate_by_segment(spark, root):
    return meetups.no_show_rate_by_segment(_ws(spark, root).meetup_table)


def club_goal_progress(spark, root):
    return meetups.club_goal_progress(_ws(spark, root).meetup_table)


def home_store(spark, root):
    return profiles.home_store(_ws(spark, root).meetup_table)


# Sheet marts
def daily_views(spark, root):
    return _ws(spark, root).daily_views


def monthly_views(spark, root):
    return sheets.monthly_views(_ws(spark, root).views_table)


def monthly_brochures(spark, root):
    return sheets.monthly_brochures(_ws(spark, root).brochure_table)


# Store marts
def daily_store_mart(spark, root):
    return _ws(spark, root).daily_store_mart


def monthly_store_mart(spark, root):
    return _ws(spark, root).monthly_store_mart


def store_month_scorecard(spark, root):
    return marts.store_month_scorecard(_ws(spark, root).monthly_store_mart)


def daily_target_gap(spark, root):
    ws = _ws(spark, root)
    return marts.daily_target_gap(ws.daily_visits, ws.daily_goal_table)


# Profiles
def user_visit_profile(spark, root):
    return profiles.user_visit_profile(_ws(spark, root).orders_wide)


def user_attendance_profile(spark, root):
    return profiles.user_attendance_profile(_ws(spark, root).meetups_wide)


def since_april_totals(spark, root, as_of: date | None = None):
    ws = _ws(spark, root)
    return profiles.since_april_totals(ws.orders_wide, ws.meetup_table, as_of or ws.latest_day)


def user_profile(spark, root, as_of: date | None = None):
    ws = _ws(spark, root)
    return profiles.user_profile(ws.orders_wide, ws.meetups_wide, ws.stores, as_of or ws.latest_day)


def person_funnel(spark, root):
    ws = _ws(spark, root)
    return profiles.person_funnel(ws.orders_wide, ws.meetup_table, ws.brochure_table)


def person_identity_links(spark, root):
    return identity.person_identity_links(_ws(spark, root).feeds.meetup_reservations)


# Events
def event_fill_rate(spark, root):
    ws = _ws(spark, root)
    return events.event_fill_rate(ws.event_table, ws.stores)


def reservation_event_reconciliation(spark, root):
    ws = _ws(spark, root)
    return events.reservation_event_reconciliation(ws.event_table, ws.meetup_table)


# Shift reports and the form
def form_sections(spark, root):
    return reports.form_sections(_ws(spark, root).feeds.form_items)


def pivot_answers(spark, root):
    ws = _ws(spark, root)
    return reports.pivot_answers(ws.feeds.form_responses, ws.feeds.form_items)


def staff_shift_summary(spark, root):
    return reports.staff_shift_summary(_ws(spark, root).shift_report_table)


def report_vs_order_reconciliation(spark, root):
    ws = _ws(spark, root)
    return reports.report_vs_order_reconciliation(ws.shift_report_table, ws.orders_wide)


def store_report_export(spark, root, start: str | None = None):
    ws = _ws(spark, root)
    return reports.store_report_export(ws.shift_report_table, ws.feeds.form_responses,
                                       ws.feeds.form_items, start)


# Period close
def _period(ws: Workspace, start: str | None, end: str | None) -> close.Period:
    """The given months, or the default period when neither is given."""
    if start is None and end is None:
        return ws.default_period()
    if start is None or end is None:
        raise ValueError("a period needs both its first and its last month")
    return close.Period.from_yyyymm(start, end)


def pending_by_store(spark, root, start: str | None = None, end: str | None = None):
    ws = _ws(spark, root)
    return close.pending_by_store(ws.meetup_table, _period(ws, start, end))


def period_close_status(spark, root, start: str | None = None, end: str | None = None):
    ws = Workspace(spark, root, stage=True)
    period, root, run = _period(ws, start, end), scratch_path(spark, "period-close"), new_run_id()
    tables = {"order": ws.order_table, "meetup": ws.meetup_table, "mcs": ws.views_table}
    for name, table in tables.items():
        publish(table, root, name, run)
    return close.period_close_status(*[read_published(spark, root, name) for name in tables], period)


def award_standings(spark, root, periods: list[tuple[str, str]] | None = None):
    """Ranks of the stores in each award period; by default every three consecutive months with orders."""
    ws = Workspace(spark, root, stage=True)
    published = ws.distinct_orders.where(F.col("store_code") < PUBLISHED_MAX_CODE)
    if periods is None:
        first, last = published.agg(F.to_date(F.min("ordered_at")), F.to_date(F.max("ordered_at"))).first()
        periods = close.consecutive_months(first, last) if first else []
    monthly = {"orders": orders.monthly_person_days(ws.distinct_orders),
               "reservations": meetups.monthly_attendance_points(ws.meetup_table),
               "views": sheets.monthly_views(ws.views_table)}
    return standings.award_standings(monthly, published, ws.meetup_table, ws.views_table, ws.stores.df,
                                     close.periods_table(spark, periods))


# What became of loaded rows
def feed_row_fate(spark, root):
    ws = _ws(spark, root)
    return lineage.feed_row_fate(ws.feeds, ws.stores)


def restated_figures(spark, root):
    ws = _ws(spark, root)
    return restatements.restated_figures(ws.distinct_orders, ws.meetups_wide)


# Cross-feed analyses
def company_report(spark, root):
    ws = _ws(spark, root)
    return companies.company_report(ws.event_table, ws.meetup_table, ws.brochure_table)


def retention_cohort(spark, root):
    return analytics.retention_cohort(_ws(spark, root).orders_wide)


def event_to_visit_conversion(spark, root):
    ws = _ws(spark, root)
    return analytics.event_to_visit_conversion(ws.orders_wide, ws.meetup_table)


def brochure_to_reservation(spark, root):
    ws = _ws(spark, root)
    return analytics.brochure_to_reservation(ws.brochure_table, ws.meetup_table)


def visit_gap_distribution(spark, root):
    return analytics.visit_gap_distribution(_ws(spark, root).orders_wide)


def university_reach(spark, root):
    return analytics.university_reach(_ws(spark, root).orders_wide)


def approx_store_reach(spark, root):
    ws = _ws(spark, root)
    return analytics.approx_store_reach(ws.orders_wide, ws.meetup_table)


# Audits
def dedup_audit(spark, root):
    ws = _ws(spark, root)
    f = ws.feeds
    excluded_in = meetups.after_exclusions(f.meetup_reservations, f.meetup_exclusions)
    candidates = events.event_candidates(f.hosted_events)
    goal_keys = [c for c in f.daily_targets.columns if c not in ("tab", "sheet_row")]
    return audits.dedup_audit({
        "order": (f.drink_orders, ws.orders_wide),
        "meetup": (excluded_in, ws.meetups_wide),
        "event": (candidates, events.event_deduplicated(candidates)),
        "goal": (f.daily_targets, f.daily_targets.dropDuplicates(goal_keys)),
        "report": (f.form_responses, reports.latest_per_shift(
            reports.shift_reports_wide(f.form_responses, f.form_items, ws.stores, strict=False))),
    })


def datetime_layout_audit(spark, root):
    f = _ws(spark, root).feeds
    return audits.datetime_layout_audit({name: getattr(f, name) for name in audits.DATE_COLUMNS})


def unmapped_store_audit(spark, root):
    ws = _ws(spark, root)
    f = ws.feeds
    goal_left = sheets.daily_goal_resolved(f.daily_targets, ws.stores).where(F.col("store_code").isNull())
    report_stores = reports.pivot_answers(f.form_responses, f.form_items)
    return audits.unmapped_store_audit({
        "order": f.drink_orders,
        "meetup": meetups.after_exclusions(f.meetup_reservations, f.meetup_exclusions),
        "shiruru": sheets.brochure_requests(f.brochure_actions),
        "goal": goal_left,
        "report": report_stores,
    }, ws.stores)


def feed_gaps(spark, root):
    """Open days without orders or views, as stretches per store."""
    ws = _ws(spark, root)
    return gaps.feed_gaps({"orders": ws.daily_visits, "views": ws.daily_views}, gaps.open_days(ws.feeds.daily_targets, ws.stores))


def store_dimension_check(spark, root):
    return audits.store_dimension_check(_ws(spark, root).feeds.stores)


# Refresh and snapshots
def full_refresh(spark, root, out_root: str | None = None, publish_event: bool = False):
    """Rebuild and publish every table; one status row per table."""
    ws = Workspace(spark, root, stage=True)
    out_root = out_root or scratch_path(spark, "published")
    return refresh.full_refresh(ws, out_root, publish_event=publish_event).to_frame(spark)


def landed_refresh(spark, root, out_root: str | None = None):
    """Rebuild and publish every table from a folder of raw files; the rows of each table per store name."""
    ws = Workspace(spark, root, stage=True, feeds=LandedFeeds)
    out_root = out_root or scratch_path(spark, "published")
    refresh.full_refresh(ws, out_root)
    return store_row_counts(ws.built)


def person_erasure(spark, root, requests: DataFrame, kept_root: str | None = None, out_root: str | None = None):
    """Erase the persons in ``requests`` (connected_id); the addresses of the raw rows that went.

    What is left of the feeds goes to ``kept_root``, and every table is rebuilt from it and published under
    ``out_root``. Fails if a table can't be rebuilt or still has an erased id. The raw files and the earlier
    versions of the tables stay as they are: their owner must delete them once this has succeeded.
    """
    kept_root = kept_root or scratch_path(spark, "kept-feeds")
    out_root = out_root or scratch_path(spark, "published")
    feeds = _ws(spark, root).feeds
    ids = erasure.erased_ids(requests, feeds.meetup_reservations)
    erased = erasure.erase_rows(feeds, ids, kept_root)

    ws = Workspace(spark, root, stage=True, feeds=partial(erasure.KeptFeeds, kept=kept_root))
    result = refresh.full_refresh(ws, out_root)
    if not result.ok:
        raise RuntimeError(f"tables not rebuilt, so they may still hold erased persons: {result.errors}")
    published = dict(ws.built)
    published["shiruru"] = published["shiruru"].where(F.col("member_id") != erasure.NO_MEMBER)
    erasure.require_erased(ids, {name: getattr(ws.feeds, name) for name in erasure.HOLDERS} | published)
    return erased


def store_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and store name, as written; null is a name of its own."""
    return reduce(DataFrame.unionByName, [
        table.groupBy("store").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "store", "row_count")
        for name, table in tables.items()])


def preview_snapshot(spark, root, out_root: str | None = None):
    """Write every built table to its own Parquet folder; one size row per table."""
    ws = Workspace(spark, root, stage=True)
    rows = refresh.preview_snapshot(ws, out_root or scratch_path(spark, "preview"))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count bigint")


def published_row_counts(spark, out_root: str, tables: list[str]):
    """Row count of the published version of each table."""
    rows = [(name, read_published(spark, out_root, name).count()) for name in tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# Models
def no_show_prediction(spark, root):
    """Risk of a no-show or cancellation for each planned reservation."""
    return prediction.no_show_prediction(_ws(spark, root).meetup_table)


def return_prediction(spark, root, cutoff: date | None = None):
    """Chance that each person orders again within 60 days of ``cutoff``, learned from the orders up to then."""
    ws = _ws(spark, root)
    return returns.return_prediction(ws.distinct_orders, cutoff or ws.latest_day - timedelta(days=returns.HORIZON))


def event_invitations(spark, root, n: int = invitations.INVITED, cutoff: date | None = None):
    """Whom to invite to each upcoming event; by default as of 60 days before the latest reserved event."""
    ws = Workspace(spark, root, stage=True)
    if cutoff is None:
        last = ws.meetup_table.agg(F.to_date(F.max("start_at"))).first()[0] or date.today()
        cutoff = last - timedelta(days=invitations.HORIZON)
    return invitations.event_invitations(_ws(spark, root).distinct_orders, ws.meetup_table, ws.event_table, cutoff, n)


def visit_forecast(spark, root):
    """Person-day forecast per in-scope store for the 28 days after the latest order."""
    ws = _ws(spark, root)
    return forecast.visit_forecast(staged(ws.daily_visits, "daily-visits"), ws.daily_goal_table, ws.stores, ws.latest_day)
