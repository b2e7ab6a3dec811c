"""Full refresh: rebuild every feed, target, mart and profile and publish each table.

Steps run in dependency order and each is isolated: a failing feed is
recorded and leaves its published table untouched, while independent steps
go on.  The store marts and the profile need the order and reservation
tables; views, targets and brochures are optional to the marts, which then
omit those columns.  The two wide intermediates that feed several tables are
checkpointed once to the shared checkpoint folder, so no table recomputes
them and lineage stays short.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kissa.plans import marts, profiles, reports
from kissa.sources.published import new_run_id, publish, read_published, write_per_store

log = logging.getLogger(__name__)

STATUS_SCHEMA = StructType([StructField("table_name", StringType(), False),
                            StructField("status", StringType(), False),
                            StructField("row_count", LongType(), True)])
# Published table names, in build order.
TABLES = ["meetup", "order", "event", "report_new", "mcs", "goal", "goal_monthly", "daily", "shiruru",
          "monthly", "user"]


@dataclass
class RefreshResult:
    """Per-table outcome of one refresh run."""

    run_id: str
    rows: list[tuple[str, str, int | None]] = field(default_factory=list)
    errors: dict[str, str] = field(default_factory=dict)
    unmapped: dict[str, list[str]] = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return not self.errors

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, STATUS_SCHEMA)


def build_tables(ws, as_of: date | None = None) -> dict[str, "callable"]:
    """Builders of the eleven tables over one workspace, each returning a DataFrame.

    Only the order table needs the orders' running numbers; the marts and the profile do without them.
    """
    def daily():
        return marts.daily_store_mart(ws.distinct_orders, ws.meetup_table, ws.stores,
                                      views=_maybe(ws, "mcs"), goals=_maybe(ws, "goal"))

    def monthly():
        return marts.monthly_store_mart(ws.distinct_orders, ws.meetup_table, ws.stores,
                                        goals=_maybe(ws, "goal_monthly"), views=_maybe(ws, "mcs"),
                                        brochures=_maybe(ws, "shiruru"))

    def user():
        return profiles.user_profile(ws.distinct_orders, ws.meetups_wide, ws.stores, as_of or ws.latest_day)

    return {
        "meetup": lambda: ws.meetup_table,
        "order": lambda: ws.order_table,
        "event": lambda: ws.event_table,
        "report_new": lambda: ws.shift_report_table,
        "mcs": lambda: ws.views_table,
        "goal": lambda: ws.daily_goal_table,
        "goal_monthly": lambda: ws.monthly_goal_table,
        "daily": daily,
        "shiruru": lambda: ws.brochure_table,
        "monthly": monthly,
        "user": user,
    }


# Tables the marts and the profile cannot do without.
REQUIRED_BY = {"daily": ("order", "meetup"), "monthly": ("order", "meetup"), "user": ("order", "meetup")}


def _maybe(ws, name: str):
    """An optional mart input: the built table, or None when its step failed."""
    return ws.built.get(name)


def full_refresh(ws, out_root: str, publish_event: bool = False, as_of: date | None = None,
                 export_root: str | None = None, export_start: str | None = None,
                 only: list[str] | None = None, run_id: str | None = None) -> RefreshResult:
    """Rebuild and publish every table of ``ws`` under ``out_root``; never raises for a step.

    ``publish_event`` also publishes the event table, which is otherwise only
    built.  ``export_root`` additionally writes the per-store report export,
    one folder per store code.  ``only`` restricts the run to some tables.
    """
    result = RefreshResult(run_id or new_run_id())
    ws.built = {}
    builders = build_tables(ws, as_of)
    for name in TABLES:
        if only is not None and name not in only:
            continue
        missing = [dep for dep in REQUIRED_BY.get(name, ()) if dep not in ws.built]
        if missing:
            result.rows.append((name, "failed", None))
            result.errors[name] = f"needs {missing}"
            continue
        try:
            df = builders[name]()
            if name == "event" and not publish_event:
                rows = compute_all(df)
                status = "built"
            else:
                rows = publish(df, out_root, name, result.run_id)
                df = read_published(df.sparkSession, out_root, name)  # what follows needn't build it again
                status = "written"
            ws.built[name] = df
            result.rows.append((name, status, rows))
        except Exception as exc:
            result.rows.append((name, "failed", None))
            result.errors[name] = _reason(exc)
    result.unmapped = _report_unmapped(ws)
    if export_root is not None and "report_new" in ws.built:
        try:
            export = reports.export_rows(ws.built["report_new"], ws.feeds.form_responses, ws.feeds.form_items, export_start)
            write_per_store(export, export_root, order=reports.EXPORT_ORDER)
        except Exception as exc:
            result.errors["store_report"] = _reason(exc)
    return result


def compute_all(df: DataFrame) -> int:
    """Compute every column of every row, so that strict checks take effect, and count the rows."""
    return df.agg(F.count(F.lit(1)), F.max(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))).first()[0]


def _reason(exc: Exception) -> str:
    return next(iter(str(exc).splitlines()), "") or type(exc).__name__


# Tables with the code that an unmapped store name gets in them.
UNMAPPED = {"meetup": None, "report_new": None, "goal": 0, "shiruru": 0}


def _report_unmapped(ws) -> dict[str, list[str]]:
    """Distinct store names per built table that found no store code, logged as warnings."""
    tables = {name: (ws.built[name], code) for name, code in UNMAPPED.items() if name in ws.built}
    if "order" in ws.built:
        tables["order"] = ws.distinct_orders, None  # the published table holds mapped stores only
    if not tables:
        return {}
    names = reduce(DataFrame.unionByName, [
        table.where(F.col("store").isNotNull() & F.col("store_code").eqNullSafe(F.lit(code)))
        .select(F.lit(name).alias("feed"), "store").distinct() for name, (table, code) in tables.items()])
    found = {row["feed"]: sorted(row["stores"]) for row in names.groupBy("feed").agg(F.collect_set("store").alias("stores")).collect()}
    for feed_name, stores in sorted(found.items()):
        log.warning("%s: store names without a code: %s", feed_name, stores)
    return found


def preview_snapshot(ws, out_root: str, as_of: date | None = None) -> list[tuple[str, int, int]]:
    """Write every buildable table, event included, to its own Parquet folder.

    Returns (table, rows, columns) for each table written; a table whose build
    fails is left out.  Spark columns carry one type each, so no column needs
    to be turned into text to be written.
    """
    out = []
    ws.built = {}
    builders = build_tables(ws, as_of)
    for name in TABLES:
        if any(dep not in ws.built for dep in REQUIRED_BY.get(name, ())):
            continue
        try:
            df = builders[name]()
            rows = publish(df, out_root, name, new_run_id())
            ws.built[name] = read_published(df.sparkSession, out_root, name)  # as in the full refresh
            out.append((name, rows, len(df.columns)))
        except Exception as exc:
            log.warning("preview leaves out %s: %s", name, _reason(exc))
    return out
