"""Command line: full refresh, preview snapshot and period-close check.

    python -m kissa refresh LANDING PUBLISHED [--raw-files] [--publish-event] [--export DIR] [--export-start TS]
    python -m kissa preview LANDING OUT
    python -m kissa close PUBLISHED START END          (START, END as yyyymm)

``refresh`` exits with status 1 when any step failed.
"""

from __future__ import annotations

import argparse
import sys

from kissa.jobs import Workspace
from kissa.plans import close, refresh
from kissa.session import build_session
from kissa.sources.feeds import Feeds
from kissa.sources.landed import LandedFeeds
from kissa.sources.published import read_published


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kissa")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="rebuild and publish every table")
    r.add_argument("landing")
    r.add_argument("published")
    r.add_argument("--raw-files", action="store_true", help="LANDING holds CSV archives, exported tabs and form JSON")
    r.add_argument("--publish-event", action="store_true")
    r.add_argument("--export", default=None, help="folder for the per-store report export")
    r.add_argument("--export-start", default=None, help="export only reports after this time")
    p = sub.add_parser("preview", help="write every built table to Parquet for inspection")
    p.add_argument("landing")
    p.add_argument("out")
    c = sub.add_parser("close", help="are an award period's figures final?")
    c.add_argument("published")
    c.add_argument("start")
    c.add_argument("end")
    args = parser.parse_args(argv)

    spark = build_session("kissa")
    if args.command == "refresh":
        feeds = LandedFeeds if args.raw_files else Feeds
        result = refresh.full_refresh(Workspace(spark, args.landing, stage=True, feeds=feeds), args.published,
                                      publish_event=args.publish_event, export_root=args.export,
                                      export_start=args.export_start)
        result.to_frame(spark).show(truncate=False)
        for name, error in result.errors.items():
            print(f"failed: {name}: {error}", file=sys.stderr)
        return 0 if result.ok else 1
    if args.command == "preview":
        for name, rows, cols in refresh.preview_snapshot(Workspace(spark, args.landing, stage=True), args.out):
            print(f"{name}: {rows} rows x {cols} columns")
        return 0
    period = close.Period.from_yyyymm(args.start, args.end)
    orders = read_published(spark, args.published, "order")
    meetups = read_published(spark, args.published, "meetup")
    views = read_published(spark, args.published, "mcs")
    close.period_close_status(orders, meetups, views, period).show(truncate=False)
    pending = close.pending_by_store(meetups, period).orderBy("is_total", "store_code")
    pending.show(pending.count(), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
