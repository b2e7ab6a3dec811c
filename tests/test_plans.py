"""Plan shape: no Python in the hot path, broadcast dimensions, map-side first-row limits."""

from __future__ import annotations

from kissa import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_stay_in_the_jvm(spark, sf001):
    for name in ("daily_store_mart", "monthly_store_mart", "user_profile", "order_table", "meetup_table",
                 "shift_report_table", "event_to_visit_conversion"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_store_lookup_is_broadcast_and_dedup_limits_map_side(spark, sf001):
    plan = _plan(jobs.daily_visits(spark, sf001))
    assert "BroadcastHashJoin" in plan and "WindowGroupLimit" in plan


def test_scan_prunes_columns(spark, sf001):
    read = _plan(jobs.daily_visits(spark, sf001)).split("ReadSchema: ")[1:]
    orders = [schema.split("\n")[0] for schema in read if "connected_id" in schema.split("\n")[0]]
    assert orders and not any(column in schema for schema in orders for column in ("group_label", "university", "drink"))


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window operators printed with an order but no partition keys."""
    found = []
    for line in plan.splitlines():
        if " Window [" in line or line.lstrip("+-: ").startswith("Window ["):
            groups = line.rsplit(" AS ", 1)[-1].split("], [")[1:]
            if len(groups) == 1 and (" ASC" in groups[0] or " DESC" in groups[0]):
                found.append(line.strip())
    return found


def test_no_unpartitioned_window_over_growing_tables(spark):
    from tests.conftest import data_dir
    small = data_dir("sf0.001")
    names = ["order_table", "visit_sequence", "meetup_table", "event_table", "daily_store_mart",
             "monthly_store_mart", "user_profile", "daily_target_gap", "store_ranking_monthly",
             "drink_mix_monthly", "visit_gap_distribution", "retention_cohort", "staff_shift_summary",
             "shift_report_table", "store_report_export", "person_funnel", "event_to_visit_conversion"]
    for name in names:
        plan = _plan(getattr(jobs, name)(spark, small))
        for window in _unpartitioned_windows(plan):
            # Only the fixed form layout (about a hundred items) is ordered in a single task.
            assert "position" in window, (name, window)
