"""Physical plans: filters reach the scan, batch reports stay in the JVM, the snapshot never sorts or shuffles the log."""

from __future__ import annotations

import datetime as dt

from oracle import tables_dir
from waitlens import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_scan_pushes_time_bounds(spark):
    df = jobs.range_history(spark, tables_dir("sf0.001"), start=dt.datetime(2025, 5, 1), end=dt.datetime(2025, 5, 2))
    plan = plan_of(df)
    assert "PushedFilters" in plan and "fetched_at" in plan.split("PushedFilters")[1][:400]


def test_snapshot_limits_groups_before_shuffle(spark):
    df = jobs.latest_snapshot(spark, tables_dir("sf0.001"))
    df.collect()
    plan = plan_of(df).split("== Initial Plan ==")[0]
    above_join, below_join = plan.split("BroadcastHashJoin", 1)
    assert "LeftSemi" in below_join.split("\n")[0] and "BroadcastExchange" in below_join
    log_side = below_join.split("BroadcastQueryStage")[0]
    assert "Scan parquet" in log_side and "Sort" not in log_side and "Exchange" not in log_side


def test_reports_use_no_python(spark):
    folder = tables_dir("sf0.001")
    for job in (jobs.summary_report, jobs.timetable_report, jobs.heatmap_report, jobs.current_board,
                jobs.trend_report, jobs.ingest_payloads, jobs.downtime_episodes, jobs.wait_changes):
        plan = plan_of(job(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark):
    df = jobs.last_seen(spark, tables_dir("sf0.001"))
    plan = plan_of(df)
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "attraction_name" not in read_schema and "wait_minutes" not in read_schema


def test_boards_of_selections_never_sort_the_log(spark):
    df = jobs.watch_list_board(spark, tables_dir("sf0.001"))
    df.collect()
    assert "WindowGroupLimit" not in plan_of(df)


def test_downtime_sorts_the_log_once(spark):
    df = jobs.downtime_episodes(spark, tables_dir("sf0.001"))
    df.collect()
    plan = plan_of(df).split("== Initial Plan ==")[0]
    log_shuffle = plan.split("Scan parquet")[0].rsplit("[plan_id=", 1)[1].split("]")[0]
    assert plan.count(f"[plan_id={log_shuffle}]") == 1
