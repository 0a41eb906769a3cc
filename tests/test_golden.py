"""Reports on a twelve-row log with hand-worked answers (local day 2024-01-15, UTC+9)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import fixtures as fx
from waitlens.functions import time as tf
from waitlens.operators import aggregates as agg
from waitlens.operators import catalog, snapshot
from waitlens.operators.enrich import labelled_readings, with_labels, with_local_time
from waitlens.plans import board, heatmap, timetable, trend
from waitlens.sources.log import scan_local_days


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_local_day_keeps_rows_2_to_11(spark):
    day = fx.log(spark).withColumn("d", tf.local_date("observed_at")).where(F.col("d") == fx.DAY)
    assert sorted(r.obs_id for r in day.collect()) == list(range(2, 12))


def test_local_day_scan_pushes_text_bounds(spark, tmp_path):
    path = str(tmp_path / "log")
    fx.stored(spark).write.parquet(path)
    rows = scan_local_days(spark, path, fx.DAY, fx.DAY)
    assert sorted(r.obs_id for r in rows.collect()) == list(range(2, 12))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "fetched_at" in plan and "PushedFilters" in plan


def test_latest_rows_in_order(spark):
    snap = snapshot.latest_snapshot(fx.log(spark)).orderBy("position")
    assert [r.obs_id for r in snap.collect()] == [10, 12, 9, 6]


def test_board_and_kpis(spark):
    b = board.current_board(fx.log(spark), fx.no_labels(spark)).orderBy("position")
    assert [(r.label, r.wait_minutes, r.band) for r in b.collect()] == [("Alpha", 19, "low"), ("Beta", 150, "high")]
    k = board.board_kpis(b).first()
    assert (k.open_count, k.max_wait, k.mean_wait) == (2, 150, 84.0)


def test_board_labels(spark):
    b = board.current_board(fx.log(spark), fx.labels(spark)).orderBy("position")
    assert [r.label for r in b.collect()] == ["Alpha", "ベータ™"]


def test_selected_heatmap_hours_8_and_9(spark):
    names = ["Alpha", "Beta", "Gamma", "Delta"]
    hm = heatmap.watch_list_heatmap(fx.log(spark), fx.watch_list(spark, names), fx.no_labels(spark))
    cells = {(r.label, r.hour): r.mean_wait for r in hm.where(F.col("local_date") == fx.DAY).collect()}
    assert cells == {
        ("Alpha", 8): 5.0, ("Alpha", 9): 14.7, ("Beta", 8): None, ("Beta", 9): 81.7,
        ("Gamma", 8): None, ("Gamma", 9): None, ("Delta", 8): None, ("Delta", 9): None,
    }


def test_plain_heatmap_drops_rides_without_readings(spark):
    readings = labelled_readings(fx.log(spark), fx.no_labels(spark))
    hm = heatmap.heatmap_report(readings).where(F.col("local_date") == fx.DAY)
    assert {r.label for r in hm.collect()} == {"Alpha", "Beta"}


def test_summary(spark):
    readings = labelled_readings(fx.log(spark), fx.no_labels(spark))
    s = agg.daily_summary(readings).where(F.col("local_date") == fx.DAY).orderBy("position")
    got = [(r.label, r.mean_wait, r.max_wait, r.min_wait, r.readings) for r in s.collect()]
    assert got == [("Beta", 81.7, 150, 45, 3), ("Alpha", 12.2, 19, 5, 4)]


def test_three_hour_resample(spark):
    rows = with_labels(with_local_time(fx.log(spark).where(F.col("obs_id").between(2, 11))), fx.no_labels(spark))
    out = trend.resample(rows, ["label"], 10_800)
    got = {(r.label, r.bucket_start.strftime("%H:%M")): r.mean_wait for r in out.collect()}
    assert got == {
        ("Alpha", "00:00"): None, ("Alpha", "03:00"): None, ("Alpha", "06:00"): 5.0, ("Alpha", "09:00"): 14.7,
        ("Beta", "09:00"): 81.7, ("Gamma", "09:00"): None, ("Delta", "21:00"): None,
    }


def test_timetable_ten_minutes(spark):
    readings = labelled_readings(fx.log(spark), fx.no_labels(spark))
    t = timetable.timetable_report(readings, 10).where(F.col("local_date") == fx.DAY)
    cells = {(r.label, r.caption): (r.mean_wait, r.cell_text) for r in t.collect()}
    assert cells == {
        ("Alpha", "08:50"): (5.0, "5"), ("Alpha", "09:00"): (12.0, "12"), ("Alpha", "09:10"): (None, "−"),
        ("Alpha", "09:20"): (None, "−"), ("Alpha", "09:30"): (19.0, "19"), ("Alpha", "footer"): (12.0, "12"),
        ("Beta", "08:50"): (None, "−"), ("Beta", "09:00"): (48.0, "48"), ("Beta", "09:10"): (None, "−"),
        ("Beta", "09:20"): (None, "−"), ("Beta", "09:30"): (150.0, "150"), ("Beta", "footer"): (99.0, "99"),
    }
    levels = {(r.label, r.caption): r.level for r in t.collect()}
    assert levels[("Beta", "09:30")] == 4 and levels[("Beta", "footer")] == 2 and levels[("Alpha", "09:10")] is None


def test_watch_list_timetable_follows_list_order(spark):
    names = ["Beta", "Gamma", "Delta", "Alpha"]
    t = timetable.watch_list_timetable(fx.log(spark), fx.watch_list(spark, names), fx.no_labels(spark))
    pos = {r.label: r.column_pos for r in t.where(F.col("local_date") == fx.DAY).collect()}
    assert pos == {"Beta": 1, "Alpha": 2}


def test_tie_keeps_both_rows(spark):
    extra = [(13, "a", "Alpha", 25, "OPERATING", "2024-01-15 00:30:00")]
    snap = snapshot.latest_rows(fx.log(spark, extra)).where(F.col("entity_id") == "a")
    assert sorted(r.obs_id for r in snap.collect()) == [9, 13]


def test_closed_since_leaves_only_beta(spark):
    extra = [(13, "a", "Alpha", None, "CLOSED", "2024-01-15 00:35:00")]
    b = board.current_board(fx.log(spark, extra), fx.no_labels(spark))
    assert [r.label for r in b.collect()] == ["Beta"]


def test_rename_splits_summary_but_not_trend(spark):
    extra = [(13, "a", "Alpha II", 40, "OPERATING", "2024-01-15 00:35:00")]
    log = fx.log(spark, extra)
    readings = labelled_readings(log, fx.no_labels(spark))
    labels = {r.label for r in agg.daily_summary(readings).where(F.col("local_date") == fx.DAY).collect()}
    assert {"Alpha", "Alpha II"} <= labels
    day_log = log.where(tf.local_date("observed_at") == fx.DAY)
    tr = trend.trend_report(log, day_log, fx.watch_list(spark, ["Alpha", "Alpha II"]), fx.no_labels(spark),
                            fx.DAY, fx.DAY)
    rows = tr.collect()
    assert {r.series for r in rows} == {"Alpha"} and len(rows) == 6 and {r.granularity for r in rows} == {"raw"}


def test_empty_log(spark):
    empty = fx.log(spark).limit(0)
    b = board.current_board(empty, fx.no_labels(spark))
    assert b.count() == 0
    k = board.board_kpis(b).first()
    assert (k.open_count, k.max_wait, k.mean_wait) == (0, None, None)
    readings = labelled_readings(empty, fx.no_labels(spark))
    assert timetable.timetable_report(readings).count() == 0
    assert agg.data_availability(empty).count() == 0


def test_selection_order(spark):
    out = catalog.selection_order(fx.log(spark), fx.tiers(spark), fx.labels(spark)).orderBy("position")
    got = [(r.entity_name, r.group_rank, r.default_selected) for r in out.collect()]
    assert got == [("Beta", 1, True), ("Gamma", 2, True), ("Delta", 4, False), ("Alpha", 5, False)]


def test_data_availability_states(spark):
    extra = [(13, "e", "Echo", None, "CLOSED", "2024-01-17 03:00:00")]
    out = {r.local_date: (r.rows, r.readings, r.state) for r in agg.data_availability(fx.log(spark, extra)).collect()}
    assert out[dt.date(2024, 1, 15)][2] == "has_readings"
    assert out[dt.date(2024, 1, 17)] == (1, 0, "only_null_waits")
    assert out[dt.date(2024, 1, 16)][2] == "has_readings"
    assert dt.date(2024, 1, 14) in out and len(out) == 4


def test_resolve_selection_switches(spark):
    order = catalog.selection_order(fx.log(spark), fx.tiers(spark), fx.labels(spark))
    default = [r.entity_name for r in catalog.resolve_selection(order).orderBy("position").collect()]
    assert default == ["Beta", "Gamma"]
    everything = catalog.resolve_selection(order, select_all=True).orderBy("position").collect()
    assert [r.entity_name for r in everything] == ["Beta", "Gamma", "Delta", "Alpha"]
    assert [r.position for r in everything] == [1, 2, 3, 4]
    mixed = catalog.resolve_selection(order, tiers_on={"planned": False}, names_on={"Alpha": True})
    assert [r.entity_name for r in mixed.orderBy("position").collect()] == ["Beta", "Alpha"]


def test_selection_filter_empty_keeps_all(spark):
    log = fx.log(spark)
    assert catalog.selection_filter(log, None).count() == 12
    assert catalog.selection_filter(log, fx.watch_list(spark, []).select("entity_name")).count() == 12
    picked = catalog.selection_filter(log, fx.watch_list(spark, ["Beta", "Beta", "Omega"]))
    assert sorted(r.obs_id for r in picked.collect()) == [5, 8, 10]


def test_priority_names(spark):
    assert sorted(r.entity_name for r in catalog.priority_names(fx.tiers(spark)).collect()) == ["Beta", "Gamma",
                                                                                               "Omega"]


def test_minute_caption(spark):
    df = spark.sql("SELECT timestamp_ntz'2024-01-15 09:07:59' AS t")
    assert df.select(tf.minute_caption("t").alias("c")).first().c == "2024-01-15 09:07"


def test_select_all_off_keeps_only_switched_names(spark):
    order = catalog.selection_order(fx.log(spark), fx.tiers(spark), fx.labels(spark))
    out = catalog.resolve_selection(order, select_all=False, tiers_on={"ep": True}, names_on={"Alpha": True})
    assert [r.entity_name for r in out.orderBy("position").collect()] == ["Beta", "Alpha"]
