"""Catalog, quality and aggregate results worked out by hand on the small made-up log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from waitlens.operators import aggregates as agg
from waitlens.operators import catalog
from waitlens.operators.enrich import labelled_readings
from waitlens.plans import board, forecast, timetable

SUNDAY, MONDAY, TUESDAY = (dt.date(2024, 1, day) for day in (14, 15, 16))
#: Ride b takes the name of ride a.
RENAMED = [(13, "b", "Alpha", 20, "OPERATING", "2024-01-15 01:00:00")]
#: One reading stored three times, one twice, and one without a wait twice.
REPEATED = [
    (15, "a", "Alpha", 19, "OPERATING", "2024-01-15 00:30:00"), (14, "a", "Alpha", 19, "OPERATING", "2024-01-15 00:30:00"),
    (16, "b", "Beta", 50, "DOWN", "2024-01-15 00:05:00"), (17, "c", "Gamma", None, "OPERATING", "2024-01-15 00:00:00")]


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


@pytest.fixture
def readings(spark):
    return labelled_readings(fx.log(spark), fx.no_labels(spark))


def test_catalog_of_a_renamed_ride(spark):
    log = fx.log(spark, RENAMED)
    assert rows(catalog.entity_catalog(log)) == [
        (1, "a", "Alpha"), (2, "b", "Alpha"), (3, "b", "Beta"), (4, "d", "Delta"), (5, "c", "Gamma")]
    assert rows(catalog.canonical_names(log)) == [("a", "Alpha", 1), ("b", "Alpha", 2), ("c", "Gamma", 1), ("d", "Delta", 1)]
    assert rows(catalog.name_collisions(log)) == [("Alpha", 2, ["a", "b"])]
    nine, half_past, ten = (dt.datetime(2024, 1, 15, *t) for t in ((0, 0), (0, 30), (1, 0)))
    assert rows(catalog.entity_renames(log).where("entity_id = 'b'"), "entity_name", "first_observed", "last_observed", "rows", "name_rank") == [
        ("Alpha", ten, ten, 1, 2), ("Beta", nine, half_past, 3, 1)]


def test_labels_and_tiers(spark):
    log = fx.log(spark)
    assert rows(catalog.display_labels(log, fx.labels(spark))) == [
        ("Alpha", "Alpha", False), ("Beta", "ベータ™", True), ("Delta", "Dr. Delta’s Ride", True), ("Gamma", "Gamma", False)]
    assert rows(catalog.classify_tiers(log, fx.tiers(spark))) == [("Beta", "ep", 1), ("Gamma", "planned", 2)]
    assert rows(catalog.untiered_entities(log, fx.tiers(spark), fx.labels(spark))) == [("Alpha", False), ("Delta", True)]


def test_profiles_and_shares(spark, readings):
    assert rows(agg.weekday_hour_profile(readings)) == [
        ("Alpha", 1, 8, 5.0, 1), ("Alpha", 1, 9, 14.7, 3), ("Alpha", 7, 23, 99.0, 1), ("Beta", 1, 9, 81.7, 3), ("Delta", 2, 0, 30.0, 1)]
    assert {tuple(r) for r in agg.band_share_daily(readings).collect()} == {
        (SUNDAY, "Alpha", 0, 0, 1), (MONDAY, "Alpha", 4, 0, 0), (MONDAY, "Beta", 0, 0, 3), (TUESDAY, "Delta", 0, 1, 0)}
    uptime = {(r.local_date, r.entity_id): (r.operating_rows, r.rows) for r in agg.daily_uptime(fx.log(spark)).collect()}
    assert uptime == {(SUNDAY, "a"): (1, 1), (MONDAY, "a"): (4, 5), (MONDAY, "b"): (2, 3), (MONDAY, "c"): (1, 1),
                      (MONDAY, "d"): (0, 1), (TUESDAY, "d"): (0, 1)}


def test_rankings(readings):
    assert rows(agg.entity_stats(readings)) == [
        (1, "Beta", 81.7, 150, 45, 3), (2, "Delta", 30.0, 30, 30, 1), (3, "Alpha", 29.6, 99, 5, 5)]
    top = agg.top_waits_daily(readings, k=1)
    assert {(r.local_date, r.label) for r in top.collect()} == {(SUNDAY, "Alpha"), (MONDAY, "Beta"), (TUESDAY, "Delta")}
    peaks = agg.daily_peak_slot(readings).where(F.col("local_date") == MONDAY)
    half_past = dt.datetime(2024, 1, 15, 9, 30)
    assert rows(peaks, "label", "peak_slot", "peak_mean") == [("Alpha", half_past, 19.0), ("Beta", half_past, 150.0)]


def test_watch_list_reports(spark):
    log, names, labels = fx.log(spark), fx.watch_list(spark, ["Beta", "Gamma"]), fx.no_labels(spark)
    assert [r.label for r in board.watch_list_board(log, names, labels).collect()] == ["Beta"]
    summary = agg.daily_summary(timetable.list_readings(log, names, labels), extra_keys=("list_id",))
    assert rows(summary, "list_id", "position", "label", "mean_wait", "max_wait", "min_wait", "readings") == [
        (1, 1, "Beta", 81.7, 150, 45, 3)]


def test_stale_names_get_suggestions(spark):
    log = fx.log(spark, [(13, "a", "Alpha II", 5, "OPERATING", "2024-01-16 00:00:00")])
    lists = fx.watch_list(spark, ["Alpha", "\uff22eta \u2122", "Alpha"])
    found = catalog.stale_settings_names(log, fx.tiers(spark), fx.labels(spark), lists)
    assert {tuple(r) for r in found.collect()} == {
        ("Alpha", "Alpha II", "rename", False, False, 1), ("\uff22eta \u2122", "Beta", "spelling", False, False, 1),
        ("Omega", None, None, True, False, 0)}


def test_held_out_days_leave_something_to_learn_from():
    first = dt.date(2024, 1, 1)
    for logged, held in ((91, 14), (28, 14), (14, 7), (3, 1), (1, 1)):
        last = first + dt.timedelta(days=logged - 1)
        assert (last - forecast.first_held_out_day(first, last)).days + 1 == held
