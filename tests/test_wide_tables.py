"""Wide tables and the choice of rides, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from waitlens.operators import catalog
from waitlens.plans import heatmap, timetable

DAY = dt.date(2024, 1, 15)


def test_slot_columns_follow_selection_order_and_stay_distinct(spark):
    at = dt.datetime(2024, 1, 15, 9, 0)
    rows = [(1, DAY, at, "TOWER", 2, False, 10.0), (1, DAY, at, "Tower", 1, False, 20.0), (1, DAY, at, "a`b.c", 3, False, None),
            (1, DAY, None, "TOWER", 2, True, 10.0), (1, DAY, None, "Tower", 1, True, 20.0), (1, DAY, None, "a`b.c", 3, True, 5.0)]
    wide = timetable.slot_pivot(spark.createDataFrame(
        rows, "list_id long, local_date date, slot timestamp_ntz, label string, column_pos int, is_footer boolean, mean_wait double"))
    assert wide.columns == ["slot", "caption", "Tower", "TOWER (2)", "a`b.c"]
    assert [tuple(r)[2:] for r in wide.collect()] == [(20.0, 10.0, None), (20.0, 10.0, 5.0)]


def test_hour_columns_are_the_hours_with_readings(spark):
    rows = [(DAY, "B", 9, 10.0), (DAY, "B", 14, None), (DAY, "A", 9, None), (DAY, "A", 14, 7.5)]
    wide = heatmap.hourly_pivot(spark.createDataFrame(rows, "local_date date, label string, hour int, mean_wait double"))
    assert wide.columns == ["label", "h09", "h14"]
    assert [tuple(r) for r in wide.collect()] == [("A", None, 7.5), ("B", 10.0, None)]


def test_own_switch_beats_tier_beats_all(spark):
    rows = [(1, "Coaster", 1, "ep", True), (2, "Boat", 3, "runner_up", True), (3, "Show", 4, None, False), (4, "Walk", 5, None, False)]
    order = spark.createDataFrame(rows, "position int, entity_name string, group_rank int, tier string, default_selected boolean")

    def chosen(**switches):
        return [(r.position, r.entity_name) for r in catalog.resolve_selection(order, **switches).orderBy("position").collect()]

    assert chosen() == [(1, "Coaster"), (2, "Boat")]
    assert chosen(tiers_on={"runner_up": False}, names_on={"Walk": True, "Absent": True}) == [(1, "Coaster"), (2, "Walk")]
    assert chosen(select_all=True, names_on={"Boat": False}) == [(1, "Coaster"), (2, "Show"), (3, "Walk")]
