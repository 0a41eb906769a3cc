"""Show times and queues beside a breakdown, worked out by hand on made-up polls and readings."""

from __future__ import annotations

import datetime as dt
import json

import fixtures as fx
from waitlens.operators import performances

POLLS = "poll_id long, feed_id string, received_at timestamp_ntz, landed_at timestamp_ntz, http_status int, body string"


def at(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def poll(number, *items, feed="park", received=None):
    received = received or at(15, 0, number)
    return number, feed, received, received, 200, json.dumps({"liveData": list(items)})


def show(times, name="Parade", kind="SHOW"):
    return {"id": "s", "name": name, "entityType": kind, "showtimes": times}


def times(start, end=None):
    return {"startTime": start} | ({"endTime": end} if end else {})


def test_the_newest_announcement_of_a_day_counts(spark):
    polls = spark.createDataFrame([
        poll(1, show([times("2024-01-15T01:00:00Z"), times("2024-01-15T16:00:00Z")])),
        # A new plan for the 15th (local time) voids the first one, in other notations of the zone; the 16th stays.
        poll(2, show([times("2024-01-15T12:00:00+09:00", "2024-01-15T12:30+0900"), times("2024-01-14T22:30:00-05", "soon"),
                      times("2024-01-15T12:00:00+09:00", "2024-01-15T12:45:00.5+09:00"), times("2024-01-15T13:00:00"), "noon", None, 5])),
        poll(3, show([]), show("daily"), show(None), show([times("2024-01-15T02:00:00Z")], kind="ATTRACTION")),
        # The whole poll is rejected: one item lacks a name.
        poll(4, show([times("2024-01-15T03:00:00Z")]), {"id": "x", "entityType": "SHOW"}),
    ], POLLS)
    found = sorted(tuple(r) for r in performances.show_schedule(polls).collect())
    assert found == [
        ("s", dt.date(2024, 1, 15), at(15, 12), dt.datetime(2024, 1, 15, 12, 45, 0, 500_000), "Parade"),
        ("s", dt.date(2024, 1, 15), at(15, 12, 30), None, "Parade"),
        ("s", dt.date(2024, 1, 16), at(16, 1), None, "Parade")]
