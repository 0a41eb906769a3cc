"""Poll decoding rules, one made-up response body per case."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from waitlens.functions import payload as pf
from waitlens.operators import ingest
from waitlens.sources.polls import ENVELOPE_SCHEMA

# Every body below is made up for the tests.
RECEIVED = dt.datetime(2024, 1, 15, 0, 0, 7, 600000)


def item(**overrides):
    base = {"id": "a", "name": "Alpha", "entityType": "ATTRACTION", "status": "OPERATING",
            "queue": {"STANDBY": {"waitTime": 10}}}
    for k, v in overrides.items():
        if v is _DROP:
            base.pop(k, None)
        else:
            base[k] = v
    return base


_DROP = object()


def body(*items, live=True):
    return json.dumps({"liveData": list(items)}) if live else json.dumps({"id": "park"})


def run(spark, bodies):
    rows = [(i + 1, "feed", RECEIVED, RECEIVED, 200, b) for i, b in enumerate(bodies)]
    polls = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    outcomes = ingest.poll_outcomes(polls).cache()
    obs = {r.poll_id: [] for r in outcomes.collect()}
    for r in ingest.observations_from(outcomes).orderBy("poll_id", "item_pos").collect():
        obs[r.poll_id].append(r)
    reasons = {r.poll_id: r.reason for r in outcomes.collect()}
    return obs, reasons


CASES = [
    ("plain", body(item()), [10], None),
    ("show", body(item(entityType="SHOW")), [10], None),
    ("restaurant", body(item(entityType="RESTAURANT", id=_DROP)), [], "empty"),
    ("lowercase", body(item(entityType="attraction")), [], "empty"),
    ("no type", body(item(entityType=_DROP)), [], "empty"),
    ("zero", body(item(queue={"STANDBY": {"waitTime": 0}})), [0], None),
    ("no queue", body(item(queue=_DROP)), [None], None),
    ("null queue", body(item(queue=None)), [None], None),
    ("empty queue", body(item(queue={})), [None], None),
    ("null standby", body(item(queue={"STANDBY": None})), [None], None),
    ("empty standby", body(item(queue={"STANDBY": {}})), [None], None),
    ("null wait", body(item(queue={"STANDBY": {"waitTime": None}})), [None], None),
    ("other queue", body(item(queue={"SINGLE_RIDER": {"waitTime": 5}})), [None], None),
    ("text number", body(item(queue={"STANDBY": {"waitTime": "15"}})), [15], None),
    ("fraction", body(item(queue={"STANDBY": {"waitTime": 12.5}})), [12], None),
    ("text", body(item(queue={"STANDBY": {"waitTime": "soon"}})), [None], None),
    ("null status", body(item(), item(id="b", status=None)), [], "status_null"),
    ("missing id", body(item(id=_DROP)), [], "missing_field"),
    ("null name", body(item(name=None)), [], "missing_field"),
    ("twice", body(item(), item()), [10, 10], None),
    ("no liveData", body(live=False), [], "empty"),
    ("empty liveData", body(), [], "empty"),
    ("null liveData", json.dumps({"liveData": None}), [], "live_data_null"),
    ("null body", None, [], "fetch_failed"),
    ("html", "<html><body>502 Bad Gateway</body></html>", [], "not_json"),
    ("truncated", body(item())[:-5], [], "not_json"),
    ("trailing text", body(item()) + " garbage", [], "not_json"),
    ("trailing newline", body(item()) + "\r\n", [10], None),
    ("leading blanks", "\n\t " + body(item()), [10], None),
]


@pytest.mark.parametrize("name, payload, waits, reason", CASES, ids=[c[0] for c in CASES])
def test_payload_rule(spark, name, payload, waits, reason):
    obs, reasons = run(spark, [payload, body(item(id="z"))])
    assert [r.wait_minutes for r in obs[1]] == waits
    assert reasons[1] == reason
    assert len(obs[2]) == 1 and reasons[2] is None


def test_missing_status_is_unknown_and_time_is_whole_seconds(spark):
    obs, _ = run(spark, [body(item(status=_DROP))])
    r = obs[1][0]
    assert r.status == "UNKNOWN" and r.observed_at == dt.datetime(2024, 1, 15, 0, 0, 7)


def test_row_keys_unique_increasing_and_stable(spark):
    bodies = [body(item(), item(id="b")), body(item())]
    first, _ = run(spark, bodies)
    again, _ = run(spark, bodies)
    keys = [r.obs_id for p in sorted(first) for r in first[p]]
    assert keys == sorted(keys) and len(set(keys)) == 3
    assert keys == [r.obs_id for p in sorted(again) for r in again[p]]


def test_redelivery_counts_once(spark):
    b = body(item())
    rows = [(1, "feed", RECEIVED, RECEIVED, 200, b),
            (1, "feed", RECEIVED, RECEIVED + dt.timedelta(hours=3), 200, b)]
    polls = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    assert ingest.ingest_payloads(polls).count() == 1
    src = ingest.payload_source(polls).first()
    assert src.deliveries == 2 and src.first_landed_at == RECEIVED and src.item_count == 1
    counts = ingest.poll_counts(polls).first()
    assert (counts.accepted, counts.saved, counts.operating) == (True, 1, 1)


def test_payload_items_keep_every_type(spark):
    polls = spark.createDataFrame(
        [(1, "feed", RECEIVED, RECEIVED, 200, body(item(), item(entityType="RESTAURANT", id=_DROP, status=None)))],
        ENVELOPE_SCHEMA)
    got = [(r.item_pos, r.entity_id, r.entity_type, r.status, r.status_missing)
           for r in ingest.payload_items(polls).orderBy("item_pos").collect()]
    assert got == [(0, "a", "ATTRACTION", "OPERATING", False), (1, None, "RESTAURANT", None, False)]


def test_json_lines_landing_reads_like_parquet(spark, tmp_path):
    path = str(tmp_path / "landed")
    rows = [(1, "feed", RECEIVED, RECEIVED, 200, body(item())), (2, "feed", RECEIVED, RECEIVED, None, None)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.json(path)
    from waitlens.sources.polls import read_polls_json

    polls = read_polls_json(spark, path)
    assert polls.schema == ENVELOPE_SCHEMA
    got = {r.poll_id: r.reason for r in ingest.poll_outcomes(polls).collect()}
    assert got == {1: None, 2: "fetch_failed"}


def test_waits_of_any_kind(spark):
    # Values made up for the test.
    waits = {"15": 15, "12.5": 12, '"15"': 15, '"12.5"': 12, '" 7 "': 7, '"soon"': None, "true": None, "false": None, "null": None, "-3.9": -3,
             '""': None, "1e2": 100, "99999999999": None, "[5]": None, '"NaN"': None}
    rows = spark.createDataFrame([(w, '{"queue": {"STANDBY": {"waitTime": %s}}}' % w) for w in waits], "wait string, item string")
    assert {r.wait: r.got for r in rows.select("wait", pf.standby_wait(F.parse_json("item")).alias("got")).collect()} == waits


def test_elements_that_are_no_objects_are_passed_over(spark):
    obs, reasons = run(spark, [json.dumps({"liveData": ["text", 5, None, [item()], item()]})])
    assert [(r.item_pos, r.wait_minutes) for r in obs[1]] == [(4, 10)] and reasons[1] is None


def test_documents_are_not_copied_to_read_their_items(spark):
    polls = spark.createDataFrame([(1, "feed", RECEIVED, RECEIVED, 200, body(item()))], ENVELOPE_SCHEMA)
    plan = ingest.decode(polls)._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" in plan and "$[0], VariantType" not in plan
