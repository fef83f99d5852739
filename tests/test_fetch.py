"""Fetch rules on scripted responses, completeness, waiting budget and request paths."""

import datetime as dt
import json

import pytest

from headwater.operators import fetch
from headwater.sources.api import fetch_latest
from headwater.sources.tables import FETCH_ATTEMPTS

# Made-up response scripts for the test: key -> responses in order; "net" is a network error.
OK_BODY = json.dumps({"dams": [{"dam_id": "k", "dam_name": "K", "resources": []}]})
SCRIPTS = {
    "k1": [(200, OK_BODY)],
    "k2": [(204, ""), (408, '{"message":"Traffic limit exceeded"}'), (200, OK_BODY)],
    "k3": ["net", (200, OK_BODY)],
    "k4": [(200, '{"dams": ['), (200, OK_BODY)],
    "k5": [(408, "{}"), (408, "{}"), (408, "{}")],
    "k6": [(422, '{"error":"Invalid dam_id"}')],
    "k7": [(500, "<html>error</html>")],
    "k8": [(200, "{}")],
}
EXPECTED = {
    "k1": ("ok", 1), "k2": ("ok", 3), "k3": ("ok", 2), "k4": ("ok", 2),
    "k5": ("exhausted", 3), "k6": ("invalid_key", 1), "k7": ("http_error", 1), "k8": ("empty", 1),
}


class ScriptedTransport:
    """Replays the scripted responses of a key, one per call."""

    def __init__(self, scripts):
        self.scripts = scripts
        self.calls = {}

    def __call__(self, dam_id):
        n = self.calls.get(dam_id, 0)
        self.calls[dam_id] = n + 1
        response = self.scripts[dam_id][n]
        if response == "net":
            raise ConnectionError("connection reset")
        return response


def _attempt_rows():
    rows, attempt_id = [], 0
    start = dt.datetime(2024, 11, 20, 6, 0, 0)
    for i, (key, script) in enumerate(SCRIPTS.items()):
        for n, response in enumerate(script, start=1):
            status, body, error = (None, None, "timeout") if response == "net" else (response[0], response[1], None)
            rows.append((attempt_id, 1, key, n, start + dt.timedelta(seconds=10 * i + n), status, error, body))
            attempt_id += 1
    return rows


@pytest.fixture(scope="module")
def attempts(spark):
    rows = _attempt_rows()
    return spark.createDataFrame(rows + rows[:3], FETCH_ATTEMPTS)   # the first three rows delivered twice


def test_outcomes_follow_the_retry_rules(attempts):
    got = {r["dam_id"]: (r["outcome"], r["attempts"]) for r in fetch.fetch_log(attempts).collect()}
    assert got == EXPECTED


def test_completeness_counts_null_keys(spark, attempts):
    report = fetch.completeness(fetch.fetch_log(attempts), null_keys=1).first()
    assert (report["attempted"], report["null_keys"], report["total"], report["ok"], report["complete"]) == (8, 1, 9, 4, False)


def test_snapshot_order_and_gather(attempts):
    log = fetch.fetch_log(attempts)
    members = [(r["position"], r["dam_id"]) for r in fetch.snapshot_members(log).orderBy("position").collect()]
    assert members == [(0, "k1"), (1, "k2"), (2, "k3"), (3, "k4")]
    gathered = fetch.gather(log).first()
    assert gathered["n"] == 4 and all(b == OK_BODY for b in gathered["bodies"])


def test_sleep_budget(attempts):
    row = fetch.sleep_budget(attempts).first()
    # k2: 204 and 408 wait (10); k3: network error on attempt 1 (5); k4: bad JSON on attempt 1 (5);
    # k5: three 408s, the last one included (15).
    assert (row["sleep_seconds"], row["worst_dam_seconds"]) == (35, 15)


def test_live_fetch_with_scripted_transport(spark):
    keys = spark.createDataFrame([(k,) for k in SCRIPTS] + [(None,)], "dam_id string")
    waits = []
    log = fetch_latest(keys, ScriptedTransport(SCRIPTS), run_id=7, delay_seconds=0, concurrency=3, sleep=waits.append)
    got = {r["dam_id"]: (r["outcome"], r["attempts"]) for r in fetch.fetch_log(log).collect()}
    assert got == EXPECTED


def test_request_paths_encode_keys(spark):
    catalog = spark.createDataFrame(
        [("00012345",), ("a b",), ("x/y*~é",), (None,), ("00012345",)], "dam_id string"
    )
    got = {r["dam_id"]: r["path"] for r in fetch.request_paths(catalog).collect()}
    assert got == {
        "00012345": "/dams/00012345/resources/latest",
        "a b": "/dams/a%20b/resources/latest",
        "x/y*~é": "/dams/x%2Fy%2A~%C3%A9/resources/latest",
    }


def test_body_readings_keep_missing_and_null(spark):
    body = json.dumps({"dams": [{"dam_id": "001", "resources": [
        {"date": "2024-11-19", "storage_volume": 100.5, "percentage_full": "80", "storage_inflow": None},
        5,
    ]}, "not an object"]})
    rows = [(1, 1, "001", 1, dt.datetime(2024, 11, 20), 200, None, body),
            (2, 1, "002", 1, dt.datetime(2024, 11, 20), 200, None, "[1, 2")]
    got = fetch.body_readings(spark.createDataFrame(rows, FETCH_ATTEMPTS)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["dam_index"], r["resource_index"], r["storage_volume"], r["percentage_full"], r["storage_inflow"]) == (0, 0, 100.5, None, None)


def test_live_collection_writes_snapshot_and_reports(spark):
    from headwater.plans.collect import collect_live, read_snapshot_files
    from headwater.session import work_area

    catalog = spark.createDataFrame([(k, None) for k in SCRIPTS] + [(None, "manual entry")], "dam_id string, dam_name string")
    outcome = collect_live(catalog, ScriptedTransport(SCRIPTS), run_id=42, root=work_area(spark, "test_live"),
                           delay_seconds=0, concurrency=2, sleep=lambda _: None)
    report = outcome.report.first()
    assert (report["attempted"], report["null_keys"], report["ok"], report["complete"]) == (8, 1, 4, False)
    members = sorted(r["dam_id"] for r in outcome.snapshot.collect())
    assert members == ["k1", "k2", "k3", "k4"]
    files = read_snapshot_files(spark, outcome.snapshot_root).first()
    assert files["run_id"] == 42 and files["elements"] == 4


def test_stale_keys_over_last_runs(spark):
    t0 = dt.datetime(2024, 11, 1, 6)
    ok = '{"dams": []}'
    rows, n = [], 0
    # made-up runs for the test: run 1 is the oldest and falls outside the last three
    plan = {1: {"A": 200, "B": 500, "C": 200}, 2: {"A": 500, "B": 200, "C": 500},
            3: {"A": 422, "B": 500, "C": 500}, 4: {"A": 500, "B": 500}}
    for run, keys in plan.items():
        for key, status in keys.items():
            rows.append((n, run, key, 1, t0 + dt.timedelta(days=run), status, None, ok if status == 200 else "x"))
            n += 1
    attempts = spark.createDataFrame(rows, FETCH_ATTEMPTS)
    catalog = spark.createDataFrame([("A",), ("B",), ("C",), ("D",), (None,)], "dam_id string")
    got = {r["dam_id"]: (r["runs_checked"], r["last_outcome"]) for r in fetch.stale_keys(attempts, catalog).collect()}
    assert got == {"A": (3, "http_error"), "C": (3, None), "D": (3, None)}
