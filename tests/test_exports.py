"""Exports round-trip; snapshot files; approximate summaries against brute force."""

import datetime as dt
import json
import os
from decimal import Decimal

import numpy as np

from headwater import queries
from headwater.operators import audit, fetch, history, snapshots
from headwater.plans import collect, exports
from headwater.session import work_area
from headwater.sources.tables import DAM_READINGS, FETCH_ATTEMPTS, read_table


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_json_lines_write_nulls_and_exact_numbers(spark):
    rows = [("001", dt.date(2024, 11, 19), Decimal("26055.141"), None, Decimal("0.000"), Decimal("-1.500"), 1, 0,
             dt.datetime(2024, 11, 20))]
    hist = history.last_write_per_key(spark.createDataFrame(rows, DAM_READINGS))
    path = exports.write_json_lines(hist, work_area(spark, "test_export"))
    lines = []
    for name in sorted(os.listdir(_local(path))):
        if name.endswith(".json"):
            with open(os.path.join(_local(path), name)) as f:
                lines += [line for line in f.read().splitlines() if line]
    assert len(lines) == 1
    record = json.loads(lines[0])
    assert record == {"dam_id": "001", "date": "2024-11-19", "storage_volume": 26055.141,
                      "percentage_full": None, "storage_inflow": 0.0, "storage_release": -1.5}
    assert '"percentage_full":null' in lines[0]
    back = exports.read_json_lines(spark, path).first()
    assert back["storage_volume"] == 26055.141 and back["percentage_full"] is None


def test_nesting_inverts_flattening(spark, small_tables):
    readings = read_table(spark, small_tables, "dam_readings")
    hist = history.last_write_per_key(readings)
    nested = exports.nest_responses(hist, read_table(spark, small_tables, "dams"))
    assert nested.count() == hist.select("dam_id").distinct().count()
    responses = nested.selectExpr("0L AS snapshot_id", "0 AS position", "response")
    flat = snapshots.flatten(responses).selectExpr(
        "dam_id", "date", *[f"CAST({m} AS DECIMAL(18,3)) AS {m}" for m in
                            ("storage_volume", "percentage_full", "storage_inflow", "storage_release")])
    stored = hist.selectExpr("dam_id", "date_format(date, 'yyyy-MM-dd') AS date", "storage_volume", "percentage_full",
                               "storage_inflow", "storage_release")
    assert flat.exceptAll(stored).count() == 0 and stored.exceptAll(flat).count() == 0


def test_snapshot_files_are_unique_per_run_and_keep_bodies(spark):
    body = '{"dams": [{"dam_id": "00007", "dam_name": null, "resources": []}]}'
    t0 = dt.datetime(2024, 11, 20, 6)
    rows = [(1, 10, "00007", 1, t0, 200, None, body), (2, 11, "00008", 1, t0, 200, None, body.replace("00007", "00008")),
            (3, 11, "00009", 1, t0 - dt.timedelta(seconds=1), 200, None, body.replace("00007", "00009"))]
    members = fetch.snapshot_members(fetch.fetch_log(spark.createDataFrame(rows, FETCH_ATTEMPTS)))
    root = work_area(spark, "test_snapshot_files")
    first = collect.write_snapshot_files(members, root)
    second = collect.write_snapshot_files(members, root)
    assert first != second
    got = {r["run_id"]: list(r["first_dam_ids"]) for r in collect.read_snapshot_files(spark, first).collect()}
    assert got == {10: ["00007"], 11: ["00009", "00008"]}
    run_dirs = sorted(d for d in os.listdir(_local(first)) if d.startswith("run_id="))
    for d in run_dirs:
        files = [f for f in os.listdir(os.path.join(_local(first), d)) if not f.startswith((".", "_"))]
        assert len(files) == 1
        with open(os.path.join(_local(first), d, files[0])) as f:
            assert '"dam_name": null' in f.read()


def test_approx_distinct_within_error(spark, small_tables):
    readings = read_table(spark, small_tables, "dam_readings")
    exact = {r["snapshot_id"]: r["n"] for r in readings.select("snapshot_id", "dam_id").distinct()
             .groupBy("snapshot_id").count().withColumnRenamed("count", "n").collect()}
    approx = {r["snapshot_id"]: r["dams"] for r in audit.approx_distinct_dams(readings).collect()}
    assert set(exact) == set(approx)
    good = sum(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert good >= 0.95 * len(exact)


def test_approx_quantiles_rank_within_one_percent(spark, small_tables):
    result = queries.approx_percentage_full_quantiles(spark, small_tables)
    readings = read_table(spark, small_tables, "dam_readings")
    hist = history.last_write_per_key(readings).where("date >= DATE'2025-06-30' AND percentage_full IS NOT NULL")
    values = {}
    for r in hist.select("dam_id", "percentage_full").collect():
        values.setdefault(r["dam_id"], []).append(float(r["percentage_full"]))
    rows = result.collect()
    assert {r["dam_id"] for r in rows} == set(values)
    for r in rows:
        v = np.sort(np.array(values[r["dam_id"]]))
        n = len(v)
        for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            lo, hi = np.searchsorted(v, r[col], "left"), np.searchsorted(v, r[col], "right")
            target = p * n
            assert r[col] in v
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
