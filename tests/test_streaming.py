"""Streaming jobs equal their batch counterparts, across micro-batch splits, copies and restarts."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from headwater.operators import fetch, history, snapshots
from headwater.plans import refresh
from headwater.plans.store import YearPartitionedHistory
from headwater.session import work_area
from headwater.sources.tables import DAM_READINGS, FETCH_ATTEMPTS, SNAPSHOT_RESPONSES
from headwater.streaming import jobs as streaming


def _write_part(frame, folder, name):
    frame.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _readings(spark, rows):
    return spark.createDataFrame(
        [(d, dt.date.fromisoformat(day), None if v is None else Decimal(v), Decimal("1"), None, Decimal("2"), s, p,
          dt.datetime(2024, 1, 1)) for d, day, v, s, p in rows],
        DAM_READINGS,
    )


def _history(frame):
    return {(r["dam_id"], r["date"]): r["storage_volume"] for r in frame.collect()}


def test_history_stream_survives_restart_and_late_writes(spark):
    root = work_area(spark, "test_stream_history")
    tables = f"{root}/tables"
    first = _readings(spark, [("A", "2024-11-19", "5", 3, 0), ("A", "2024-11-18", "1", 3, 1)])
    late_old = _readings(spark, [("A", "2024-11-19", "9", 1, 0), ("B", "1995-01-01", "4", 1, 1)])
    newer = _readings(spark, [("A", "2024-11-18", None, 4, 0), ("A", "2024-11-18", None, 4, 0)])
    store = YearPartitionedHistory(spark, f"{root}/store")
    checkpoint = f"{root}/checkpoint"

    _write_part(first, tables, "dam_readings")
    _write_part(late_old, tables, "dam_readings")
    stream = streaming.table_stream(spark, tables, "dam_readings", max_files_per_trigger=1)
    streaming.run_until_drained(streaming.stream_history(stream, store, checkpoint))

    _write_part(newer, tables, "dam_readings")
    stream = streaming.table_stream(spark, tables, "dam_readings", max_files_per_trigger=1)
    streaming.run_until_drained(streaming.stream_history(stream, store, checkpoint))

    everything = first.unionByName(late_old).unionByName(newer)
    assert _history(store.read()) == _history(history.last_write_per_key(everything))
    assert _history(store.read()) == {
        ("A", dt.date(2024, 11, 19)): Decimal("5.000"),
        ("A", dt.date(2024, 11, 18)): None,
        ("B", dt.date(1995, 1, 1)): Decimal("4.000"),
    }


def _response(dams):
    return {"dams": dams}


def _dam(dam_id, day):
    return {"dam_id": dam_id, "dam_name": "N", "resources": [
        {"date": day, "storage_volume": 1.0, "percentage_full": 1.0, "storage_inflow": None, "storage_release": 2.0}]}


def test_current_state_judges_split_snapshots_whole(spark):
    root = work_area(spark, "test_stream_state")
    tables = f"{root}/tables"
    at = dt.datetime(2024, 11, 20)
    part1 = spark.createDataFrame([(1, 0, at, _response([_dam("001", "2024-11-19")])),
                                   (2, 0, at, _response([_dam("002", "2024-11-20")]))], SNAPSHOT_RESPONSES)
    part2 = spark.createDataFrame([(2, 1, at, _response(None))], SNAPSHOT_RESPONSES)
    _write_part(part1, tables, "snapshot_responses")
    _write_part(part2, tables, "snapshot_responses")
    state = streaming.CurrentStateTables(f"{root}/state")
    stream = streaming.table_stream(spark, tables, "snapshot_responses", max_files_per_trigger=1)
    streaming.run_until_drained(streaming.stream_current_state(stream, state, f"{root}/checkpoint"))
    streaming.publish_newest_sealed(spark, state, seal_all=True)
    got = [(r["dam_id"], r["date"]) for r in streaming.current_state(spark, state).collect()]
    assert got == [("001", dt.date(2024, 11, 19))]
    batch = [(r["dam_id"], r["date"]) for r in snapshots.latest_valid_snapshot_rows(part1.unionByName(part2)).collect()]
    assert got == batch


def test_fetch_completeness_counts_late_copies_once(spark):
    root = work_area(spark, "test_stream_fetch")
    tables = f"{root}/tables"
    t0 = dt.datetime(2024, 11, 20, 6)
    rows = [
        (1, 10, "a", 1, t0, 408, None, "{}"),
        (2, 10, "a", 2, t0 + dt.timedelta(seconds=5), 200, None, '{"dams": []}'),
        (3, 10, "b", 1, t0 + dt.timedelta(seconds=9), 500, None, "<html/>"),
    ]
    first = spark.createDataFrame(rows[:2], FETCH_ATTEMPTS)
    later = spark.createDataFrame(rows[1:], FETCH_ATTEMPTS)        # attempt 2 arrives again, with b
    _write_part(first, tables, "fetch_attempts")
    _write_part(later, tables, "fetch_attempts")
    stream = streaming.table_stream(spark, tables, "fetch_attempts", max_files_per_trigger=1)
    streaming.run_until_drained(streaming.stream_fetch_completeness(stream, 1, f"{root}/state", f"{root}/checkpoint"))
    got = streaming.completeness_table(spark, f"{root}/state").first()
    want = fetch.completeness(fetch.fetch_log(first.unionByName(later)), 1).first()
    assert (got["attempted"], got["ok"], got["total"], got["complete"]) == (want["attempted"], want["ok"], want["total"], want["complete"])
    assert (got["attempted"], got["ok"], got["total"]) == (2, 1, 3)


@pytest.mark.parametrize("split", [1, 2])
def test_dam_averages_stream_equals_batch(spark, split):
    from headwater.operators.averages import dam_trailing_averages

    root = work_area(spark, f"test_stream_avg_{split}")
    tables = f"{root}/tables"
    a = _readings(spark, [("A", "2024-11-19", "5", 3, 0), ("A", "2023-01-01", "1", 3, 1)])
    b = _readings(spark, [("A", "2024-11-19", "7", 2, 0), ("C", "2024-11-01", "3", 4, 0)])
    for part in ([a.unionByName(b)] if split == 1 else [a, b]):
        _write_part(part, tables, "dam_readings")
    store = YearPartitionedHistory(spark, f"{root}/store")
    summaries = refresh.AverageTables(f"{root}/summaries")
    as_of = dt.date(2024, 11, 20)
    stream = streaming.table_stream(spark, tables, "dam_readings", max_files_per_trigger=1)
    streaming.run_until_drained(streaming.stream_dam_averages(stream, None, as_of, store, summaries, f"{root}/ck"))
    got = {r["dam_id"]: r["avg_storage_volume_12_months"] for r in summaries.per_dam(spark).read().collect()}
    want = {r["dam_id"]: r["avg_storage_volume_12_months"]
            for r in dam_trailing_averages(a.unionByName(b), None, as_of).collect()}
    assert got == want == {"A": 5.0, "C": 3.0}


def test_sums_by_year_follow_corrections(spark):
    """Corrections of old dates, a restart and a catalog dam without readings; all 12 averages equal the batch job's."""
    from headwater.operators.averages import dam_trailing_averages

    chance = random.Random(2)
    root = work_area(spark, "test_year_sums")
    as_of = dt.date(2024, 11, 20)
    edges = [as_of - dt.timedelta(days=d + e) for d in (365, 1825, 7300) for e in (-1, 0, 1)]
    days = edges + [dt.date(2002, 1, 1) + dt.timedelta(days=chance.randrange(8500)) for _ in range(60)]
    parts = [
        _readings(spark, [(chance.choice("AB"), str(day), chance.choice([None, "1.5", "7", "20"]), part, k) for k, day in enumerate(days)])
        for part in (2, 3, 1)
    ]
    catalog = spark.createDataFrame([("A",), ("silent",), (None,)], "dam_id string")
    store = YearPartitionedHistory(spark, f"{root}/store")
    summaries = refresh.AverageTables(f"{root}/summaries")
    for part in parts:
        _write_part(part, f"{root}/tables", "dam_readings")
        stream = streaming.table_stream(spark, f"{root}/tables", "dam_readings", max_files_per_trigger=1)
        streaming.run_until_drained(streaming.stream_dam_averages(stream, catalog, as_of, store, summaries, f"{root}/ck"))
    refresh.finish_dam_averages(store, catalog, as_of, summaries)
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    found = summaries.per_dam(spark).read().where("analysis_date = DATE'2024-11-20'")
    want = dam_trailing_averages(everything, catalog, as_of)
    columns = sorted(want.columns)
    assert sorted(map(str, found.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))


def test_load_on_arrival_restart_equals_batch_load(spark):
    import json

    from headwater.plans import load as load_plan
    from headwater.sources.tables import LANDED_FILES

    def obj(path, minute, dam, volume):
        content = [{"dams": [{"dam_id": dam, "dam_name": "N", "resources": [
            {"date": "2024-11-19", "storage_volume": volume, "percentage_full": 1, "storage_inflow": None,
             "storage_release": 2}]}]}]
        return (path, dt.datetime(2024, 11, 20, 6, minute), bytearray(json.dumps(content).encode()))

    root = work_area(spark, "test_arrival")
    tables = f"{root}/tables"
    early = spark.createDataFrame([obj("a.json", 1, "001", 1.0), obj("b.json", 5, "001", 5.0)], LANDED_FILES)
    late = spark.createDataFrame([obj("c.json", 3, "001", 3.0), obj("d.json", 2, "002", 2.0),
                                  ("bad.json", dt.datetime(2024, 11, 20, 7), bytearray(b"[{"))], LANDED_FILES)
    state = streaming.ArrivalState(f"{root}/state")
    checkpoint = f"{root}/checkpoint"
    _write_part(early, tables, "landed_files")
    streaming.run_until_drained(streaming.stream_load_on_arrival(streaming.table_stream(spark, tables, "landed_files"), state, checkpoint))
    _write_part(late, tables, "landed_files")
    streaming.run_until_drained(streaming.stream_load_on_arrival(streaming.table_stream(spark, tables, "landed_files"), state, checkpoint))

    batch_tables = load_plan.LoadTables(f"{root}/batch")
    load_plan.load_objects(early.unionByName(late), batch_tables)
    streamed = {(r["dam_id"], r["date"]): r["storage_volume"] for r in load_plan.history_rows(state.load_tables, spark).collect()}
    batch = {(r["dam_id"], r["date"]): r["storage_volume"] for r in load_plan.history_rows(batch_tables, spark).collect()}
    assert streamed == batch == {("001", dt.date(2024, 11, 19)): Decimal("5.000"), ("002", dt.date(2024, 11, 19)): Decimal("2.000")}
    latest = [r["dam_id"] for r in state.load_tables.latest(spark).read().collect()]
    assert latest == ["001"]                         # b.json is the newest loaded object, even though c and d came later
    assert [r["path"] for r in spark.read.parquet(state.load_tables.quarantine_root).collect()] == ["bad.json"]
