"""Landed-object validation, loads, the history store and the current-state snapshot choice."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from headwater.operators import landed, snapshots
from headwater.plans import load as load_plan
from headwater.plans.store import YearPartitionedHistory
from headwater.session import work_area
from headwater.sources.tables import DAM_READINGS, LANDED_FILES, SNAPSHOT_RESPONSES

GOOD = [
    {"dams": [{"dam_id": "001", "dam_name": "Upper", "resources": [
        {"date": "2024-11-19", "storage_volume": 100.5, "percentage_full": 80, "storage_inflow": 3, "storage_release": 1},
        {"date": "2024-11-20", "storage_volume": 101.5, "percentage_full": 81, "storage_inflow": None, "storage_release": 1}]}]},
    {"dams": [{"dam_id": "002", "dam_name": "Lower", "resources": []}]},
    {"note": "no dams key"},
]
MISSING_INFLOW = [{"dams": [{"dam_id": "003", "dam_name": "X", "resources": [
    {"date": "2024-11-19", "storage_volume": 1, "percentage_full": 1, "storage_release": 1}]}]}]


def _object(path, minute, content):
    data = content if isinstance(content, bytes) else json.dumps(content).encode()
    return (path, dt.datetime(2024, 11, 20, 6, minute), bytearray(data))


@pytest.fixture(scope="module")
def objects(spark):
    rows = [
        _object("good.json", 1, GOOD),
        _object("empty_array.json", 2, []),
        _object("truncated.json", 3, b'[{"dams": ['),
        _object("emptying.json", 4, [{"dams": []}]),
        _object("empty_dam.json", 5, [{"dams": [{}]}]),
        _object("null_dams.json", 6, [{"dams": None}]),
        _object("missing_inflow.json", 7, MISSING_INFLOW),
        _object("not_utf8.json", 8, b"\xa3\xa3\xff"),
        _object("note.txt", 9, b"collection finished"),
        _object("zero.json", 10, b""),
        _object("bad_date.json", 11, [{"dams": [{"dam_id": "004", "dam_name": "Y", "resources": [
            {"date": "2024-02-30", "storage_volume": 1, "percentage_full": 1, "storage_inflow": 1, "storage_release": 1}]}]}]),
        _object("object.json", 12, {"dams": []}),
        _object("null_id.json", 13, [{"dams": [{"dam_id": None, "dam_name": "Z", "resources": [
            {"date": "2024-11-19", "storage_volume": 1, "percentage_full": 1, "storage_inflow": 1, "storage_release": 1}]}]}]),
    ]
    return spark.createDataFrame(rows, LANDED_FILES)


def test_validation_reasons(objects):
    got = {r["path"]: r["reason"] for r in landed.validate_objects(objects).collect()}
    assert got == {
        "good.json": "ok", "empty_array.json": "empty_array", "truncated.json": "not_json",
        "emptying.json": "ok", "empty_dam.json": "ok", "null_dams.json": "bad_element",
        "missing_inflow.json": "missing_key", "not_utf8.json": "not_utf8", "note.txt": "not_json",
        "zero.json": "not_json", "bad_date.json": "bad_date", "object.json": "not_array",
        "null_id.json": "missing_key",
    }


def test_load_applies_valid_objects_and_empties_current_state(spark, objects):
    tables = load_plan.LoadTables(work_area(spark, "test_load"))
    counts = load_plan.load_objects(objects, tables)
    assert counts == {"loaded": 3, "failed": 10}
    history = {(r["dam_id"], r["date"]): r["storage_inflow"] for r in load_plan.history_rows(tables, spark).collect()}
    assert history == {("001", dt.date(2024, 11, 19)): Decimal("3.000"), ("001", dt.date(2024, 11, 20)): None}
    # the newest loaded object holds a dam without resources, so the current state is empty
    assert tables.latest(spark).read().count() == 0
    quarantined = {r["path"] for r in spark.read.parquet(tables.quarantine_root).collect()}
    assert "missing_inflow.json" in quarantined and "good.json" not in quarantined
    # loading the same objects again changes nothing
    load_plan.load_objects(objects, tables)
    again = {(r["dam_id"], r["date"]): r["storage_inflow"] for r in load_plan.history_rows(tables, spark).collect()}
    assert again == history


def _readings(spark, rows):
    return spark.createDataFrame(
        [(d, dt.date.fromisoformat(day), None if v is None else Decimal(v), None, None, None, s, p, dt.datetime(2024, 1, 1))
         for d, day, v, s, p in rows],
        DAM_READINGS,
    )


def test_history_store_upsert_is_replay_safe(spark):
    store = YearPartitionedHistory(spark, f"{work_area(spark, 'test_store')}/history")
    stored = _readings(spark, [("A", "2024-11-18", "1", 1, 0), ("A", "2024-11-19", "2", 1, 1), ("A", "2019-01-01", "9", 1, 2)])
    batch = _readings(spark, [("A", "2024-11-19", "3", 2, 0), ("A", "2024-11-19", None, 2, 1), ("B", "1990-01-01", "5", 2, 2)])
    columns = store.columns
    store.upsert(stored.select(*columns))
    touched = store.upsert(batch.select(*columns))
    assert touched == [1990, 2024]   # the first upsert published everything
    want = {("A", dt.date(2024, 11, 18)): Decimal("1.000"), ("A", dt.date(2024, 11, 19)): None,
            ("B", dt.date(1990, 1, 1)): Decimal("5.000"), ("A", dt.date(2019, 1, 1)): Decimal("9.000")}
    assert {(r["dam_id"], r["date"]): r["storage_volume"] for r in store.read().collect()} == want
    store.upsert(stored.select(*columns))      # replaying an older batch cannot undo newer writes
    assert {(r["dam_id"], r["date"]): r["storage_volume"] for r in store.read().collect()} == want
    assert {r["year"] for r in store.read().collect()} == {1990, 2019, 2024}


def _response(dams):
    return {"dams": dams}


def _dam(dam_id, resources, name="N"):
    return {"dam_id": dam_id, "dam_name": name, "resources": resources}


def _res(day, volume=1.0):
    return {"date": day, "storage_volume": volume, "percentage_full": 1.0, "storage_inflow": None, "storage_release": 2.0}


def test_newest_valid_snapshot_wins(spark):
    at = dt.datetime(2024, 11, 20)
    rows = [
        (1, 0, at, _response([_dam("001", [_res("2024-11-18", 1.0004), _res("2024-11-18T00:00:00")])])),
        (2, 0, at, _response([_dam("002", [_res("2024-11-19", 2.0005)]), None])),
        (2, 0, at, _response([_dam("002", [_res("2024-11-19", 2.0005)]), None])),   # delivered twice
        (3, 0, at, _response([_dam("003", [_res("2024-11-20")])])),
        (3, 1, at, _response(None)),                                              # makes snapshot 3 unloadable
    ]
    responses = spark.createDataFrame(rows, SNAPSHOT_RESPONSES)
    latest = snapshots.latest_valid_snapshot_rows(responses).collect()
    assert [(r["dam_id"], r["date"], r["storage_volume"]) for r in latest] == [("002", dt.date(2024, 11, 19), Decimal("2.001"))]
    validity = {r["snapshot_id"]: r["valid"] for r in snapshots.snapshot_validity(responses).collect()}
    assert validity == {1: True, 2: True, 3: False}
    reasons = sorted((r["snapshot_id"], r["reason"]) for r in snapshots.defects(responses).collect())
    assert reasons == [(3, "null_dams")]
    flat = snapshots.flatten(snapshots.distinct_responses(responses)).collect()
    assert len(flat) == 4


def test_defects_are_listed_one_per_problem(spark):
    at = dt.datetime(2024, 11, 20)
    rows = [(1, 0, at, _response([{"dam_id": None, "dam_name": "n", "resources": [_res("2024-01-01"), None]},
                                  {"dam_id": "x", "dam_name": "n", "resources": None}, None]))]
    got = {(r["dam_index"], r["resource_index"], r["reason"])
           for r in snapshots.defects(spark.createDataFrame(rows, SNAPSHOT_RESPONSES)).collect()}
    assert got == {(0, None, "null_dam_id"), (0, 1, "null_resource"), (1, None, "null_resources")}


def test_writes_of_loadable_objects_keep_their_places(objects):
    loadable = objects.where("path IN ('good.json', 'emptying.json', 'empty_dam.json')")
    writes = landed.object_writes(landed.object_responses(loadable)).collect()
    places = sorted((r["dam_id"], str(r["date"]), r["position"], r["dam_index"], r["resource_index"], r["storage_volume"]) for r in writes)
    assert places == [("001", "2024-11-19", 0, 0, 0, Decimal("100.500")), ("001", "2024-11-20", 0, 0, 1, Decimal("101.500"))]


def test_an_array_may_be_larger_than_any_one_json_value(spark):
    """160 MB of made-up responses, beyond what one parsed value may hold."""
    one = json.dumps({"dams": [{"dam_id": "9", "dam_name": "N" * 100_000, "resources": []}]})
    last = json.dumps(GOOD[0])
    content = F.concat(F.lit("["), F.repeat(F.lit(one + ","), 1600), F.lit(last), F.col("ending")).cast("binary")
    endings = spark.createDataFrame([("whole.json", "]"), ("trailing.json", "] x")], "path string, ending string")
    large = endings.select("path", F.lit(dt.datetime(2024, 11, 20)).alias("landed_at"), content.alias("content"))
    tables = load_plan.LoadTables(work_area(spark, "test_large"))
    assert load_plan.load_objects(large, tables) == {"loaded": 1, "failed": 1}
    assert load_plan.history_rows(tables, spark).count() == 2
    assert spark.read.parquet(tables.quarantine_root).first()["reason"] == "not_json"


def test_history_store_by_month_rewrites_only_touched_months(spark):
    store = YearPartitionedHistory(spark, f"{work_area(spark, 'test_store_month')}/history", by_month=True)
    stored = _readings(spark, [("A", "2024-10-18", "1", 1, 0), ("A", "2024-11-19", "2", 1, 1)])
    batch = _readings(spark, [("A", "2024-11-19", "3", 2, 0), ("B", "2024-11-20", None, 2, 1)])
    store.upsert(stored.select(*store.columns))
    assert store.upsert(batch.select(*store.columns)) == [(2024, 11)]
    got = {(r["dam_id"], r["date"]): (r["storage_volume"], r["month"]) for r in store.read().collect()}
    assert got == {("A", dt.date(2024, 10, 18)): (Decimal("1.000"), 10), ("A", dt.date(2024, 11, 19)): (Decimal("3.000"), 11),
                   ("B", dt.date(2024, 11, 20)): (None, 11)}
