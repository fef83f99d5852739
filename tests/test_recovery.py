"""Stores and loads after cut writes, repeated loads and unreadable inputs."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from headwater import queries
from headwater.operators import snapshots
from headwater.plans import load as load_plan
from headwater.plans.store import YearPartitionedHistory
from headwater.session import checkpoint_root, work_area
from headwater.sources.tables import LANDED_FILES, SNAPSHOT_RESPONSES
from headwater.streaming import jobs as streaming
from tests.test_loading import _object, _readings
from tests.test_streaming import _dam, _response, _write_part


def _landed(spark, path, minute, volume):
    resource = {"date": "2024-11-19", "storage_volume": volume, "percentage_full": 1, "storage_inflow": 1, "storage_release": 1}
    content = [{"dams": [{"dam_id": "001", "dam_name": "N", "resources": [resource]}]}]
    return spark.createDataFrame([_object(path, minute, content), _object(f"bad-{path}", minute, b"[{")], LANDED_FILES)


def test_upsert_after_a_first_write_that_was_cut_off(spark, tmp_path):
    (tmp_path / "history" / "_temporary").mkdir(parents=True)
    store = YearPartitionedHistory(spark, str(tmp_path / "history"))
    store.upsert(_readings(spark, []).select(*store.columns))
    assert not store.exists()
    store.upsert(_readings(spark, [("A", "2024-11-18", "1", 1, 0)]).select(*store.columns))
    assert store.read().count() == 1


def test_reloading_an_older_object_changes_nothing(spark):
    tables = load_plan.LoadTables(work_area(spark, "test_reload"))
    old, new = _landed(spark, "a.json", 1, 1), _landed(spark, "b.json", 2, 2)
    for objects in (old, new, old):
        load_plan.load_objects(objects, tables)
    assert [r["storage_volume"] for r in tables.latest(spark).read().collect()] == [Decimal("2.000")]
    assert [r["storage_volume"] for r in load_plan.history_rows(tables, spark).collect()] == [Decimal("2.000")]
    listed = sorted(r["path"] for r in spark.read.parquet(tables.quarantine_root).collect())
    assert listed == ["bad-a.json", "bad-b.json"]
    assert os.listdir(tables.stage_root.removeprefix("file:")) == []


@pytest.mark.parametrize("rest", [_response([_dam("003", "2024-11-20")]), _response(None)])
def test_current_state_is_corrected_after_a_stop_inside_a_snapshot(spark, rest):
    root = work_area(spark, "test_stop_inside")
    at = dt.datetime(2024, 11, 20)
    parts = [
        [(1, 0, at, _response([_dam("001", "2024-11-19")])), (2, 0, at, _response([_dam("002", "2024-11-20")]))],
        [(2, 1, at, rest)],
    ]
    state = streaming.CurrentStateTables(f"{root}/state")
    frames = [spark.createDataFrame(rows, SNAPSHOT_RESPONSES) for rows in parts]
    for frame in frames:
        _write_part(frame, f"{root}/tables", "snapshot_responses")
        stream = streaming.table_stream(spark, f"{root}/tables", "snapshot_responses")
        streaming.run_until_drained(streaming.stream_current_state(stream, state, f"{root}/checkpoint"))
        streaming.publish_newest_sealed(spark, state, seal_all=True)
    want = snapshots.latest_valid_snapshot_rows(frames[0].unionByName(frames[1])).collect()
    assert sorted(map(str, streaming.current_state(spark, state).collect())) == sorted(map(str, want))


def test_nothing_is_written_if_the_history_cannot_be_read(spark, small_tables, tmp_path):
    os.symlink(f"{small_tables}/dam_analysis.parquet", tmp_path / "dam_analysis.parquet")
    os.symlink(f"{small_tables}/dams.parquet", tmp_path / "dams.parquet")
    folder = f"{checkpoint_root(spark).removeprefix('file:')}/headwater/analysis"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    with pytest.raises(AnalysisException):
        queries.analyse_history(spark, str(tmp_path))
    assert (set(os.listdir(folder)) if os.path.isdir(folder) else set()) == before
