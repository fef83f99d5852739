"""Load landed snapshot objects: validate whole objects, replace current state, upsert history.

Objects apply in landing order (landed_at, then path). An object is validated completely before
anything of it is written; a failing object is skipped whole and listed in the quarantine with
its reason. The current-state table ``latest_data`` becomes the rows of the newest loaded object
(an object whose responses carry no resources empties it). The history ``dam_resources`` is
upserted on (dam_id, date) with the last write winning in object, response, dam and resource
order; NULL measures overwrite. Reloading an object already applied changes nothing, because its
writes carry the same order, and an object older than the published one never replaces the current
state.

Each step reads what an earlier step wrote: objects are taken apart, parsed and judged once into a staged
table of responses, and the current state and the history are both derived from it. The stage is removed
at the end.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwater.operators.landed import OBJECT_KEY, object_responses, object_writes, verdicts
from headwater.plans.store import PublishedTable, YearPartitionedHistory, delete_own_folder, path_exists
from headwater.sources.tables import DAM_READINGS
from headwater.spec import MEASURES

# Order of writes inside a load: object (landing time, path), then response, dam and resource.
LOAD_ORDER = ("landed_at", "path", "position", "dam_index", "resource_index")
LATEST_COLUMNS = ("dam_id", "dam_name", "date", *MEASURES)
QUARANTINE = "path string, landed_at timestamp, reason string"


@dataclass
class LoadTables:
    """Where a load writes: the history store, current-state table, quarantine and stages."""

    root: str

    @property
    def history_root(self) -> str:
        return f"{self.root}/dam_resources"

    def latest(self, spark: SparkSession) -> PublishedTable:
        """The current state, labelled with the object that it was taken from."""
        return PublishedTable(spark, f"{self.root}/latest_data")

    @property
    def quarantine_root(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def stage_root(self) -> str:
        return f"{self.root}/_stage"

    def history(self, spark: SparkSession) -> YearPartitionedHistory:
        return YearPartitionedHistory(spark, self.history_root, order=LOAD_ORDER)


def _add_to_quarantine(failed: DataFrame, tables: LoadTables) -> None:
    """List failed objects that are not listed yet, so a repeated load lists nothing twice."""
    spark = failed.sparkSession
    if path_exists(spark, tables.quarantine_root):
        listed = spark.read.schema(QUARANTINE).parquet(tables.quarantine_root)
        failed = failed.join(listed, list(OBJECT_KEY), "left_anti")
    failed.write.mode("append").parquet(tables.quarantine_root)


def replace_in_turn(writes: DataFrame, objects: Sequence[tuple[int, str]], tables: LoadTables) -> None:
    """Let the rows of each object be the current state in turn; objects are (landing time in microseconds, path)."""
    latest = tables.latest(writes.sparkSession)
    published = _published(latest)
    labels = {path: f"{at} {path}" for at, path in sorted(objects) if published is None or (at, path) > published}
    if labels:
        latest.replace_each(writes.where(F.col("path").isin(list(labels))).select("path", *LATEST_COLUMNS), "path", labels)


def _published(latest: PublishedTable) -> tuple[int, str] | None:
    """Landing time, in microseconds, and path of the object that the current state was taken from."""
    landed_at, _, path = (latest.label() or "").partition(" ")
    return (int(landed_at), path) if landed_at else None


def load_objects(landed: DataFrame, tables: LoadTables, after_load: Callable[[DataFrame], None] | None = None,
                 before_load: Callable[[DataFrame, DataFrame], None] | None = None) -> dict:
    """Load a set of landed objects onto the tables; returns counts of loaded and failed objects.

    ``after_load`` receives the resource rows written, once the history and the current state are
    up to date. ``before_load`` receives the same rows and the sound objects before any table changes. Neither
    is called if no object loads.
    """
    return load_responses(object_responses(landed), tables, after_load, before_load)


def load_responses(responses: DataFrame, tables: LoadTables, after_load: Callable[[DataFrame], None] | None = None,
                   before_load: Callable[[DataFrame, DataFrame], None] | None = None) -> dict:
    """Load objects that are taken apart into judged responses, as ``object_responses`` does."""
    spark = responses.sparkSession
    stage = f"{tables.stage_root}/{uuid.uuid4().hex}"
    responses.write.mode("errorifexists").parquet(f"{stage}/responses")
    staged = spark.read.schema(responses.schema).parquet(f"{stage}/responses")
    verdicts(staged).write.mode("errorifexists").parquet(f"{stage}/objects")
    objects = spark.read.parquet(f"{stage}/objects")
    _add_to_quarantine(objects.where(~F.col("loads")).select("path", "landed_at", "reason"), tables)

    newest = objects.where("loads").agg(F.max(F.struct("landed_at", "path")).alias("o")).select("o.*")
    found = tuple(newest.select(F.unix_micros("landed_at"), "path").first())
    if found != (None, None):
        loadable = staged.join(objects.where("loads"), list(OBJECT_KEY), "left_semi")
        object_writes(loadable).write.mode("errorifexists").parquet(f"{stage}/writes")
        writes = spark.read.parquet(f"{stage}/writes")
        if before_load is not None:
            before_load(writes, objects.where("loads").select(*OBJECT_KEY))
        tables.history(spark).upsert(writes.select("dam_id", "date", *MEASURES, *LOAD_ORDER))
        latest = tables.latest(spark)
        published = _published(latest)
        if published is None or found > published:
            rows = writes.join(newest, list(OBJECT_KEY), "left_semi").select(*LATEST_COLUMNS)
            latest.replace(rows, label=f"{found[0]} {found[1]}")
        if after_load is not None:
            after_load(writes)
    counts = objects.groupBy("loads").count().collect()
    delete_own_folder(spark, stage)
    return {("loaded" if r["loads"] else "failed"): r["count"] for r in counts}


def history_rows(tables: LoadTables, spark: SparkSession) -> DataFrame:
    """The stored history in the result layout (no order columns, no year)."""
    store = tables.history(spark)
    if not store.exists():
        empty = spark.createDataFrame([], DAM_READINGS)
        return empty.select("dam_id", "date", *MEASURES)
    return store.read().select("dam_id", "date", *MEASURES)
