"""Structured Streaming jobs: keep the history, summaries and inventories current as data arrives.

Every job runs with a checkpoint and without a watermark: late or corrected readings of any age
are applied. Each ``foreachBatch`` step is an idempotent merge keyed by data (write order, key,
or aggregate state), so a batch replayed after a failure or restart changes nothing, and the
final tables do not depend on how rows fall into micro-batches.

Two state patterns are used:

* the target table is the state: each batch is merged into a stored table with the same
  replay-safe upsert as the batch jobs (history, landed-object loads, current state);
* Spark's state store holds a streaming aggregation in update mode, and each batch upserts the
  changed aggregate rows into a table (fetch log, landing inventory).
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headwater.operators import fetch, landed, snapshots
from headwater.plans import load as load_plan
from headwater.plans.refresh import AverageTables, refresh_averages
from headwater.plans.store import KeyedSummaryTable, PublishedTable, YearPartitionedHistory
from headwater.sources.tables import SCHEMAS, table_path

# Buckets that spread keyed inventory rows over partitions, so an upsert rewrites only the
# buckets a batch touches.
INVENTORY_BUCKETS = 64


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a file stream with its declared schema.

    A table stored as a folder of files is streamed as that folder; a table stored as one file
    is streamed from its parent folder with a filter on its file name.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(folder)


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything available, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_batches(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append",
                  available_now: bool = True) -> StreamingQuery:
    """Start a checkpointed query that hands every micro-batch to ``handler``."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- history and averages


def stream_history(readings: DataFrame, store: YearPartitionedHistory, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch of the readings log into the history store.

    The greatest (snapshot_id, position) wins per (dam, date) whatever the arrival order; exact
    replays change nothing.
    """
    def handle(batch: DataFrame, _batch_id: int) -> None:
        store.upsert(batch.select(*store.columns))

    return start_batches(readings, handle, checkpoint, available_now=available_now)


def stream_dam_averages(readings: DataFrame, catalog: DataFrame | None, as_of, store: YearPartitionedHistory,
                        tables: AverageTables, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the history and every dam's trailing averages current as readings stream in.

    Each batch upserts the history and refreshes only the dams it touched, so a correction to an
    old date updates that dam's averages. Catalog dams join the next refresh (NULL averages until
    they report); ``finish_dam_averages`` covers a stream that brought no batch after them.
    """

    def handle(batch: DataFrame, _batch_id: int) -> None:
        batch.persist()
        store.upsert(batch.select(*store.columns))
        refresh_averages(store, batch, catalog, as_of, tables)
        batch.unpersist()

    return start_batches(readings, handle, checkpoint, available_now=available_now)


# ---------------------------------------------------------------- landed objects


@dataclasses.dataclass
class ArrivalState:
    """Tables of an arrival loader."""

    root: str

    @property
    def load_tables(self) -> load_plan.LoadTables:
        return load_plan.LoadTables(self.root)


def stream_load_on_arrival(landed_stream: DataFrame, state: ArrivalState, checkpoint: str,
                           after_load=None, available_now: bool = True) -> StreamingQuery:
    """Load landed objects as they arrive; ``after_load(loaded_writes)`` runs after a load succeeded.

    ``after_load`` receives the history rows the batch wrote, only once both the current-state
    replace and the history upsert are done. A batch that is repeated after a failure changes nothing.
    """
    def handle(batch: DataFrame, _batch_id: int) -> None:
        load_plan.load_objects(batch, state.load_tables, after_load)

    return start_batches(landed_stream, handle, checkpoint, available_now=available_now)


# ---------------------------------------------------------------- fetch log and inventory


def stream_fetch_completeness(attempts: DataFrame, null_keys: int, root: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the fetch log and each run's completeness current as attempts stream in.

    The per-(run, dam) fetch log is a streaming aggregation (least deciding attempt, greatest
    read attempt, set of read attempt numbers), so copies arriving later count once and late
    attempts still count. Its state keeps no response bodies, only fixed-size fields per key. Each batch upserts the changed log rows and recomputes the runs they
    belong to.
    """
    spark = attempts.sparkSession
    log_table = KeyedSummaryTable(spark, f"{root}/fetch_log", ["run_id", "dam_id"], partition_col="run_id")
    runs_table = KeyedSummaryTable(spark, f"{root}/completeness", ["run_id"], partition_col="run_id")

    def handle(changed: DataFrame, _batch_id: int) -> None:
        log_table.upsert(changed)
        runs = changed.select("run_id").distinct()
        current = log_table.read().join(runs, "run_id", "left_semi")
        runs_table.upsert(fetch.completeness(current, null_keys))

    log = fetch.fetch_log(attempts, keep_body=False)
    return start_batches(log, handle, checkpoint, output_mode="update", available_now=available_now)


def completeness_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/completeness")


def stream_landing_inventory(landed_stream: DataFrame, root: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep the landing-zone inventory current: a streaming aggregation per path in update mode.

    Changed paths are upserted into an inventory table bucketed by a hash of the path.
    """
    spark = landed_stream.sparkSession
    table = KeyedSummaryTable(spark, f"{root}/inventory", ["path"], partition_col="bucket")

    def handle(changed: DataFrame, _batch_id: int) -> None:
        table.upsert(changed.withColumn("bucket", F.pmod(F.xxhash64("path"), F.lit(INVENTORY_BUCKETS))))

    return start_batches(landed.inventory(landed_stream), handle, checkpoint, output_mode="update", available_now=available_now)


def inventory_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/inventory").drop("bucket")


# ---------------------------------------------------------------- current state from responses


@dataclasses.dataclass
class CurrentStateTables:
    """Responses received so far, per-snapshot validity, and the published current state."""

    root: str

    def responses(self, spark: SparkSession) -> KeyedSummaryTable:
        return KeyedSummaryTable(spark, f"{self.root}/responses", ["snapshot_id", "position"], partition_col="snapshot_id")

    def validity(self, spark: SparkSession) -> KeyedSummaryTable:
        return KeyedSummaryTable(spark, f"{self.root}/validity", ["snapshot_id"], partition_col="snapshot_id")

    def latest(self, spark: SparkSession) -> PublishedTable:
        """The current state, labelled with the snapshot that it was taken from."""
        return PublishedTable(spark, f"{self.root}/latest_data")


def publish_newest_sealed(spark: SparkSession, tables: CurrentStateTables, seal_all: bool = False,
                          touched: DataFrame | None = None) -> None:
    """Publish the newest valid snapshot that is complete, unless it is published as it stands.

    A snapshot is complete once a later snapshot has started arriving (snapshots are collected
    one after another), or when ``seal_all`` says that the input has ended. If more of a published
    snapshot arrives after all, or makes it invalid, the choice is made anew, also in favour of an
    older snapshot. ``touched`` holds the ids of snapshots that changed since the last call.
    """
    validity_table = tables.validity(spark)
    if not validity_table.exists():
        return
    validity = validity_table.read()
    newest_seen = validity.agg(F.max("snapshot_id")).first()[0]
    sealed = validity.where("valid")
    if not seal_all:
        sealed = sealed.where(F.col("snapshot_id") < F.lit(newest_seen))
    chosen = sealed.agg(F.max("snapshot_id")).first()[0]
    latest = tables.latest(spark)
    changed = touched is not None and not touched.where(F.col("snapshot_id") == F.lit(chosen)).isEmpty()
    unpublished = chosen is None and not latest.exists()
    if (unpublished or latest.label() == str(chosen)) and not changed:
        return
    responses = tables.responses(spark).read().where(F.col("snapshot_id") == F.lit(chosen))
    rows = snapshots.current_state_rows(snapshots.flatten(responses))
    latest.replace(rows, label=str(chosen))


def stream_current_state(responses: DataFrame, tables: CurrentStateTables, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the current state equal to the newest complete, valid snapshot as responses stream in.

    Responses are stored per snapshot; validity is recomputed for the snapshots a batch touched,
    judging each snapshot as a whole however it was split across batches.
    """
    spark = responses.sparkSession

    def handle(batch: DataFrame, _batch_id: int) -> None:
        response_table = tables.responses(spark)
        response_table.upsert(snapshots.distinct_responses(batch).select("snapshot_id", "position", "received_at", "response"))
        touched = batch.select("snapshot_id").distinct()
        stored = response_table.read().join(touched, "snapshot_id", "left_semi")
        tables.validity(spark).upsert(snapshots.snapshot_validity(stored))
        publish_newest_sealed(spark, tables, touched=touched)

    return start_batches(responses, handle, checkpoint, available_now=available_now)


def current_state(spark: SparkSession, tables: CurrentStateTables) -> DataFrame:
    """The published current state (no rows before any snapshot was published)."""
    latest = tables.latest(spark)
    if not latest.exists():
        empty = spark.createDataFrame([], SCHEMAS["snapshot_responses"])
        return snapshots.current_state_rows(snapshots.flatten(empty))
    return latest.read()
