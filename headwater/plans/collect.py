"""A collection run end to end: fetch log, snapshot members, snapshot files and completeness.

Fetching is a side effect, so the per-dam fetch log is derived and written once per run; the
snapshot, its file and the completeness report are all read from that written log, so retried
tasks or later actions never call the API or re-derive outcomes again.

Each run's snapshot is written as one JSON array file under a folder unique to this write and
that run (``.../run_id=<id>/``): the array holds the successful bodies, unchanged, in fetch order. A file
is written row by row, so no row ever holds a whole run. No earlier snapshot file is ever overwritten.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwater.functions import json_values
from headwater.operators.fetch import completeness, fetch_log, null_catalog_keys, snapshot_members
from headwater.sources.api import fetch_latest

log = logging.getLogger(__name__)


@dataclass
class CollectionOutcome:
    fetch_log: DataFrame
    snapshot: DataFrame
    snapshot_root: str
    report: DataFrame


def write_fetch_log(attempts: DataFrame, root: str, keep_body: bool = True) -> DataFrame:
    """Derive the per-(run, dam) fetch log and write it once; returns the written log."""
    path = f"{root.rstrip('/')}/fetch_log/{uuid.uuid4().hex}"
    fetch_log(attempts, keep_body=keep_body).write.mode("errorifexists").parquet(path)
    return attempts.sparkSession.read.parquet(path)


def write_arrays(elements: DataFrame, arrays: DataFrame, name: str, path: str) -> None:
    """Write one file with one JSON array for each row of ``arrays``, in folders ``{name}=<value>``.

    ``elements`` has ``name, position, body``: the JSON texts that the arrays hold, in order. Each file is
    written by one task, which passes its rows on one at a time.
    """
    edge = lambda at, text: arrays.select(name, F.lit(at).cast("long").alias("position"), F.lit(text).alias("value"))
    follows = F.when(F.col("position") > 0, ",").otherwise("")
    lines = elements.select(name, F.col("position").cast("long").alias("position"), F.concat(follows, "body").alias("value"))
    rows = lines.unionByName(edge(-1, "[")).unionByName(edge((1 << 63) - 1, "]"))
    in_order = rows.repartition(name).sortWithinPartitions(name, "position").select(name, "value")
    in_order.write.mode("errorifexists").partitionBy(name).text(path)


def write_snapshot_files(members: DataFrame, root: str, runs: DataFrame | None = None) -> str:
    """Write one JSON array file per run under a new folder; returns the folder.

    ``members`` are the ``snapshot_members``; ``runs`` (by default those with members) get a file each.
    """
    path = f"{root.rstrip('/')}/snapshots/{uuid.uuid4().hex}"
    runs = members.select("run_id").distinct() if runs is None else runs.select("run_id")
    write_arrays(members.select("run_id", "position", "body"), runs, "run_id", path)
    return path


def read_snapshot_files(spark, path: str) -> DataFrame:
    """Read snapshot files back: per run, the parsed array's length and each element's first dam id."""
    files = spark.read.text(path, wholetext=True)
    parsed = files.select(F.col("run_id").cast("bigint").alias("run_id"), json_values.elements(F.col("value")).alias("elements"))
    elements = F.col("elements")
    return parsed.select(
        "run_id",
        F.size(elements).cast("int").alias("elements"),
        F.transform(elements, lambda e: F.try_variant_get(e, "$.dams[0].dam_id", "string")).alias("first_dam_ids"),
    )


def run_collection(attempts: DataFrame, catalog: DataFrame, root: str) -> CollectionOutcome:
    """Derive and store a collection run from its attempts; report completeness per run.

    Catalog rows without a key are never fetched; they count against every run's total.
    """
    written = write_fetch_log(attempts.where(F.col("dam_id").isNotNull()), root)
    members = snapshot_members(written)
    snapshot_root = write_snapshot_files(members, root)
    path = f"{root.rstrip('/')}/completeness/{uuid.uuid4().hex}"
    completeness(written, null_catalog_keys(catalog)).write.mode("errorifexists").parquet(path)
    report = written.sparkSession.read.parquet(path)
    incomplete = report.where(~F.col("complete")).count()
    if incomplete:
        log.warning("%s collection runs are incomplete; %s lists them", incomplete, path)
    return CollectionOutcome(written, members, snapshot_root, report)


def collect_live(catalog: DataFrame, transport, run_id: int, root: str, **fetch_options) -> CollectionOutcome:
    """Fetch every catalog key once, write the attempt log, then derive the run from that log.

    The API is called only while the attempt log is written; everything after reads the written
    log, so later actions and task retries downstream never call the API again.
    """
    path = f"{root.rstrip('/')}/attempts/{uuid.uuid4().hex}"
    fetch_latest(catalog, transport, run_id, **fetch_options).write.mode("errorifexists").parquet(path)
    attempts = catalog.sparkSession.read.parquet(path)
    return run_collection(attempts, catalog, root)
