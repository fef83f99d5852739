"""The whole chain from raw fetch attempts to stored analyses, for all new collection runs together.

Runs are resolved and landed together, each as its own snapshot file, and loaded in the order of their
first requests. Each day of a run is analysed as after the last run of that day: the last day from the
loaded history, the days before it in one pass over the writes with the time that each of them counted.
So the number of steps does not depend on the number of runs. The runs are listed as finished last of all, so
a repeated job leaves finished runs alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwater.functions.dates import utc_day
from headwater.operators.fetch import snapshot_members
from headwater.plans.collect import write_fetch_log, write_snapshot_files
from headwater.plans.load import LOAD_ORDER, LoadTables, load_objects, replace_in_turn
from headwater.plans.refresh import AverageTables, refresh_averages, summarise_days
from headwater.plans.store import path_exists
from headwater.spec import MEASURES

RUN_IDS = "run_id bigint"


def _listed(runs: DataFrame, path: str) -> DataFrame:
    """Those of ``runs`` that the list at ``path`` holds."""
    spark = runs.sparkSession
    return runs.join(spark.read.schema(RUN_IDS).parquet(path), "run_id", "left_semi") if path_exists(spark, path) else runs.limit(0)


def collect_load_analyse(attempts: DataFrame, catalog: DataFrame, root: str) -> tuple[LoadTables, AverageTables]:
    """Take every run that is not finished yet through landing, loading and analysis.

    A run without a success, or whose snapshot is not sound, changes neither history nor analyses; the
    quarantine of the load tables lists it with the reason. The loaded runs come to the driver, one small
    row per collection.
    """
    spark = attempts.sparkSession
    loads, analyses, finished = LoadTables(f"{root}/load"), AverageTables(f"{root}/analysis"), f"{root}/finished_runs"
    # Days before the last are analysed before the history changes. A job that was cut off afterwards must not
    # analyse them again, from a history that already holds later runs.
    analysed = f"{root}/analysed_runs"
    started = attempts.groupBy("run_id").agg(F.min("requested_at").alias("landed_at"))
    path = F.format_string("run_id=%020d", "run_id").alias("path")
    pending = f"{root}/pending_runs/{uuid.uuid4().hex}"
    started.join(_listed(started, finished), "run_id", "left_anti").select(
        "run_id", "landed_at", path, utc_day(F.col("landed_at")).alias("day")
    ).coalesce(1).write.parquet(pending)
    runs = spark.read.parquet(pending)
    if runs.isEmpty():
        return loads, analyses

    log = write_fetch_log(attempts.join(runs, "run_id", "left_semi"), root)
    files = spark.read.text(write_snapshot_files(snapshot_members(log), root, runs), wholetext=True)
    landed = files.withColumn("run_id", F.col("run_id").cast("bigint")).join(runs, "run_id").select(
        "path", "landed_at", F.col("value").cast("binary").alias("content")
    )
    days = []

    def analyse_earlier_days(writes: DataFrame, loaded: DataFrame) -> None:
        loaded = runs.join(loaded.select("path"), "path", "left_semi")
        found = loaded.select(F.unix_micros("landed_at"), "path", "day").collect()
        days.extend(sorted({day for _, _, day in found}))
        done = {r["path"] for r in _listed(loaded, analysed).collect()}
        earlier = sorted({day for _, path, day in found if path not in done} - {days[-1]})
        if earlier:
            columns = ["dam_id", "date", *MEASURES, *LOAD_ORDER]
            known = writes.join(runs.select("path", F.col("day").alias("loaded_on")), "path").select(*columns, "loaded_on")
            store = loads.history(spark)
            if store.exists():
                before = store.read().join(loaded.select("path"), "path", "left_anti")
                known = known.unionByName(before.select(*columns, F.lit(earlier[0]).alias("loaded_on")))
            summarise_days(known, LOAD_ORDER, catalog, earlier, analyses)
            loaded.where(F.col("day").isin(earlier)).select("run_id").write.mode("append").parquet(analysed)
        replace_in_turn(writes, sorted((at, path) for at, path, _ in found)[:-1], loads)

    def analyse_last_day(writes: DataFrame) -> None:
        refresh_averages(loads.history(spark), writes, catalog, days[-1], analyses, all_dams=True)

    load_objects(landed, loads, after_load=analyse_last_day, before_load=analyse_earlier_days)
    runs.select("run_id").write.mode("append").parquet(finished)
    return loads, analyses
