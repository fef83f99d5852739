"""Collection runs: from raw HTTP attempts to a per-dam fetch log, snapshots and completeness.

Retry rules for one (run, dam): attempts are read in attempt order, at most three, and the first
deciding one settles the outcome.

* 200 with a JSON body other than ``{}``, ``[]``, ``null``, ``false``, ``0``, ``""`` -> ``ok``
* 200 with one of those empty values -> ``empty``
* 422 -> ``invalid_key``; any other status except 200, 204 and 408 -> ``http_error``
* 204, 408, a network error (NULL status) and a 200 whose body is not JSON -> retry
* no deciding attempt -> ``exhausted``

The attempt log is delivered at least once, so a row may appear twice; every aggregate below is
a least/greatest/set over attempts, which copies cannot change, so no de-duplication pass is
needed before the map-side partial aggregation on (run_id, dam_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwater.functions import json_values as J
from headwater.functions.urls import resources_path
from headwater.operators.ordering import positions_within
from headwater.spec import MEASURES

MAX_ATTEMPTS = 3
# Seconds the collector waits before retrying a key.
RETRY_DELAY_SECONDS = 5
RETRY_STATUSES = (204, 408)


def attempt_verdict(status: Column, body: Column) -> Column:
    """The outcome one attempt decides, or NULL when the rules say to retry."""
    parsed = J.parse(body)
    return (
        F.when(status.isNull() | status.isin(*RETRY_STATUSES), F.lit(None).cast("string"))
        .when((status == 200) & parsed.isNull(), F.lit(None).cast("string"))
        .when(status == 200, F.when(J.is_empty_value(parsed), F.lit("empty")).otherwise(F.lit("ok")))
        .when(status == 422, F.lit("invalid_key"))
        .otherwise(F.lit("http_error"))
    )


def fetch_log(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS, keep_body: bool = True) -> DataFrame:
    """One row per (run_id, dam_id) of the attempts: the fetch outcome under the retry rules.

    Columns: run_id, dam_id, outcome, attempts (attempts read), status (last read status),
    first_requested_at (of the first attempt), body (of the deciding attempt; NULL without
    ``keep_body``, which keeps aggregation buffers and streaming state free of response texts).
    """
    read = F.col("attempt") <= max_attempts
    verdict = attempt_verdict(F.col("status"), F.col("body"))
    body = F.col("body") if keep_body else F.lit(None).cast("string").alias("body")
    deciding = F.when(read & verdict.isNotNull(), F.struct("attempt", verdict.alias("verdict"), "status", body))
    rolled = attempts.groupBy("run_id", "dam_id").agg(
        F.min(deciding).alias("decided"),
        F.max(F.when(read, F.struct("attempt", "status"))).alias("last_read"),
        F.collect_set(F.when(read, F.col("attempt"))).alias("read_numbers"),
        F.min(F.struct("attempt", "requested_at")).getField("requested_at").alias("first_requested_at"),
    )
    decided = F.col("decided")
    read_up_to_decision = F.size(F.filter("read_numbers", lambda n: n <= decided.getField("attempt")))
    return rolled.select(
        "run_id",
        "dam_id",
        F.coalesce(decided.getField("verdict"), F.lit("exhausted")).alias("outcome"),
        F.when(decided.isNotNull(), read_up_to_decision).otherwise(F.size("read_numbers")).cast("int").alias("attempts"),
        F.when(decided.isNotNull(), decided.getField("status")).otherwise(F.col("last_read.status")).alias("status"),
        "first_requested_at",
        decided.getField("body").alias("body"),
    )


def completeness(log: DataFrame, null_keys: int) -> DataFrame:
    """Per run: keys attempted, never-fetched NULL catalog keys, total, successes and completeness."""
    return log.groupBy("run_id").agg(
        F.count("*").alias("attempted"), F.count_if(F.col("outcome") == "ok").alias("ok")
    ).select(
        "run_id",
        "attempted",
        F.lit(null_keys).cast("bigint").alias("null_keys"),
        (F.col("attempted") + F.lit(null_keys)).cast("bigint").alias("total"),
        "ok",
        (F.col("ok") == F.col("attempted") + F.lit(null_keys)).alias("complete"),
    )


def null_catalog_keys(catalog: DataFrame) -> int:
    """Catalog rows without a key; they are never fetched but count against every run."""
    return catalog.where(F.col("dam_id").isNull()).count()


def snapshot_members(log: DataFrame) -> DataFrame:
    """Per run, its ok dams with their 0-based place in fetch order (first request, then id).

    Positions are computed without sorting a whole run in one task (``positions_within``), so a
    run holding a large share of the attempts still spreads over many tasks.
    """
    ok = log.where(F.col("outcome") == "ok")
    placed = positions_within(ok, ["run_id"], "first_requested_at", ["dam_id"])
    return placed.select("run_id", "position", "dam_id", "attempts", "body")


def gather(log: DataFrame) -> DataFrame:
    """Per run with a success: its successful bodies in fetch order, and their number.

    The array is the run's snapshot itself, one element per successful catalog key; it is built
    with a partial ``collect_list`` and sorted by (first request, id) once merged.
    """
    ok = log.where(F.col("outcome") == "ok")
    gathered = ok.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("first_requested_at", "dam_id", "body"))).alias("items")
    )
    return gathered.select(
        "run_id",
        F.size("items").cast("int").alias("n"),
        F.transform("items", lambda i: i.getField("body")).alias("bodies"),
    )


def sleep_budget(attempts: DataFrame) -> DataFrame:
    """Per run, the waiting the retry rules impose, in total and for its slowest dam.

    A 204 or 408 waits the delay, even after the last attempt; a network error or a 200 with a
    body that is not JSON waits it unless it was the last allowed attempt.
    """
    status = F.col("status")
    unparsed_or_network = status.isNull() | ((status == 200) & J.parse(F.col("body")).isNull())
    wait = (
        F.when(status.isin(*RETRY_STATUSES), RETRY_DELAY_SECONDS)
        .when(unparsed_or_network & (F.col("attempt") != MAX_ATTEMPTS), RETRY_DELAY_SECONDS)
        .otherwise(0)
    )
    per_attempt = (
        attempts.repartition("run_id", "dam_id")
        .select("run_id", "dam_id", "attempt_id", wait.alias("wait"))
        .dropDuplicates(["run_id", "dam_id", "attempt_id"])
    )
    per_dam = per_attempt.groupBy("run_id", "dam_id").agg(F.sum("wait").alias("wait"))
    return per_dam.groupBy("run_id").agg(
        F.sum("wait").cast("bigint").alias("sleep_seconds"), F.max("wait").cast("bigint").alias("worst_dam_seconds")
    )


def status_summary(attempts: DataFrame) -> DataFrame:
    """Per (status, attempt number): attempts, distinct (run, dam) pairs and distinct runs."""
    return attempts.groupBy("status", "attempt").agg(
        F.count_distinct("attempt_id").alias("attempts"),
        F.count_distinct("run_id", "dam_id").alias("dams"),
        F.count_distinct("run_id").alias("runs"),
    )


def run_timings(attempts: DataFrame) -> DataFrame:
    """Per run: first and last request, whole seconds between them, attempts, retries, network errors.

    Copies collapse in a first aggregation on (run_id, attempt_id), which spreads a large run
    over many tasks; the per-run step then only merges partial counts.
    """
    per_attempt = attempts.groupBy("run_id", "attempt_id").agg(
        F.max("attempt").alias("attempt"),
        F.max(F.col("status").isNull().cast("int")).alias("network_error"),
        F.min("requested_at").alias("requested_at"),
    )
    per_run = per_attempt.groupBy("run_id").agg(
        F.min("requested_at").alias("started"),
        F.max("requested_at").alias("finished"),
        F.count("*").alias("attempts"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.sum("network_error").cast("bigint").alias("network_errors"),
    )
    seconds = F.floor((F.unix_micros("finished") - F.unix_micros("started")) / F.lit(1_000_000)).cast("bigint")
    return per_run.select("run_id", "started", "finished", seconds.alias("seconds"), "attempts", "retries", "network_errors")


def _json_number(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def body_readings(attempts: DataFrame) -> DataFrame:
    """Readings inside successful bodies, as a loader would see them: one row per resource object.

    Only status-200 attempts whose body parses to an object with a ``dams`` array are read;
    non-object dams and resources give no rows. Measures that are not JSON numbers are NULL.
    Bodies are parsed and flattened where they are read; copies of an attempt are dropped
    afterwards on (attempt, dam, resource), so the shuffle carries small resource rows, not bodies.
    """
    ok = attempts.where(F.col("status") == 200)
    parsed = ok.select("run_id", "attempt_id", J.parse(F.col("body")).alias("v"))
    dams = parsed.select(
        "run_id", "attempt_id",
        F.posexplode(F.try_variant_get("v", "$.dams", "array<variant>")).alias("dam_index", "d"),
    ).where(J.is_object(F.col("d")))
    resources = dams.select(
        "run_id", "attempt_id", "dam_index",
        F.try_variant_get("d", "$.dam_id", "string").alias("dam_id"),
        F.posexplode(F.try_variant_get("d", "$.resources", "array<variant>")).alias("resource_index", "r"),
    ).where(J.is_object(F.col("r")))
    rows = resources.select(
        "run_id",
        "attempt_id",
        F.col("dam_index").cast("int").alias("dam_index"),
        F.col("resource_index").cast("int").alias("resource_index"),
        "dam_id",
        F.try_variant_get("r", "$.date", "string").alias("date"),
        *[_json_number(J.field(F.col("r"), f"$.{m}")).alias(m) for m in MEASURES],
    )
    return rows.dropDuplicates(["attempt_id", "dam_index", "resource_index"])


def request_paths(catalog: DataFrame) -> DataFrame:
    """The request path of every distinct non-NULL catalog key."""
    keys = catalog.where(F.col("dam_id").isNotNull()).select("dam_id").distinct()
    return keys.select("dam_id", resources_path(F.col("dam_id")).alias("path"))


def retry_effectiveness(log: DataFrame) -> DataFrame:
    """Per run and number of attempts used: keys settled at that attempt, and how many succeeded.

    Shows how much each further attempt recovers, to tune the retry count and delay.
    """
    return log.groupBy("run_id", "attempts").agg(
        F.count("*").alias("keys"),
        F.count_if(F.col("outcome") == "ok").alias("ok"),
        F.count_if(F.col("outcome") == "exhausted").alias("exhausted"),
    )


def stale_keys(attempts: DataFrame, catalog: DataFrame, last_runs: int = 3) -> DataFrame:
    """Catalog keys without a successful fetch in any of the last ``last_runs`` collection runs.

    Runs are ordered by their first request (ties by run id). A key absent from a run counts as
    not fetched there. Columns: dam_id, runs_checked, last_outcome (outcome in the most recent
    run, NULL if the key was not attempted). Ranking runs uses one row per run; attempts are cut
    to the recent runs before the fetch log is resolved, so only those runs are aggregated. The
    number of runs checked (at most ``last_runs``) comes back to the driver as one value.
    """
    runs = attempts.groupBy("run_id").agg(F.min("requested_at").alias("started"))
    newest_first = Window.orderBy(F.desc("started"), F.desc("run_id"))
    recent = runs.withColumn("rank", F.row_number().over(newest_first)).where(F.col("rank") <= last_runs)
    checked = recent.count()
    recent_attempts = attempts.join(recent.select("run_id"), "run_id", "left_semi")
    log = fetch_log(recent_attempts, keep_body=False).join(recent, "run_id")
    per_key = log.groupBy("dam_id").agg(
        F.count_if(F.col("outcome") == "ok").alias("ok_runs"),
        F.min_by("outcome", "rank").alias("newest_outcome"),
        F.min("rank").alias("newest_rank"),
    )
    keys = catalog.where(F.col("dam_id").isNotNull()).select("dam_id").distinct()
    return (
        keys.join(per_key, "dam_id", "left")
        .where(F.coalesce(F.col("ok_runs"), F.lit(0)) == 0)
        .select(
            "dam_id",
            F.lit(checked).cast("bigint").alias("runs_checked"),
            F.when(F.col("newest_rank") == 1, F.col("newest_outcome")).alias("last_outcome"),
        )
    )
