"""Finish collection runs that were cut off, asking only for what is still unsettled.

The attempts of a run are kept in a log of their own. Each pass makes the next request of every key that
no stored attempt settles, one block of keys after another, and adds the answers of a block to the log
as soon as they are in. A job that stops again goes on from that log and repeats no stored request.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headwater.operators.fetch import MAX_ATTEMPTS, attempt_verdict
from headwater.plans.store import path_exists

RUN_KEY = ("run_id", "dam_id")


def attempts_read(log: DataFrame) -> DataFrame:
    """The attempts that count, up to the one that settles a key, each with its ``verdict``.

    ``log`` has the columns of the attempt log and ``resumed``. Attempts are read in order, at most three of
    each key; copies of an attempt count once. Response texts stay out of the shuffle.
    """
    verdict = attempt_verdict(F.col("status"), F.col("body")).alias("verdict")
    attempts = log.select(*RUN_KEY, "attempt", "attempt_id", "resumed", verdict)
    attempts = attempts.groupBy(*RUN_KEY, "attempt_id").agg(
        F.min("attempt").alias("attempt"), F.min("verdict").alias("verdict"), F.bool_and("resumed").alias("resumed")
    )
    in_order = Window.partitionBy(*RUN_KEY).orderBy("attempt", "attempt_id")
    settled = F.max("verdict").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).isNotNull()
    numbered = attempts.withColumn("number", F.row_number().over(in_order)).withColumn("late", settled)
    return numbered.where(~F.col("late") & (F.col("number") <= MAX_ATTEMPTS)).drop("late", "number")


def run_outcomes(log: DataFrame) -> DataFrame:
    """Per run and dam: the outcome, and how many of the attempts read were ``stored`` and ``requested``."""
    return attempts_read(log).groupBy(*RUN_KEY).agg(
        F.coalesce(F.max("verdict"), F.lit("exhausted")).alias("outcome"),
        F.count_if(~F.col("resumed")).cast("int").alias("stored"),
        F.count_if("resumed").cast("int").alias("requested"),
    )


def unsettled(log: DataFrame, keys: DataFrame) -> DataFrame:
    """The keys that need another request, with the number of attempts ``made`` and of those ``requested``."""
    read = attempts_read(log).groupBy(*RUN_KEY).agg(
        F.max("verdict").alias("verdict"), F.count("*").alias("made"), F.count_if("resumed").alias("requested")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("made", "requested")]
    open_keys = keys.join(read, list(RUN_KEY), "left").where(F.col("verdict").isNull())
    return open_keys.select(*RUN_KEY, *counts).where(F.col("made") < MAX_ATTEMPTS)


def resume_runs(stored: DataFrame, keys: DataFrame, ask: Callable[[DataFrame], DataFrame], path: str,
                blocks: int = 1, pause: Callable[[], None] | None = None) -> DataFrame:
    """Settle all ``keys`` (run_id, dam_id) and return the attempt log of their runs, kept at ``path``.

    ``stored`` are the attempts made before the cut; they are only used if ``path`` holds no log yet.
    ``ask`` makes one request for each key it is given and returns the attempts. ``blocks`` sets how many
    parts of a pass are stored on their own, and ``pause`` is called between passes.
    """
    spark = stored.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        stored.withColumn("resumed", F.lit(False)).write.mode("overwrite").parquet(path)
    schema = T.StructType([*stored.schema.fields, T.StructField("resumed", T.BooleanType())])
    log = lambda: spark.read.schema(schema).parquet(path)
    for number in range(MAX_ATTEMPTS):
        # The passes read the log as it stood when they began.
        pending = unsettled(log(), keys).checkpoint()
        if pending.isEmpty():
            break
        if number and pause is not None:
            pause()
        for block in range(blocks):
            part = pending.where(F.pmod(F.xxhash64(*RUN_KEY), F.lit(blocks)) == block)
            answers = ask(part).select(*stored.columns).withColumn("resumed", F.lit(True))
            answers.write.mode("append").parquet(path)
    return log()


def cut_off(attempts: DataFrame, seconds: int = 60) -> tuple[DataFrame, DataFrame]:
    """The attempts of each run's first ``seconds``, that instant included, and those after them."""
    started = attempts.groupBy("run_id").agg(F.min("requested_at").alias("started"))
    timed = attempts.join(started, "run_id")
    within = F.unix_micros("requested_at") - F.unix_micros("started") <= seconds * 1_000_000
    return timed.where(within).select(attempts.columns), timed.where(~within).select(attempts.columns)


def recorded_answers(later: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """An ``ask`` that replays recorded attempts: each request gets the key's next one in order."""
    in_order = Window.partitionBy(*RUN_KEY).orderBy("attempt", "attempt_id")
    numbered = later.dropDuplicates(["attempt_id"]).withColumn("number", F.row_number().over(in_order))

    def ask(pending: DataFrame) -> DataFrame:
        next_one = pending.select(*RUN_KEY, (F.col("requested") + 1).alias("number"))
        return numbered.join(next_one, [*RUN_KEY, "number"], "left_semi")

    return ask
