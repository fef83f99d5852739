"""Keyed history of readings: the last write per (dam, date), and what earlier writes it replaced.

A readings log holds every write; the current history keeps, per (dam_id, date), the write with
the greatest (snapshot_id, position). A later write replaces all four measures, NULLs included,
and values are never merged from older writes.

Plans: resolving the last write is one aggregation on (dam_id, date) with a map-side partial
``max_by``. The key includes the date, so a dam holding a large share of the rows still spreads
over many tasks; exact copies of a write collapse in the partial aggregate before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwater.spec import DEFAULT_SPEC, ReadingSpec

# Writes that one task resolves at a time, about 200 bytes each in memory.
ROWS_PER_TASK = 1_000_000


def last_write_per_key(
    readings: DataFrame,
    spec: ReadingSpec = DEFAULT_SPEC,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per (key, date): the measures of the write with the greatest write order.

    ``carry`` names further columns to take from the winning write (for example ``snapshot_id``
    or ``loaded_at``).
    """
    keys = [spec.key, spec.date]
    taken = list(spec.measures) + [c for c in carry if c not in spec.measures]
    winner = F.max_by(F.struct(*taken), F.struct(*spec.write_order)).alias("w")
    return readings.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"w.{c}").alias(c) for c in taken])


def current_history(readings: DataFrame, spec: ReadingSpec = DEFAULT_SPEC, since=None) -> DataFrame:
    """The current history, optionally only dates on or after ``since``.

    The date filter is applied before the aggregation: every write of a key shares its date, so
    filtering first is exact, and it reaches the Parquet scan as a pushed filter.
    """
    if since is not None:
        readings = readings.where(F.col(spec.date) >= F.lit(since))
    return last_write_per_key(readings, spec)


def measures_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when two measure tuples are equal, NULL equal to NULL."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def dealt_by(rows: DataFrame, keys: Sequence[str], log: DataFrame) -> DataFrame:
    """``rows`` hash-partitioned on ``keys``, in more partitions if they come from a large ``log``."""
    parts = -(-log.count() // ROWS_PER_TASK)
    few = parts <= log.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(*keys) if few else rows.repartition(parts, *keys)


def distinct_writes(readings: DataFrame, spec: ReadingSpec = DEFAULT_SPEC, by_key: bool = False) -> DataFrame:
    """The log with exact copies of a write counted once (writes are identified by write order).

    With ``by_key`` the rows are first hash-partitioned on (dam, date); the de-duplication and any
    later per-key window then share that one shuffle. A large log gets more partitions, so that the
    memory of a task does not grow with it.
    """
    if by_key:
        keys = [spec.key, spec.date]
        return dealt_by(readings, keys, readings).dropDuplicates(keys + list(spec.write_order))
    return readings.dropDuplicates(list(spec.write_order))


def superseded_writes(readings: DataFrame, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Every write that a later write to the same (dam, date) replaced, with its winner.

    ``changed`` tells whether any measure differs from the winning write (NULL equals NULL).
    One shuffle on (dam, date); each group holds the writes of one day of one dam.
    """
    keys = [spec.key, spec.date]
    order = list(spec.write_order)
    by_key = Window.partitionBy(*keys)
    winner = F.max(F.struct(*order, *spec.measures)).over(by_key)
    writes = distinct_writes(readings, spec, by_key=True).select(*keys, *order, *spec.measures)
    return (
        writes.withColumn("winner", winner)
        .where(F.struct(*order) != F.struct(*[F.col(f"winner.{c}") for c in order]))
        .select(
            *keys,
            *order,
            F.col("winner.snapshot_id").alias("winner_snapshot_id"),
            F.col("winner.position").alias("winner_position"),
            (~measures_equal([F.col(m) for m in spec.measures],
                             [F.col(f"winner.{m}") for m in spec.measures])).alias("changed"),
        )
    )


def corrected_dates(readings: DataFrame, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Per dam, the dates whose writes carry two or more distinct measure tuples.

    Grouping treats NULL measures as equal. Each step is an aggregation with a partial combine:
    per (dam, date, tuple), per (dam, date), per dam.
    """
    keys = [spec.key, spec.date]
    per_tuple = distinct_writes(readings, spec, by_key=True).groupBy(*keys, *spec.measures).agg(F.count("*").alias("n"))
    per_date = (
        per_tuple.groupBy(*keys)
        .agg(F.count("*").alias("tuples"), F.sum("n").alias("writes"))
        .where(F.col("tuples") >= 2)
    )
    return per_date.groupBy(spec.key).agg(
        F.count("*").alias("corrected_dates"), F.sum("writes").cast("bigint").alias("writes")
    )


def replay_growth(readings: DataFrame, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Replay the log snapshot by snapshot: per snapshot, keys after it, keys it added, keys it changed.

    Each snapshot's net write per key is its last write; a key is new when no earlier snapshot
    wrote it, and changed when its tuple differs from the one left by the earlier snapshots.
    One shuffle on (dam, date) serves both the per-snapshot net write and the per-key window; the
    running total runs over the per-snapshot summary, one row per collection snapshot.
    """
    keys = [spec.key, spec.date]
    net = (
        readings.repartition(*keys)
        .groupBy(*keys, "snapshot_id")
        .agg(F.max_by(F.struct(*spec.measures), F.col("position")).alias("t"))
    )
    by_key = Window.partitionBy(*keys).orderBy("snapshot_id")
    previous = F.lag("t").over(by_key)
    steps = net.select(
        "snapshot_id",
        previous.isNull().alias("is_new"),
        (previous.isNotNull() & ~measures_equal(
            [F.col(f"t.{m}") for m in spec.measures],
            [previous.getField(m) for m in spec.measures])).alias("is_changed"),
    )
    per_snapshot = steps.groupBy("snapshot_id").agg(
        F.count_if("is_new").alias("new_keys"), F.count_if("is_changed").alias("changed_keys")
    )
    running = Window.orderBy("snapshot_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_snapshot.select(
        "snapshot_id",
        F.sum("new_keys").over(running).cast("bigint").alias("keys_after"),
        "new_keys",
        "changed_keys",
    )
