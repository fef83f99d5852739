"""Planning figures from the current history: worst droughts, monthly accounts and a seasonal outlook.

A dam has at most one history row per day, so each dam's window is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwater.functions.dates import as_date
from headwater.operators.history import last_write_per_key
from headwater.spec import MEASURES

SEASONS = 20
OUTLOOK_DAYS = 90


def _history(readings: DataFrame, as_of) -> DataFrame:
    """The current history up to ``as_of``."""
    return last_write_per_key(readings.where(F.col("date") <= F.lit(as_date(as_of))))


def worst_drawdowns(readings: DataFrame, as_of) -> DataFrame:
    """Each dam's greatest fall in storage: from which peak to which trough, and when it had recovered.

    Of equal falls the earliest trough counts, and of equal peaks before it the latest.
    """
    volumes = _history(readings, as_of).where("storage_volume IS NOT NULL").select("dam_id", "date", F.col("storage_volume").alias("volume"))
    by_dam = Window.partitionBy("dam_id")
    earlier = by_dam.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    falls = volumes.withColumn("peak", F.max(F.struct("volume", "date")).over(earlier)).withColumn("fall", F.col("peak.volume") - F.col("volume"))
    # A negative day number puts the earliest trough first.
    rank = F.struct("fall", (-F.unix_date("date")).alias("day"))
    worst = F.max_by(F.struct("fall", "peak", "date", "volume"), rank).over(by_dam)
    recovered = F.min(F.when((F.col("date") > F.col("worst.date")) & (F.col("volume") >= F.col("worst.peak.volume")), F.col("date")))
    per_dam = falls.withColumn("worst", worst).groupBy("dam_id").agg(F.first("worst").alias("w"), recovered.alias("recovered_date"))
    return per_dam.where("w.fall > 0").select(
        "dam_id", F.col("w.peak.date").alias("peak_date"), F.col("w.date").alias("trough_date"), "recovered_date",
        F.col("w.peak.volume").alias("peak_volume"), F.col("w.volume").alias("trough_volume"), "w.fall",
    )


def monthly_accounts(readings: DataFrame, as_of) -> DataFrame:
    """Per dam and month: opening and closing storage, inflow, release and what these leave unexplained.

    Days without a reading count as average ones of their month.
    """
    rows = _history(readings, as_of).withColumn("month", F.trunc("date", "month"))
    days = F.dayofmonth(F.last_day("month"))
    total = lambda m: (F.try_divide(F.sum(m).cast("double"), F.count(m)) * F.first(days)).alias(m)
    last_volume = F.max(F.when(F.col("storage_volume").isNotNull(), F.struct("date", "storage_volume")))["storage_volume"]
    months = rows.groupBy("dam_id", "month").agg(last_volume.alias("volume"), total("storage_inflow"), total("storage_release"))
    in_order = Window.partitionBy("dam_id").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closed = months.withColumn("closing", F.last("volume", ignorenulls=True).over(so_far))
    accounts = closed.select(
        "dam_id", "month", F.lag("closing").over(in_order).alias("opening"), "closing",
        F.col("storage_inflow").alias("inflow"), F.col("storage_release").alias("release"),
    )
    stored = (F.col("closing") - F.col("opening")).cast("double")
    return accounts.withColumn("unexplained", stored - (F.col("inflow") - F.col("release")))


def seasonal_outlook(readings: DataFrame, as_of) -> DataFrame:
    """Each dam's percentage full, and what it may be after 90 days if it changes as in earlier years."""
    as_of = as_date(as_of)
    levels = _history(readings, as_of).where("percentage_full IS NOT NULL").select("dam_id", "date", "percentage_full")
    starts = [as_of - dt.timedelta(days=365 * k) for k in range(SEASONS + 1)]
    probe = lambda season, edge, day: F.struct(F.lit(season).alias("season"), F.lit(edge).alias("edge"), F.lit(day).alias("date"))
    probes = [probe(k, "start", day) for k, day in enumerate(starts)]
    probes += [probe(k, "end", day + dt.timedelta(days=OUTLOOK_DAYS)) for k, day in enumerate(starts) if k]
    asked = levels.select("dam_id").distinct().select("dam_id", F.explode(F.array(*probes)).alias("p")).select("dam_id", "p.*")
    in_order = Window.partitionBy("dam_id").orderBy("date", F.col("season").isNotNull())
    newest = F.last(F.when(F.col("season").isNull(), F.struct("date", "percentage_full")), ignorenulls=True)
    known = newest.over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("level")
    answers = levels.unionByName(asked, allowMissingColumns=True).select("dam_id", "date", "season", "edge", known).where("season IS NOT NULL")
    at = lambda edge, value: F.max(F.when(F.col("edge") == edge, value))
    seasons = answers.groupBy("dam_id", "season").agg(
        at("start", F.col("date")).alias("start"), at("start", F.col("level")).alias("before"), at("end", F.col("level")).alias("after")
    )
    change = F.when(F.col("after.date") > F.col("start"), F.col("after.percentage_full") - F.col("before.percentage_full"))
    per_dam = seasons.groupBy("dam_id").agg(
        F.max(F.when(F.col("season") == 0, F.col("before.percentage_full"))).alias("percentage_full"),
        F.sort_array(F.collect_list(change)).alias("changes"),
    )
    count = F.size("changes")
    place = lambda k: F.get("changes", F.floor(k).cast("int"))
    after = lambda value: F.greatest(F.col("percentage_full") + value, F.lit(0)).cast("decimal(20,4)")

    def bounded(value: Column) -> Column:
        return F.when(count > 0, after(value))

    return per_dam.where("percentage_full IS NOT NULL").select(
        "dam_id", "percentage_full", count.cast("int").alias("seasons"),
        bounded(place(F.lit(0))).alias("low"),
        bounded((place((count - 1) / 2) + place(count / 2)) / 2).alias("middle"),
        bounded(place(count - 1)).alias("high"),
    )


def withdrawn_writes(readings: DataFrame, faulty: DataFrame) -> DataFrame:
    """What becomes of every dam and date whose current write came from a faulty snapshot.

    ``faulty`` lists ``snapshot_id``. The last write of a sound snapshot takes over, NULLs included; without
    one the date is removed.
    """
    marked = readings.join(faulty.select("snapshot_id", F.lit(True).alias("faulty")), "snapshot_id", "left")
    order, sound = F.struct("snapshot_id", "position"), F.col("faulty").isNull()
    write = F.struct("snapshot_id", "position", *MEASURES)
    last = marked.groupBy("dam_id", "date").agg(
        F.max_by(F.struct("snapshot_id", "faulty"), order).alias("current"), F.max(F.when(sound, write)).alias("restored")
    )
    return last.where("current.faulty").select(
        "dam_id", "date", F.when(F.col("restored").isNull(), "removed").otherwise("restored").alias("action"),
        F.col("current.snapshot_id").alias("withdrawn_snapshot_id"),
        F.col("restored.snapshot_id").alias("restored_snapshot_id"), *[F.col(f"restored.{m}").alias(m) for m in MEASURES],
    )
