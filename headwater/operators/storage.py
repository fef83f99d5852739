"""Stored water over time: gaps in the readings, seasons, system totals and dated capacities.

All operators work on the current history, which holds at most one row per dam and day. Windows
per dam are therefore bounded by the calendar, however often a dam's readings were written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwater.functions.dates import as_date, cutoff
from headwater.operators.history import last_write_per_key
from headwater.spec import DEFAULT_SPEC

ONE_DAY = dt.timedelta(days=1)


def _window(as_of) -> tuple[dt.date, dt.date]:
    """First and last day of the longest horizon."""
    return cutoff(as_of, DEFAULT_SPEC.longest.days), as_date(as_of)


def reading_gaps(readings: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Per dam, every unbroken run of days in the longest horizon without a reading.

    A reading with NULL measures is a reading. Dams without any get one gap over the whole horizon.
    """
    first, last = _window(as_of)
    days = readings.where(F.col("date").between(F.lit(first), F.lit(last))).select("dam_id", "date")
    dams = readings.select("dam_id").unionAll(catalog.select("dam_id")).distinct().where("dam_id IS NOT NULL")
    # The days around the horizon close the gaps at both ends.
    edges = dams.select("dam_id", F.explode(F.array(F.lit(first - ONE_DAY), F.lit(last + ONE_DAY))).alias("date"))
    following = F.lead("date").over(Window.partitionBy("dam_id").orderBy("date"))
    return (
        days.where("dam_id IS NOT NULL")
        .unionAll(edges)
        .distinct()
        .select("dam_id", "date", following.alias("next"))
        .where(F.date_diff("next", "date") > 1)
        .select(
            "dam_id",
            F.date_add("date", 1).alias("gap_start"),
            F.date_sub("next", 1).alias("gap_end"),
            (F.date_diff("next", "date") - 1).alias("days"),
        )
    )


def seasonal_comparison(readings: DataFrame, as_of) -> DataFrame:
    """Each dam's latest percentage full beside its readings in the same month of earlier years."""
    first, last = _window(as_of)
    history = last_write_per_key(readings.where(F.col("date") <= F.lit(last)))
    latest = F.max(F.struct("date", "percentage_full")).over(Window.partitionBy("dam_id"))
    rows = history.where("percentage_full IS NOT NULL").select("dam_id", "date", "percentage_full", latest.alias("now"))
    same_season = (
        (F.month("date") == F.month("now.date")) & (F.year("date") < F.year("now.date")) & (F.col("date") >= F.lit(first))
    )
    earlier = F.when(same_season, F.col("percentage_full"))
    return rows.groupBy("dam_id").agg(
        F.first("now.date").alias("date"),
        F.first("now.percentage_full").alias("percentage_full"),
        F.size(F.collect_set(F.when(same_season, F.year("date")))).cast("bigint").alias("years"),
        F.try_divide(F.sum(earlier).cast("double"), F.count(earlier)).alias("normal"),
        F.try_divide(F.count_if(earlier < F.col("now.percentage_full")), F.count(earlier)).alias("share_below"),
    )


def system_storage(readings: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Water stored in all dams together on each day of the longest horizon.

    A dam keeps its last known volume until the next one. Only the changes are added up: every
    reading contributes the difference from its dam's previous volume, so no dam is repeated per day.
    ``percentage_full`` covers the dams with a positive capacity in the catalog.
    """
    spark = readings.sparkSession
    first, last = _window(as_of)
    history = last_write_per_key(readings.where(F.col("date") <= F.lit(last))).where("storage_volume IS NOT NULL")
    before = F.lag("storage_volume").over(Window.partitionBy("dam_id").orderBy("date"))
    steps = history.select(
        "dam_id",
        F.greatest("date", F.lit(first)).alias("date"),
        (F.col("date") >= F.lit(first)).alias("in_range"),
        before.isNull().cast("int").alias("joins"),
        (F.col("storage_volume") - F.coalesce(before, F.lit(0))).alias("change"),
    )
    capacity = catalog.groupBy("dam_id").agg(F.max("full_volume").alias("capacity")).where("capacity > 0")
    per_day = (
        steps.join(capacity, "dam_id", "left")
        .groupBy("date")
        .agg(
            F.sum("joins").alias("dams"),
            F.count_if("in_range").alias("dams_reporting"),
            F.sum("change").alias("volume"),
            F.sum(F.when(F.col("capacity").isNotNull(), F.col("change"))).alias("rated_volume"),
            F.sum(F.col("capacity") * F.col("joins")).alias("capacity"),
        )
    )
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    until = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(column: str) -> Column:
        return F.sum(column).over(until)

    return days.join(per_day, "date", "left").select(
        "date",
        F.coalesce(total("dams"), F.lit(0)).cast("bigint").alias("dams_known"),
        F.coalesce("dams_reporting", F.lit(0)).cast("bigint").alias("dams_reporting"),
        total("volume").cast("decimal(28,3)").alias("total_volume"),
        F.try_divide(100 * total("rated_volume").cast("double"), total("capacity").cast("double")).alias("percentage_full"),
    )


def dated_utilisation(readings: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """Per dam, the mean share of its capacity in use over each horizon.

    Each reading is measured against the capacity in force on its date. Capacities and readings are
    put in one order of dates per dam, and each reading takes the last capacity before it.
    """
    first, _ = _window(as_of)
    history = last_write_per_key(readings.where(F.col("date") >= F.lit(first)))
    in_force = changes.groupBy("dam_id", F.col("valid_from").alias("date")).agg(
        F.max_by(F.struct("full_volume"), F.col("change_id")).alias("entry")
    )
    rows = in_force.select("dam_id", "date", "entry", F.lit(None).cast("decimal(18,3)").alias("storage_volume")).unionByName(
        history.select("dam_id", "date", F.lit(None).cast(in_force.schema["entry"].dataType).alias("entry"), "storage_volume")
    )
    # An entry holds from its own day on, so it comes before that day's reading.
    by_date = Window.partitionBy("dam_id").orderBy("date", F.col("entry").isNull())
    capacity = F.last("entry", ignorenulls=True).over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shares = rows.withColumn("capacity", capacity["full_volume"]).withColumn(
        "share", F.when(F.col("capacity") > 0, F.col("storage_volume").cast("double") / F.col("capacity").cast("double"))
    )
    means = [
        F.avg(F.when(F.col("date") >= F.lit(cutoff(as_of, h.days)), F.col("share"))).alias(f"utilisation_{h.name}")
        for h in DEFAULT_SPEC.horizons
    ]
    totals = shares.groupBy("dam_id").agg(F.count("entry").alias("entries"), *means)
    return totals.where("entries > 0").drop("entries")
