"""Audits of the readings log and the current history: lateness, catalog gaps, copies, freshness.

All are aggregations with a map-side partial step. Where only keys matter, the history is taken as
the distinct (dam, date) pairs of the log: every key of the log has a last write, so the two have
the same keys, and the narrow pair shuffles much less than full rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headwater.functions.dates import as_date, cutoff, utc_day
from headwater.operators.history import last_write_per_key
from headwater.spec import DEFAULT_SPEC, ReadingSpec

log = logging.getLogger(__name__)

# Lateness bands of a reading: days from its date to the UTC day it was loaded.
LATENESS_BANDS = ("future", "0-7", "8-30", "31-365", "over_365")


def history_keys(readings: DataFrame, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """The distinct (dam, date) keys of the current history."""
    return readings.select(spec.key, spec.date).distinct()


def future_dated(readings: DataFrame, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """History rows dated after the UTC day their winning write was loaded."""
    history = last_write_per_key(readings, spec, carry=["loaded_at"])
    loaded_on = utc_day(F.col("loaded_at"))
    return history.where(F.col(spec.date) > loaded_on).select(
        spec.key,
        spec.date,
        loaded_on.alias("loaded_on"),
        F.datediff(F.col(spec.date), loaded_on).cast("int").alias("days_ahead"),
    )


def lateness_bands(readings: DataFrame, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows and distinct dams per lateness band; exact copies of a write count once."""
    lag = F.datediff(utc_day(F.col("loaded_at")), F.col(spec.date))
    band = (
        F.when(lag < 0, "future")
        .when(lag <= 7, "0-7")
        .when(lag <= 30, "8-30")
        .when(lag <= 365, "31-365")
        .otherwise("over_365")
    )
    writes = readings.select(*spec.write_order, spec.key, band.alias("band")).distinct()
    counted = writes.groupBy("band").agg(F.count("*").alias("rows"), F.count_distinct(spec.key).alias("dams"))
    spark = readings.sparkSession
    bands = spark.createDataFrame([(b,) for b in LATENESS_BANDS], "band string")
    return bands.join(counted, "band", "left").select(
        "band",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("dams", F.lit(0)).cast("bigint").alias("dams"),
    )


def uncatalogued(readings: DataFrame, catalog: DataFrame, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """History dams missing from the catalog, with their row count and first and last date."""
    per_dam = history_keys(readings, spec).groupBy(spec.key).agg(
        F.count("*").alias("rows"), F.min(spec.date).alias("first"), F.max(spec.date).alias("last")
    )
    known = catalog.where(F.col(spec.key).isNotNull()).select(spec.key)
    return per_dam.join(known, spec.key, "left_anti")


def silent(readings: DataFrame, catalog: DataFrame, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Catalog dams with no reading at all, with their catalog name."""
    reporting = readings.select(spec.key).distinct()
    catalogued = (
        catalog.where(F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(F.min("dam_name").alias("dam_name"))
    )
    return catalogued.join(reporting, spec.key, "left_anti")


def recent(readings: DataFrame, n: int = 10, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """The ``n`` history rows with the latest dates, ties by key in binary order.

    Only the ``n`` latest distinct dates can hold the answer, so the last-write resolution runs
    on readings from those dates only. Finding them is a partial aggregation over dates (a few
    thousand values at most); the threshold date comes back to the driver as one value and is
    applied as a pushed scan filter.
    """
    dates = readings.select(spec.date).distinct().orderBy(F.desc(spec.date)).limit(n)
    threshold = dates.agg(F.min(spec.date)).first()[0]
    if threshold is None:
        candidates = readings
    else:
        candidates = readings.where(F.col(spec.date) >= F.lit(threshold))
    history = last_write_per_key(candidates, spec)
    return history.orderBy(F.desc(spec.date), F.asc(spec.key)).limit(n)


def latest_per_dam(readings: DataFrame, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Per dam, its newest history date and the last write stored for that date.

    The greatest (date, snapshot_id, position) of a dam is exactly that row, so this is one
    aggregation per dam with a map-side partial ``max_by``.
    """
    winner = F.max_by(F.struct(spec.date, *spec.measures), F.struct(spec.date, *spec.write_order))
    return readings.groupBy(spec.key).agg(winner.alias("w")).select(
        spec.key, *[F.col(f"w.{c}").alias(c) for c in [spec.date, *spec.measures]]
    )


def freshness(readings: DataFrame, catalog: DataFrame, as_of, stale_after_days: int = 7,
              spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Per catalog dam: newest reading date not after ``as_of``, the lag in days, and staleness."""
    as_of = as_date(as_of)
    newest = (
        readings.where(F.col(spec.date) <= F.lit(as_of))
        .groupBy(spec.key)
        .agg(F.max(spec.date).alias("newest"))
    )
    dams = catalog.where(F.col(spec.key).isNotNull()).select(spec.key).distinct()
    behind = F.datediff(F.lit(as_of), F.col("newest")).cast("int")
    return dams.join(newest, spec.key, "left").select(
        spec.key,
        "newest",
        behind.alias("days_behind"),
        F.coalesce(behind > stale_after_days, F.lit(True)).alias("stale"),
    )


def replayed(readings: DataFrame, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Per snapshot with exact copies: surplus copies and all rows."""
    per_write = readings.groupBy(*spec.write_order).agg(F.count("*").alias("n"))
    return (
        per_write.groupBy("snapshot_id")
        .agg(F.sum(F.col("n") - 1).cast("bigint").alias("copies"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.col("copies") > 0)
    )


def approx_distinct_dams(readings: DataFrame, rsd: float = 0.01, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Per snapshot, an HyperLogLog++ estimate of its distinct dams (relative error ``rsd``)."""
    return readings.groupBy("snapshot_id").agg(F.approx_count_distinct(spec.key, rsd).alias("dams"))


def approx_quantiles(readings: DataFrame, measure: str, as_of, days: int = 365,
                     percentages=(0.1, 0.5, 0.9), accuracy: int = 10000,
                     spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Per dam, approximate percentiles of a measure over the history of the last ``days`` days.

    ``percentile_approx`` merges per-task sketches, so a hot dam is summarised map-side; the rank
    error is at most ``1/accuracy`` of the dam's value count.
    """
    since = cutoff(as_of, days)
    history = last_write_per_key(readings.where(F.col(spec.date) >= F.lit(since)), spec)
    values = history.where(F.col(measure).isNotNull()).select(spec.key, F.col(measure).cast("double").alias("v"))
    q = F.percentile_approx("v", list(percentages), accuracy)
    names = [f"p{round(p * 100)}" for p in percentages]
    return values.groupBy(spec.key).agg(q.alias("q")).select(
        spec.key, *[F.col("q")[i].alias(name) for i, name in enumerate(names)]
    )


def table_load_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per stored table: row count, whether it has rows, and the newest value of its date column."""
    parts = []
    for name, (frame, date_col) in tables.items():
        parts.append(
            frame.agg(F.count("*").alias("row_count"), F.max(date_col).alias("newest_date")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                (F.col("row_count") > 0).alias("has_rows"),
                F.col("newest_date").cast(T.DateType()).alias("newest_date"),
            )
        )
    report = parts[0]
    for more in parts[1:]:
        report = report.unionByName(more)
    return report


def warn_empty_tables(report: DataFrame) -> list[str]:
    """Log a warning for every table of a load report without rows; return their names."""
    empty = [r["table_name"] for r in report.where(~F.col("has_rows")).select("table_name").collect()]
    for name in empty:
        log.warning("table %s has no rows", name)
    return empty


def catalog_export(catalog: DataFrame) -> DataFrame:
    """The catalog as stored, capacity as DOUBLE for export, and whether each row can be fetched."""
    return catalog.select(
        "dam_id", "dam_name", F.col("full_volume").cast("double").alias("full_volume"),
        F.col("dam_id").isNotNull().alias("fetchable"),
    )
