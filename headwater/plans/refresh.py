"""Keep every dam's trailing averages current from sums per dam and year."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwater.functions.dates import as_date
from headwater.operators import averages
from headwater.plans.store import KeyedSummaryTable, YearPartitionedHistory
from headwater.sources.tables import DAM_READINGS
from headwater.spec import DEFAULT_SPEC


@dataclass
class AverageTables:
    """Sums per dam and year, per-dam horizon sums, and the published summaries derived from them."""

    root: str

    def by_year(self, spark: SparkSession) -> KeyedSummaryTable:
        return KeyedSummaryTable(spark, f"{self.root}/dam_year_sums", ["dam_id", "year"], partition_col="year")

    def sums(self, spark: SparkSession) -> KeyedSummaryTable:
        return KeyedSummaryTable(spark, f"{self.root}/dam_horizon_sums", ["dam_id", "analysis_date"])

    def per_dam(self, spark: SparkSession) -> KeyedSummaryTable:
        return KeyedSummaryTable(spark, f"{self.root}/specific_dam_analysis", ["dam_id", "analysis_date"])

    def overall(self, spark: SparkSession) -> KeyedSummaryTable:
        return KeyedSummaryTable(spark, f"{self.root}/overall_dam_analysis", ["analysis_date"])


def refresh_averages(store: YearPartitionedHistory, touched: DataFrame | None, catalog: DataFrame | None,
                     as_of, tables: AverageTables, all_dams: bool = False) -> None:
    """Bring the sums of what a load touched up to date and republish the summaries.

    ``touched`` has the ``dam_id`` and ``date`` of the rows written; None stands for the whole history. Sums
    are kept per dam and year. Those of touched years are computed anew, which also takes back replaced
    values, and of the other years only the ones in which a horizon begins are read, for the touched dams.
    A touched dam keeps its row when all its readings are older, and catalog dams without a row yet get
    one. With ``all_dams`` every dam is summarised, as the first analysis of a day needs. The overall row adds
    up the stored per-dam sums, one row per dam.
    """
    spark, spec, as_of = store.spark, DEFAULT_SPEC, as_date(as_of)
    by_year = tables.by_year(spark)
    known = catalog.where("dam_id IS NOT NULL").select("dam_id").distinct() if catalog is not None else None
    if store.exists():
        rows, years = store.read(), None
        if touched is None or not by_year.exists():
            keys = rows.select("dam_id").distinct()
        else:
            pairs = touched.select("dam_id", F.year("date").alias("year")).distinct()
            years = [r["year"] for r in pairs.select("year").distinct().collect() if r["year"] is not None]
            keys = pairs.select("dam_id").where("dam_id IS NOT NULL").distinct()
            if known is not None and tables.sums(spark).exists():
                known = known.join(tables.sums(spark).read().where(F.col("analysis_date") == F.lit(as_of)), "dam_id", "left_anti")
            rows = rows if all_dams else rows.join(keys, "dam_id", "left_semi")
        if years is None:
            by_year.upsert(averages.year_sums(rows, spec))
        elif years:
            touched_rows = rows.where(F.col("year").isin(years)).join(pairs, ["dam_id", "year"], "left_semi")
            by_year.upsert(averages.year_sums(touched_rows, spec), partitions=years)
        recent = None
        if by_year.exists():
            if all_dams:
                undated = rows.where("year IS NULL").select("dam_id")
                keys = by_year.read().select("dam_id").unionAll(undated).where("dam_id IS NOT NULL").distinct()
            recent = by_year.read().where(F.col("year") > min(averages.cutoff_years(as_of, spec)))
            recent = recent if all_dams else recent.join(keys, "dam_id", "left_semi")
    elif known is not None:
        keys, recent, rows = known.limit(0), None, None
    else:
        return
    if recent is None:
        rows = spark.createDataFrame([], DAM_READINGS).withColumn("year", F.year("date"))
        recent = averages.year_sums(rows, spec)
    everyone = keys if known is None else keys.unionAll(known)
    sums = averages.horizon_sums_from_years(recent, rows, everyone, as_of, spec).withColumn("analysis_date", F.lit(as_of))
    _publish(sums, [as_of], tables)


def _publish(sums: DataFrame, days: Sequence[dt.date], tables: AverageTables) -> None:
    """Upsert per-dam sums of ``days`` and the summaries derived from all sums stored for those days."""
    spark, spec = sums.sparkSession, DEFAULT_SPEC
    tables.sums(spark).upsert(sums, partitions=days)
    stored = tables.sums(spark).read().where(F.col("analysis_date").isin(list(days)))
    tables.per_dam(spark).upsert(stored.select("dam_id", "analysis_date", *averages.means_from_sums(spec)), partitions=days)
    # A day without any dam still has its overall row.
    asked = spark.range(1).select(F.explode(F.array(*map(F.lit, days))).alias("analysis_date"))
    every_day = stored.unionByName(asked, allowMissingColumns=True).groupBy("analysis_date")
    overall = every_day.agg(*averages.reaggregate_sums(spec)).select("analysis_date", *averages.means_from_sums(spec))
    tables.overall(spark).upsert(overall, partitions=days)


def summarise_days(writes: DataFrame, order: Sequence[str], catalog: DataFrame | None, days: Sequence[dt.date],
                   tables: AverageTables) -> None:
    """Summarise every dam on each of ``days``, as ``horizon_sums_as_loaded`` does, all days in one pass."""
    _publish(averages.horizon_sums_as_loaded(writes, order, days, catalog), days, tables)


def finish_dam_averages(store: YearPartitionedHistory, catalog: DataFrame | None, as_of, tables: AverageTables) -> None:
    """Add the catalog dams that no refresh has summarised yet, if there are any."""
    sums = tables.sums(store.spark)
    if store.exists() and sums.exists():
        done = sums.read().where(F.col("analysis_date") == F.lit(as_date(as_of)))
        if catalog is None or catalog.where("dam_id IS NOT NULL").join(done, "dam_id", "left_anti").isEmpty():
            return
        refresh_averages(store, store.read().limit(0), catalog, as_of, tables)
    else:
        refresh_averages(store, None, catalog, as_of, tables)
