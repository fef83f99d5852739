"""Analyse the current history as of a date and upsert the summaries.

The per-dam table is keyed by (dam_id, analysis_date) and the overall table by analysis_date;
both are partitioned by analysis date, so a daily run rewrites one partition and a rerun on the
same date replaces its rows whole (NULL averages included) instead of adding to them.
All results are computed and staged before the first publish: if the history cannot be read,
nothing is published.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwater.functions.dates import as_date
from headwater.operators.averages import dam_horizon_sums, means_from_sums, reaggregate_sums
from headwater.plans.store import KeyedSummaryTable, delete_own_folder, upsert_rows
from headwater.sources.tables import AVERAGE_COLUMNS
from headwater.spec import DEFAULT_SPEC


@dataclass
class AnalysisTables:
    """Locations of the per-dam and overall summary tables."""

    root: str

    def per_dam(self, spark: SparkSession) -> KeyedSummaryTable:
        return KeyedSummaryTable(spark, f"{self.root}/specific_dam_analysis", ["dam_id", "analysis_date"])

    def overall(self, spark: SparkSession) -> KeyedSummaryTable:
        return KeyedSummaryTable(spark, f"{self.root}/overall_dam_analysis", ["analysis_date"])


def stamped(frame: DataFrame) -> DataFrame:
    """Add the write time of a summary row."""
    return frame.withColumn("computed_at", F.current_timestamp())


def analyse(readings: DataFrame, catalog: DataFrame | None, as_of, tables: AnalysisTables,
            earlier: DataFrame | None = None) -> None:
    """Compute every dam's and the overall trailing averages as of ``as_of`` and upsert both.

    The history is resolved and aggregated once: the per-dam sums and counts (one row per dam)
    are staged, and both summaries derive from that stage, the overall row by re-aggregating
    the per-dam sums. Nothing is published before the stage is complete. ``earlier`` holds rows of
    the same date from another table, which stay where no new row replaces them.
    """
    spark = readings.sparkSession
    stage = f"{tables.root}/_stage/{uuid.uuid4().hex}"
    dam_horizon_sums(readings, DEFAULT_SPEC, as_of, catalog).write.mode("errorifexists").parquet(stage)
    sums = spark.read.parquet(stage)
    analysis_date = F.lit(as_date(as_of)).alias("analysis_date")
    per_dam = stamped(sums.select("dam_id", analysis_date, *means_from_sums(DEFAULT_SPEC))).select(
        "dam_id", "analysis_date", "computed_at", *AVERAGE_COLUMNS
    )
    if earlier is not None:
        per_dam = upsert_rows(earlier, per_dam, ["dam_id", "analysis_date"])
    overall = stamped(
        sums.agg(*reaggregate_sums(DEFAULT_SPEC)).select(analysis_date, *means_from_sums(DEFAULT_SPEC))
    ).select("analysis_date", "computed_at", *AVERAGE_COLUMNS)
    tables.per_dam(spark).upsert(per_dam, partitions=[as_date(as_of)])
    tables.overall(spark).upsert(overall, partitions=[as_date(as_of)])
    delete_own_folder(spark, stage)
