"""The table behind a dashboard: every catalog dam with its newest reading and stored averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwater.functions.dates import as_date
from headwater.operators.analysis_table import latest_analysis
from headwater.operators.audit import latest_per_dam
from headwater.sources.tables import AVERAGE_COLUMNS
from headwater.spec import MEASURES

PLACE = ("latitude", "longitude", "full_volume", "dam_name")


def dashboard(catalog: DataFrame, readings: DataFrame, analysis: DataFrame, as_of) -> DataFrame:
    """One row per catalog dam: place, capacity, newest reading and newest analysis up to ``as_of``.

    If an id is catalogued more than once, the entry with the least place counts, NULLs last. Each side is
    reduced to one row per dam before the joins.
    """
    as_of = F.lit(as_date(as_of))
    nulls_last = F.struct(*[part for c in PLACE for part in (F.col(c).isNull(), F.col(c))])
    entries = catalog.where("dam_id IS NOT NULL").groupBy("dam_id").agg(F.min_by(F.struct(*PLACE), nulls_last).alias("e"))
    newest = latest_per_dam(readings.where(F.col("date") <= as_of)).withColumnRenamed("date", "reading_date")
    averages = latest_analysis(analysis.where(F.col("analysis_date") <= as_of))
    return entries.join(newest, "dam_id", "left").join(averages, "dam_id", "left").select(
        "dam_id", "e.dam_name", "e.latitude", "e.longitude", "e.full_volume", "reading_date", *MEASURES,
        "analysis_date", *AVERAGE_COLUMNS,
    )
