"""Reading back the stored per-dam analysis table: latest rows, per-day results, same-day reruns.

The table gains one row per analysis write; a same-day rerun adds a row with the same
(dam_id, analysis_date) and a later ``computed_at``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwater.sources.tables import AVERAGE_COLUMNS

ANALYSIS_KEY = ("dam_id", "analysis_date")


def latest_analysis(analysis: DataFrame) -> DataFrame:
    """Per dam, its stored row with the greatest (analysis_date, computed_at)."""
    cols = ["analysis_date", "computed_at", *AVERAGE_COLUMNS]
    winner = F.max_by(F.struct(*cols), F.struct("analysis_date", "computed_at"))
    return analysis.groupBy("dam_id").agg(winner.alias("w")).select(
        "dam_id", *[F.col(f"w.{c}").alias(c) for c in cols]
    )


def current_analysis(analysis: DataFrame) -> DataFrame:
    """Per (dam_id, analysis_date), the row with the latest ``computed_at`` and the rerun count."""
    cols = ["computed_at", *AVERAGE_COLUMNS]
    return analysis.groupBy(*ANALYSIS_KEY).agg(
        F.max_by(F.struct(*cols), F.col("computed_at")).alias("w"),
        F.count_distinct("computed_at").alias("reruns"),
    ).select(*ANALYSIS_KEY, "w.computed_at", "reruns", *[F.col(f"w.{c}").alias(c) for c in AVERAGE_COLUMNS])


def analysis_history(analysis: DataFrame, dam_ids: Iterable[str]) -> DataFrame:
    """The stored results of chosen dams (exact id text), one row per analysis date."""
    return current_analysis(analysis.where(F.col("dam_id").isin(list(dam_ids))))


def same_day_reruns(analysis: DataFrame) -> DataFrame:
    """Keys written at two or more distinct ``computed_at``; ``changed`` when any average differs.

    Exact copies collapse in the grouping; two rows differ when their 12 averages differ with
    NULL equal to NULL, tested by comparing the least and greatest average tuple of the key.
    """
    tuple_json = F.to_json(F.struct(*AVERAGE_COLUMNS))
    return (
        analysis.groupBy(*ANALYSIS_KEY)
        .agg(
            F.count_distinct("computed_at").alias("writes"),
            F.min(tuple_json).alias("lo"),
            F.max(tuple_json).alias("hi"),
        )
        .where(F.col("writes") >= 2)
        .select(*ANALYSIS_KEY, "writes", (F.col("lo") != F.col("hi")).alias("changed"))
    )


def latest_overall(overall: DataFrame) -> DataFrame:
    """The overall summary row with the greatest analysis date (no row when the table is empty).

    ``orderBy().limit(1)`` plans as a top-1 per task and one merge of those candidates.
    """
    return overall.orderBy(F.desc("analysis_date"), F.desc("computed_at")).limit(1)
