"""Stored analyses against the readings: those that later loads have outdated, and what each one knew.

Neither compares every analysis with every reading of its dam; see ``dominance``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from headwater.operators.analysis_table import ANALYSIS_KEY, current_analysis
from headwater.operators.dominance import SAME_DAY, sums_since
from headwater.sources.tables import AVERAGE_COLUMNS
from headwater.spec import DEFAULT_SPEC, MEASURES


def _stored(analysis: DataFrame) -> DataFrame:
    """Every (dam_id, analysis_date) with its latest ``computed_at``."""
    return analysis.groupBy(*ANALYSIS_KEY).agg(F.max("computed_at").alias("computed_at"))


def _writes(readings: DataFrame) -> DataFrame:
    """The log with the instant of each load in microseconds, and one to count readings by."""
    return readings.select(
        "dam_id", "date", *MEASURES, *DEFAULT_SPEC.write_order, F.unix_micros("loaded_at").alias("at"), F.lit(1).alias("reading")
    )


def _newest_first() -> WindowSpec:
    return Window.partitionBy(*SAME_DAY).orderBy(*[F.desc(c) for c in DEFAULT_SPEC.write_order])


def _questions(stored: DataFrame, edges: dict[str, tuple[Column, Column]]) -> DataFrame:
    """One question per analysis and edge; an edge has the first day that counts and the instant to look from."""
    each = [F.struct(F.lit(name).alias("edge"), since.alias("since"), at.alias("at")) for name, (since, at) in edges.items()]
    return stored.select("dam_id", "analysis_date", "computed_at", F.explode(F.array(*each)).alias("e")).select(
        "dam_id", F.struct("analysis_date", "computed_at", "e.edge").alias("question"), "e.since", "e.at"
    )


def _at(edge: str, value: str) -> Column:
    """A sum at one edge of an analysis, 0 if it covers nothing."""
    return F.coalesce(F.max(F.when(F.col("question.edge") == edge, F.col(value))), F.lit(0))


def recomputed_analyses(analysis: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per outdated analysis: its late readings and its averages from the current history.

    An analysis is outdated if its longest horizon holds current readings loaded after it was computed; their
    number is ``late_readings``. The day of analysis is the last that counts. Every sum over a horizon is the
    one from its first day on less the one from the day after the analysis on.
    """
    computed, ever = F.unix_micros("computed_at"), F.lit(2**63 - 1)
    since = {h.name: F.date_sub("analysis_date", h.days) for h in DEFAULT_SPEC.horizons}
    after, longest = F.date_add("analysis_date", 1), DEFAULT_SPEC.longest.name
    edges = {name: (day, ever) for name, day in since.items()}
    edges |= {"after": (after, ever), "known": (since[longest], computed), "known_after": (after, computed)}
    # A write that is not the last of its date ends as it begins.
    replaced = F.when(F.row_number().over(_newest_first()) > 1, F.col("at"))
    sums = sums_since(_writes(readings), _questions(_stored(analysis), edges), ["reading", *MEASURES], replaced)
    within = lambda horizon, value: _at(horizon, value) - _at("after", value)
    means = [
        F.try_divide(within(h.name, m).cast("double"), within(h.name, f"n_{m}")).alias(f"avg_{m}_{h.name}")
        for m in MEASURES
        for h in DEFAULT_SPEC.horizons
    ]
    late = within(longest, "reading") - (_at("known", "reading") - _at("known_after", "reading"))
    day = F.col("question.analysis_date").alias("analysis_date")
    return sums.groupBy("dam_id", day).agg(late.alias("late_readings"), *means).where("late_readings > 0")


def analyses_as_known(analysis: DataFrame, readings: DataFrame) -> DataFrame:
    """Every stored analysis recomputed from the readings that had been loaded when it was made.

    A write holds its date from its own load until the first load of a write that comes after it in write
    order. One that was replaced before it was loaded never counts. ``readings`` counts the dates known inside
    the longest horizon. Later-dated readings count, as they do in a daily analysis. An analysis without known
    readings keeps its row.
    """
    computed = F.unix_micros("computed_at")
    edges = {h.name: (F.date_sub("analysis_date", h.days), computed) for h in DEFAULT_SPEC.horizons}
    replaced = F.min("at").over(_newest_first().rowsBetween(Window.unboundedPreceding, -1))
    sums = sums_since(_writes(readings), _questions(_stored(analysis), edges), ["reading", *MEASURES], replaced)
    means = [
        F.try_divide(_at(h.name, m).cast("double"), _at(h.name, f"n_{m}")).alias(f"avg_{m}_{h.name}")
        for m in MEASURES
        for h in DEFAULT_SPEC.horizons
    ]
    when = [F.col(f"question.{c}").alias(c) for c in ("analysis_date", "computed_at")]
    return sums.groupBy("dam_id", *when).agg(_at(DEFAULT_SPEC.longest.name, "reading").alias("readings"), *means)


def differing_averages(analysis: DataFrame, recomputed: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """``dam_id, analysis_date, average, stored, recomputed`` for every stored average that differs."""
    entries = F.array(*[F.struct(F.lit(c).alias("average"), F.col(c).alias("value")) for c in AVERAGE_COLUMNS])
    unfold = lambda frame, name: frame.select(*ANALYSIS_KEY, F.explode(entries).alias("e")).select(
        *ANALYSIS_KEY, "e.average", F.col("e.value").alias(name)
    )
    both = unfold(current_analysis(analysis), "stored").join(unfold(recomputed, "recomputed"), [*ANALYSIS_KEY, "average"])
    stored, found = F.col("stored"), F.col("recomputed")
    close = F.abs(stored - found) <= tolerance * F.greatest(F.abs(stored), F.abs(found), F.lit(1.0))
    return both.where(~F.coalesce(close, stored.isNull() & found.isNull()))
