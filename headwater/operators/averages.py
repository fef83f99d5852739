"""Trailing averages of the four measures over 365, 1825 and 7300 days, per dam and overall.

A reading counts towards horizon H when ``date >= as_of - H.days``: the cutoff is included and
there is no upper bound, so future-dated readings count unless ``cap_at_as_of`` is set. NULL
measures are skipped, and a mean over no values is NULL.

Means are computed as ``double(sum of exact decimals) / count``; the overall means re-aggregate
per-dam sums and counts, never per-dam means, so every reading weighs the same.

Plans: the current history is resolved on (dam, date) after the longest-horizon cutoff has been
pushed into the Parquet scan. The 12 sums and counts are conditional aggregates over one
``groupBy`` with a map-side partial aggregate, so a hot dam costs one combined row per task
before the shuffle. Dams that must appear without readings in range (catalog entries, or dams
whose readings are all older) enter as key-only rows in the same aggregation instead of through
a join.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headwater.functions.dates import as_date, cutoff
from headwater.operators.history import current_history, last_write_per_key
from headwater.spec import DEFAULT_SPEC, ReadingSpec


def _sum_col(m: str, h: str) -> str:
    return f"sum__{m}__{h}"


def _count_col(m: str, h: str) -> str:
    return f"n__{m}__{h}"


def in_horizon(date: Column, as_of, days: int, cap_at_as_of: bool = False) -> Column:
    """True when ``date`` lies inside the trailing horizon of ``days`` days ending at ``as_of``."""
    inside = date >= F.lit(cutoff(as_of, days))
    if cap_at_as_of:
        inside = inside & (date <= F.lit(as_date(as_of)))
    return inside


def horizon_sum_aggregates(spec: ReadingSpec, as_of, cap_at_as_of: bool = False) -> list[Column]:
    """Exact sum and count of every measure inside every horizon (24 aggregates)."""
    date = F.col(spec.date)
    aggs = []
    for m in spec.measures:
        for h in spec.horizons:
            inside_value = F.when(in_horizon(date, as_of, h.days, cap_at_as_of), F.col(m))
            aggs.append(F.sum(inside_value).alias(_sum_col(m, h.name)))
            aggs.append(F.count(inside_value).alias(_count_col(m, h.name)))
    return aggs


def means_from_sums(spec: ReadingSpec) -> list[Column]:
    """The 12 ``avg_{measure}_{horizon}`` columns from sum and count columns."""
    return [
        F.try_divide(F.col(_sum_col(m, h.name)).cast("double"), F.col(_count_col(m, h.name))).alias(
            f"avg_{m}_{h.name}"
        )
        for m in spec.measures
        for h in spec.horizons
    ]


def reaggregate_sums(spec: ReadingSpec) -> list[Column]:
    out = []
    for m in spec.measures:
        for h in spec.horizons:
            out.append(F.sum(_sum_col(m, h.name)).alias(_sum_col(m, h.name)))
            out.append(F.sum(_count_col(m, h.name)).alias(_count_col(m, h.name)))
    return out


def _key_rows(spec: ReadingSpec, *key_sources: DataFrame) -> DataFrame:
    """Key-only rows (date and measures NULL) for every distinct key of the given frames.

    Keys are reduced to distinct values first (a one-column partial aggregation per task), so the
    wide conditional aggregation downstream sees one row per key and task, not one per reading.
    """
    frames = [
        src.select(F.col(spec.key).alias(spec.key)).where(F.col(spec.key).isNotNull()).distinct()
        for src in key_sources
    ]
    keys = frames[0]
    for more in frames[1:]:
        keys = keys.unionByName(more)
    return keys.select(
        spec.key,
        F.lit(None).cast(T.DateType()).alias(spec.date),
        *[F.lit(None).cast(T.DecimalType(18, 3)).alias(m) for m in spec.measures],
    )


def dam_horizon_sums(
    readings: DataFrame,
    spec: ReadingSpec = DEFAULT_SPEC,
    as_of=None,
    catalog: DataFrame | None = None,
    cap_at_as_of: bool = False,
) -> DataFrame:
    """Per dam, the 24 horizon sums and counts over the current history.

    One row per key of ``readings`` (any date) and per non-NULL key of ``catalog``.
    """
    since = cutoff(as_of, spec.longest.days)
    history = current_history(readings, spec, since=since).select(spec.key, spec.date, *spec.measures)
    # Newer readings bring their dams along, so only older and undated ones can add a dam.
    sources = [readings.where((F.col(spec.date) < F.lit(since)) | F.col(spec.date).isNull())] + ([catalog] if catalog is not None else [])
    rows = history.unionByName(_key_rows(spec, *sources))
    return rows.groupBy(spec.key).agg(*horizon_sum_aggregates(spec, as_of, cap_at_as_of))


def year_sums(history: DataFrame, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Per dam and ``year``, the sum and count of every measure over a stored history."""
    totals = [total for m in spec.measures for total in (F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}"))]
    return history.where("year IS NOT NULL").groupBy(spec.key, "year").agg(*totals)


def cutoff_years(as_of, spec: ReadingSpec = DEFAULT_SPEC) -> list[int]:
    """The years in which a horizon ending at ``as_of`` begins."""
    return sorted({cutoff(as_of, h.days).year for h in spec.horizons})


def horizon_sums_from_years(by_year: DataFrame, history: DataFrame, keys: DataFrame, as_of,
                            spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """The per-dam sums of ``dam_horizon_sums``, from ``year_sums`` of the years that lie in a horizon whole.

    Only the years in which a horizon begins are read by day from ``history``. Every dam of ``keys`` gets a row.
    """
    days = history.where(F.col("year").isin(cutoff_years(as_of, spec))).select(
        spec.key, "year", spec.date,
        *[F.col(m).alias(f"sum_{m}") for m in spec.measures],
        *[F.col(m).isNotNull().cast("long").alias(f"n_{m}") for m in spec.measures],
    )
    rows = by_year.unionByName(days, allowMissingColumns=True).unionByName(keys.select(spec.key), allowMissingColumns=True)
    day, year = F.col(spec.date), F.col("year")
    aggregates = []
    for m in spec.measures:
        for h in spec.horizons:
            first = cutoff(as_of, h.days)
            counts = F.when(day.isNull(), year > first.year).otherwise((year == first.year) & (day >= F.lit(first)))
            aggregates.append(F.sum(F.when(counts, F.col(f"sum_{m}"))).alias(_sum_col(m, h.name)))
            aggregates.append(F.coalesce(F.sum(F.when(counts, F.col(f"n_{m}"))), F.lit(0)).alias(_count_col(m, h.name)))
    return rows.groupBy(spec.key).agg(*aggregates)


def dam_trailing_averages(
    readings: DataFrame,
    catalog: DataFrame | None = None,
    as_of=None,
    spec: ReadingSpec = DEFAULT_SPEC,
    cap_at_as_of: bool = False,
) -> DataFrame:
    """One row per dam (catalog or history) with ``analysis_date`` and the 12 trailing averages."""
    sums = dam_horizon_sums(readings, spec, as_of, catalog, cap_at_as_of)
    return sums.select(spec.key, F.lit(as_date(as_of)).alias("analysis_date"), *means_from_sums(spec))


def overall_trailing_averages(
    readings: DataFrame, as_of=None, spec: ReadingSpec = DEFAULT_SPEC, cap_at_as_of: bool = False
) -> DataFrame:
    """One row: the 12 trailing averages over every reading of every dam, equally weighted."""
    history = current_history(readings, spec, since=cutoff(as_of, spec.longest.days))
    sums = history.agg(*horizon_sum_aggregates(spec, as_of, cap_at_as_of))
    return sums.select(F.lit(as_date(as_of)).alias("analysis_date"), *means_from_sums(spec))


def dam_and_overall_averages(
    readings: DataFrame, catalog: DataFrame | None = None, as_of=None, spec: ReadingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Per-dam rows (scope 'dam') plus one overall row (scope 'overall', key NULL).

    The overall row re-aggregates the per-dam sums and counts, so both come from one scan and
    one shuffle of the history.
    """
    sums = dam_horizon_sums(readings, spec, as_of, catalog)
    analysis_date = F.lit(as_date(as_of)).alias("analysis_date")
    per_dam = sums.select(F.lit("dam").alias("scope"), spec.key, analysis_date, *means_from_sums(spec))
    overall = sums.agg(*reaggregate_sums(spec)).select(
        F.lit("overall").alias("scope"),
        F.lit(None).cast("string").alias(spec.key),
        analysis_date,
        *means_from_sums(spec),
    )
    return per_dam.unionByName(overall)


def single_dam_analysis(readings: DataFrame, dam_id: str, as_of=None, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """The per-dam row and the 'overall' row computed from that one dam's history only.

    Both rows are equal by construction: the overall figures are taken over the frame already
    narrowed to the one dam.
    """
    one = readings.where(F.col(spec.key) == F.lit(dam_id))
    sums = current_history(one, spec, since=cutoff(as_of, spec.longest.days)).agg(
        *horizon_sum_aggregates(spec, as_of)
    )
    means = sums.select(F.lit(as_date(as_of)).alias("analysis_date"), *means_from_sums(spec))
    scopes = F.explode(F.array(F.lit("dam"), F.lit("overall"))).alias("scope")
    return means.select(scopes, *means.columns)


def horizon_row_counts(
    readings: DataFrame, catalog: DataFrame | None = None, as_of=None, spec: ReadingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Per dam: history rows in total, inside each horizon, and dated after ``as_of``."""
    history = last_write_per_key(readings, spec).select(spec.key, spec.date)
    keys = _key_rows(spec, catalog).select(spec.key, spec.date) if catalog is not None else None
    rows = history.unionByName(keys) if keys is not None else history
    date = F.col(spec.date)
    counts = [F.count(date).alias("total")]
    counts += [F.count_if(in_horizon(date, as_of, h.days)).alias(f"rows_{h.name}") for h in spec.horizons]
    counts.append(F.count_if(date > F.lit(as_date(as_of))).alias("future"))
    return rows.groupBy(spec.key).agg(*counts)


def horizon_rows(readings: DataFrame, as_of=None, spec: ReadingSpec = DEFAULT_SPEC, dam_ids=None) -> DataFrame:
    """History rows inside the longest horizon, flagged by the shorter horizons they fall in.

    ``dam_ids`` narrows to exact key texts; the key and date predicates reach the scan.
    """
    if dam_ids is not None:
        readings = readings.where(F.col(spec.key).isin(list(dam_ids)))
    history = current_history(readings, spec, since=cutoff(as_of, spec.longest.days))
    flags = [
        in_horizon(F.col(spec.date), as_of, h.days).alias(f"in_{h.name}")
        for h in spec.horizons
        if h != spec.longest
    ]
    return history.select(spec.key, spec.date, *spec.measures, *flags)


def _series_events(history: DataFrame, spec: ReadingSpec, start: dt.date, end: dt.date) -> Column:
    """Change events of one reading for a run of analysis dates ``start..end`` (NULL for none).

    A reading dated t is inside horizon H for every analysis date d <= t + H.days. Over the run it
    therefore counts from ``start`` (when t + H.days >= start) until ``t + H.days``: one event at
    ``start`` adds it to the horizons it is in, and one event at ``t + H.days + 1`` removes it
    from H when that day falls inside the run.
    """
    t = F.col(spec.date)
    n = len(spec.horizons)
    weights = [(F.date_add(t, h.days) >= F.lit(start)).cast("int").alias(f"w{i}") for i, h in enumerate(spec.horizons)]
    events = [F.struct(F.lit(start).alias("day"), *weights)]
    for i, h in enumerate(spec.horizons):
        leave = F.date_add(t, h.days + 1)
        events.append(
            F.when(
                (leave > F.lit(start)) & (leave <= F.lit(end)),
                F.struct(leave.alias("day"), *[F.lit(-1 if j == i else 0).alias(f"w{j}") for j in range(n)]),
            )
        )
    return F.array(*events)


def _series_delta_aggregates(spec: ReadingSpec) -> list[Column]:
    aggs = []
    for m in spec.measures:
        for i, h in enumerate(spec.horizons):
            w = F.col(f"e.w{i}")
            value = F.when(w == 1, F.col(m)).when(w == -1, -F.col(m))
            aggs.append(F.sum(value).alias(_sum_col(m, h.name)))
            aggs.append(F.sum(F.when(F.col(m).isNotNull(), w)).alias(_count_col(m, h.name)))
    return aggs


def _series_running(deltas: DataFrame, spec: ReadingSpec, end: dt.date | int, by: list[str]) -> DataFrame:
    """Running totals of the daily deltas, expanded to every analysis date up to the next change.

    Days are dates or the places of analysis dates in a list.
    """
    order = Window.partitionBy(*by).orderBy("day") if by else Window.orderBy("day")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = []
    for m in spec.measures:
        for h in spec.horizons:
            totals.append(F.sum(_sum_col(m, h.name)).over(running).alias(_sum_col(m, h.name)))
            totals.append(
                F.coalesce(F.sum(_count_col(m, h.name)).over(running), F.lit(0)).alias(_count_col(m, h.name))
            )
    until = F.coalesce(F.lead("day").over(order) - 1, F.lit(end))
    expanded = deltas.select(*by, "day", until.alias("until"), *totals)
    return expanded.select(
        *by, F.explode(F.sequence(F.col("day"), F.col("until"))).alias("analysis_date"), *expanded.columns[2 + len(by):]
    )


def trailing_average_series(
    readings: DataFrame,
    start,
    end,
    catalog: DataFrame | None = None,
    spec: ReadingSpec = DEFAULT_SPEC,
    per_dam: bool = True,
) -> DataFrame:
    """The trailing averages for every analysis date from ``start`` to ``end`` (both included).

    Each day equals the single-date computation with that ``as_of``. Instead of repeating the
    aggregation per day (a copy of the history per day), every reading emits at most one event
    per horizon where it enters or leaves the run; daily deltas are aggregated per (dam, day),
    summed cumulatively over at most ``end - start + 1`` rows per dam, and expanded to each date.
    """
    start, end = as_date(start), as_date(end)
    since = cutoff(start, spec.longest.days)
    history = current_history(readings, spec, since=since)
    by = [spec.key] if per_dam else []
    events = history.select(*by, *spec.measures, F.explode(_series_events(history, spec, start, end)).alias("e")).where(
        F.col("e").isNotNull()
    )
    zero = F.struct(F.lit(start).alias("day"), *[F.lit(0).alias(f"w{i}") for i in range(len(spec.horizons))])
    if per_dam:
        sources = [readings] + ([catalog] if catalog is not None else [])
        anchors = _key_rows(spec, *sources).select(spec.key, *spec.measures, zero.alias("e"))
    else:
        anchors = readings.sparkSession.range(1).select(
            *[F.lit(None).cast(T.DecimalType(18, 3)).alias(m) for m in spec.measures], zero.alias("e")
        )
    deltas = (
        events.unionByName(anchors)
        .groupBy(*by, F.col("e.day").alias("day"))
        .agg(*_series_delta_aggregates(spec))
    )
    series = _series_running(deltas, spec, end, by)
    return series.select(*by, "analysis_date", *means_from_sums(spec))


def horizon_sums_as_loaded(writes: DataFrame, order: Sequence[str], days: Sequence[dt.date],
                           catalog: DataFrame | None = None, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """The per-dam sums of ``dam_horizon_sums`` on each of ``days`` (ascending), from the writes loaded by then.

    ``writes`` has the key, date, measures, the columns of ``order`` and ``loaded_on``. A write counts from
    that day until a write that comes after it in ``order`` is loaded, or until its date leaves a horizon. A
    dam has rows from its first load on, a catalog dam on all days. No write is repeated per day.
    """
    first, last, n = days[0], days[-1], len(days)
    places = [bisect_left(days, first + dt.timedelta(k)) for k in range((last - first).days + 1)]
    following = F.split(F.lit(",".join(map(str, places))), ",").cast("array<int>")

    def place(day: Column) -> Column:
        """The place of the first analysis date on or after ``day``; 0 for NULL."""
        known = F.get(following, F.greatest(F.date_diff(day, F.lit(first)), F.lit(0)))
        return F.when(day > F.lit(last), n).otherwise(known)

    later = Window.partitionBy(spec.key, spec.date).orderBy(*map(F.desc, order)).rowsBetween(Window.unboundedPreceding, -1)
    known = writes.where(F.col("loaded_on") <= F.lit(last)).withColumn("start", place(F.col("loaded_on")))
    ends = [F.least("until", place(F.date_add(spec.date, h.days + 1))).alias(f"end{i}") for i, h in enumerate(spec.horizons)]
    held = known.withColumn("until", F.coalesce(F.min("start").over(later), F.lit(n))).select(
        spec.key, *spec.measures, "start", *ends
    )
    weights = lambda of: [F.lit(of(i)).cast("int").alias(f"w{i}") for i in range(len(spec.horizons))]
    counts = lambda i: F.col(f"end{i}") > F.col("start")
    events = [F.struct(F.col("start").alias("day"), *[counts(i).cast("int").alias(f"w{i}") for i in range(len(spec.horizons))])]
    for i in range(len(spec.horizons)):
        leaves = F.struct(F.col(f"end{i}").alias("day"), *weights(lambda j: -1 if j == i else 0))
        events.append(F.when(counts(i) & (F.col(f"end{i}") < n), leaves))
    changes = held.select(spec.key, *spec.measures, F.explode(F.array(*events)).alias("e")).where("e IS NOT NULL")
    if catalog is not None:
        start = F.struct(F.lit(0).alias("day"), *weights(lambda _: 0)).alias("e")
        changes = changes.unionByName(_key_rows(spec, catalog).select(spec.key, *spec.measures, start))
    deltas = changes.groupBy(spec.key, F.col("e.day").alias("day")).agg(*_series_delta_aggregates(spec))
    dates = F.split(F.lit(",".join(map(str, days))), ",").cast("array<date>")
    return _series_running(deltas, spec, n - 1, [spec.key]).withColumn("analysis_date", F.get(dates, "analysis_date"))


def capacity_utilisation(readings: DataFrame, catalog: DataFrame, as_of=None, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Per catalog dam with a known capacity: mean storage volume per horizon as a share of capacity.

    ``utilisation_{horizon}`` is the trailing mean of ``storage_volume`` divided by the catalog
    ``full_volume`` (NULL when either is NULL or the capacity is zero). The catalog side is one
    row per dam and joins the per-dam aggregate, which is also one row per dam.
    """
    sums = dam_horizon_sums(readings, spec, as_of, catalog)
    volume = "storage_volume"
    means = sums.select(
        spec.key,
        *[F.try_divide(F.col(_sum_col(volume, h.name)).cast("double"), F.col(_count_col(volume, h.name)))
          .alias(f"avg_{volume}_{h.name}") for h in spec.horizons],
    )
    capacity = (
        catalog.where(F.col(spec.key).isNotNull() & F.col("full_volume").isNotNull())
        .groupBy(spec.key).agg(F.max("full_volume").cast("double").alias("full_volume"))
    )
    return capacity.join(means, spec.key, "left").select(
        spec.key,
        F.lit(as_date(as_of)).alias("analysis_date"),
        "full_volume",
        *[F.try_divide(F.col(f"avg_{volume}_{h.name}"), F.when(F.col("full_volume") != 0, F.col("full_volume")))
          .alias(f"utilisation_{h.name}") for h in spec.horizons],
    )


def inflow_release_balance(readings: DataFrame, catalog: DataFrame | None = None, as_of=None,
                           spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Per dam and horizon: mean daily inflow minus mean daily release (ML/day).

    A negative balance means the dam releases more than it takes in over that horizon. Each mean
    skips its own NULLs, as in the trailing averages; the balance is NULL when either is NULL.
    Built from the same one-pass per-dam sums as the averages.
    """
    sums = dam_horizon_sums(readings, spec, as_of, catalog)

    def mean(m: str, h: str) -> Column:
        return F.try_divide(F.col(_sum_col(m, h)).cast("double"), F.col(_count_col(m, h)))

    return sums.select(
        spec.key,
        F.lit(as_date(as_of)).alias("analysis_date"),
        *[(mean("storage_inflow", h.name) - mean("storage_release", h.name)).alias(f"net_flow_{h.name}")
          for h in spec.horizons],
    )
