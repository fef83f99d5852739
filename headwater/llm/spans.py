"""Matches of a pattern with their places in a text, as column expressions.

Places are counted in code points; ends are exclusive. All work stays in SQL functions, and its
cost grows in proportion to the text and to the number of matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:bigint,end:bigint,found:string>>"
# Running totals append to arrays of at most this length, so appending stays cheap.
_BLOCK = 256
_EDGE = "\uffff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running ``combine`` (a sum or a maximum) over a non-empty array of non-negative longs."""

    def fold(block: Column, start: Column) -> Column:
        grow = lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x)))
        return F.aggregate(block, F.array(start), grow)

    def over(v: Column) -> Column:
        last = F.floor((F.size(v) - 1) / _BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(v, b * _BLOCK + 1, F.lit(_BLOCK)))
        return let(blocks, by_block)

    def by_block(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), combine))
        return let(
            fold(totals, F.lit(0).cast("long")),
            lambda before: F.flatten(
                F.transform(blocks, lambda b, k: F.slice(fold(b, F.get(before, k)), F.lit(2), F.lit(_BLOCK)))
            ),
        )

    return let(values, over)


def located(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` as an array of ``start, end, found``.

    A null text has no matches. The pattern must match neither the empty string nor U+FFFF, which
    marks the edges of matches here.
    """
    clean = F.replace(text, F.lit(_EDGE), F.lit("\ufffe"))
    marked = F.regexp_replace(clean, pattern, f"{_EDGE}$0{_EDGE}")

    def place(pieces: Column) -> Column:
        # Pieces alternate: text between matches at even places, matches at odd ones.
        lengths = F.transform(pieces, lambda x: F.char_length(x).cast("long"))
        return let(
            running(lengths, lambda a, b: a + b),
            lambda ends: F.transform(
                F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2)),
                lambda k: F.struct(
                    F.get(ends, k - 1).alias("start"), F.get(ends, k).alias("end"), F.get(pieces, k).alias("found")
                ),
            ),
        )

    none = F.array().cast(SPAN_TYPE)
    return let(
        marked,
        lambda m: F.when(m.contains(_EDGE), let(F.split(m, _EDGE, -1), place)).otherwise(none),
    )


def kinds_in_order(spans: dict[str, Column]) -> Column:
    """One array of ``start, rank, kind, end`` from an array of spans per kind.

    Sorted by start, then by the order in which the kinds are given.
    """

    def named(places: Column, rank: int, kind: str) -> Column:
        return F.transform(
            places, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"])
        )

    parts = [named(places, rank, kind) for rank, (kind, places) in enumerate(spans.items())]
    return F.array_sort(F.concat(*parts))


def as_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
