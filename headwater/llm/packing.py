"""Packing documents into training sequences of a fixed number of words.

Best fit, longest first: open sequences are ordered by the room they have left, and the search goes
from the tightest one that is long enough to the next until one has no conflict. Every sequence
carries a bitmap of its duplicate clusters, of which it takes one document each, and one of its
sources, of which it takes a few documents each.

Documents are dealt by row number into groups of bounded size that are packed on their own, so a
large source or cluster is spread over all tasks, even if its rows are all equal.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwater.session import checkpoint_root

SEQUENCE_WORDS = 4096
PER_SOURCE = 4
GROUP_DOCUMENTS = 8192


def best_fit(
    pieces: list[tuple[int, object, object]], capacity: int = SEQUENCE_WORDS, per_source: int = PER_SOURCE
) -> list[tuple[int, int]]:
    """For each piece ``(words, source, cluster)`` its sequence and the word at which it starts there."""
    sources: dict[object, int] = {}
    clusters: dict[object, int] = {}
    room: list[tuple[int, int]] = []
    taken: list[tuple[int, int]] = []
    placed: list[tuple[int, int]] = [(0, 0)] * len(pieces)
    for item in sorted(range(len(pieces)), key=lambda k: -pieces[k][0]):
        words, source, cluster = pieces[item]
        shift = per_source * sources.setdefault(source, len(sources))
        own_source, own_cluster = ((1 << per_source) - 1) << shift, 1 << clusters.setdefault(cluster, len(clusters))
        at = bisect_left(room, (words, -1))
        while at < len(room):
            by_source, by_cluster = taken[room[at][1]]
            if not by_cluster & own_cluster and by_source & own_source != own_source:
                break
            at += 1
        if at < len(room):
            left, sequence = room.pop(at)
        else:
            left, sequence = capacity, len(taken)
            taken.append((0, 0))
        by_source, by_cluster = taken[sequence]
        # The lowest free bit of the source's field is taken.
        next_bit = 1 << (shift + ((by_source & own_source) >> shift).bit_count())
        taken[sequence] = by_source | next_bit, by_cluster | own_cluster
        placed[item] = sequence, capacity - left
        insort(room, (left - words, sequence))
    return placed


def pack_documents(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    capacity: int = SEQUENCE_WORDS,
    per_source: int = PER_SOURCE,
) -> DataFrame:
    """The place of every document: ``sequence, start, key, first_word, n_words, text_hash``.

    A document longer than a sequence is cut into pieces, one row each; ``first_word`` is where a
    piece begins in its document. Documents with the same text are one duplicate cluster, and null
    sources are one source. A document without words has one row with a null ``sequence``.
    """
    words = F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), ""))
    checkpoint_root(documents.sparkSession)
    # The checkpoint fixes the numbers.
    rows = documents.select(
        F.col(key).alias("key"),
        F.xxhash64(text).alias("text_hash"),
        # As text, a null stays a null in pandas. A NaN would differ from every other.
        F.col(source).cast("string").alias("source"),
        words.alias("words"),
        F.monotonically_increasing_id().alias("number"),
    ).checkpoint()
    groups = max(1, math.ceil(rows.count() / GROUP_DOCUMENTS))
    dealt = F.pmod(F.xxhash64("number"), F.lit(groups)).alias("part")
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("words") - 1, F.lit(0)), F.lit(capacity)))
    pieces = rows.select(dealt, "*", starts.alias("first_word"))
    n_words = F.least(F.col("words") - F.col("first_word"), F.lit(capacity)).alias("n_words")
    pieces = pieces.select("part", "key", "text_hash", "source", "first_word", n_words)
    # A full piece is a sequence of its own.
    alone = (F.col("n_words") == capacity) | (F.col("n_words") == 0)
    name = F.when(F.col("n_words") > 0, F.concat(F.lit("full-"), F.monotonically_increasing_id()))
    whole = pieces.where(alone).select(name.alias("sequence"), F.lit(0).alias("start"), "key", "first_word", "n_words", "text_hash")

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n_words", "text_hash", "first_word"], ignore_index=True)
        items = list(zip(group["n_words"].tolist(), group["source"].tolist(), group["text_hash"].tolist()))
        placed = best_fit(items, capacity, per_source)
        group["sequence"] = [f"{part}-{sequence}" for part, (sequence, _) in zip(group["part"], placed)]
        group["start"] = [start for _, start in placed]
        return group[["sequence", "start", "key", "first_word", "n_words", "text_hash"]]

    schema = f"sequence string, start int, key {dict(rows.dtypes)['key']}, first_word int, n_words int, text_hash long"
    packed = pieces.where(~alone).groupBy("part").applyInPandas(pack, schema)
    return packed.unionByName(whole).withColumnRenamed("key", key)
