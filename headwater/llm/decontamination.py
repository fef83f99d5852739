"""Overlap of documents with benchmark items, by n-grams of words.

The benchmark's distinct word windows go to every task as a hash table; each document's windows are
looked up in it and hits are verified word by word. A benchmark too large for one table is looked
up in several passes, each with a bounded share of the windows.

Only SQL functions are used. Documents are never shuffled, only their hits and word counts.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwater.llm.spans import let, running
from headwater.session import checkpoint_root

WINDOW_WORDS = 13
# Windows in one broadcast table: about 300 bytes each, so 150 MB at most.
WINDOWS_PER_PASS = 500_000
# A document is contaminated if at least one word in so many is part of a benchmark window.
CONTAMINATED_ONE_IN = 20


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    pieces = F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(pieces, ""), F.array().cast("array<string>"))


def _window_hash(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, start + k) for k in range(length)])


def benchmark_windows(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct windows of all items: ``window`` (its words) and ``items`` (the keys it occurs in).

    An item of fewer than 13 words is one window; an item without words has none.
    """
    words = items.select(F.col(key).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    return (
        words.where(F.size("words") > 0)
        .select("item", "words", starts.alias("start"))
        .groupBy(F.slice("words", F.col("start"), length).alias("window"))
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )


def _hits(words: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Every place in ``words`` where a window occurs: the document, ``start, end`` and ``items``."""
    keyed = windows.select(
        F.coalesce(*[F.when(F.size("window") == n, _window_hash(F.col("window"), F.lit(0), n)) for n in lengths]).alias(
            "hash"
        ),
        "window",
        "items",
    )
    # The outer form keeps the optimiser from adding a filter that would split every text twice.
    places = words.select("key", "text_hash", "words", F.posexplode_outer("words").alias("start", "word"))
    hashes = [_window_hash(F.col("words"), F.col("start"), n) for n in lengths]
    hashed = places.withColumn("hash", hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes)))
    same_words = F.slice("words", F.col("start") + 1, F.size("window")) == F.col("window")
    return (
        hashed.join(F.broadcast(keyed), "hash")
        .where(same_words)
        .select(
            "key",
            "text_hash",
            F.col("start").cast("long").alias("start"),
            (F.col("start") + F.size("window")).cast("long").alias("end"),
            "items",
        )
    )


def benchmark_overlap(
    documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id"
) -> DataFrame:
    """How much of every document occurs in benchmark items.

    One row per input row: ``key``, ``text_hash``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a benchmark window), ``items`` (sorted keys of the items those windows belong to)
    and ``contaminated``. Null and empty texts have no words and no hits; items with null keys
    count for ``n_hit`` only.
    """
    checkpoint_root(documents.sparkSession)
    windows = benchmark_windows(items, item_key, text).checkpoint()
    sizes = windows.groupBy(F.size("window").alias("n")).count().collect()
    lengths = sorted(r["n"] for r in sizes)
    passes = math.ceil(sum(r["count"] for r in sizes) / WINDOWS_PER_PASS)
    body = F.col(text)
    words = documents.select(F.col(key).alias("key"), F.xxhash64(body).alias("text_hash"), words_of(body).alias("words"))
    counted = words.select("key", "text_hash", F.size("words").cast("long").alias("n_words"))
    nothing = {"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>")}
    if not passes:
        found = counted.withColumns(nothing)
    else:
        shares = [windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k) for k in range(passes)]
        hits = _hits(words, shares[0], lengths)
        for share in shares[1:]:
            hits = hits.unionAll(_hits(words, share, lengths))
        found = counted.join(*_per_document(hits), "left").select(
            "key",
            "text_hash",
            "n_words",
            *[F.coalesce(name, empty).alias(name) for name, empty in nothing.items()],
        )
    return found.select(
        F.col("key").alias(key),
        "text_hash",
        "n_words",
        "n_hit",
        "items",
        ((F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def _per_document(hits: DataFrame) -> tuple[DataFrame, Column]:
    """Hits summed up per document, and the condition that joins them to their documents."""
    places = F.array_sort(F.collect_set(F.struct("start", "end")))
    grouped = hits.groupBy(F.col("key").alias("hit_key"), F.col("text_hash").alias("hit_hash")).agg(
        places.alias("places"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    zero = F.lit(0).cast("long")

    def covered(reached: Column) -> Column:
        """Words under any of the places, given how far all places up to each one reach."""
        before = lambda k: F.when(k > 0, F.get(reached, k - 1)).otherwise(zero)
        new = F.transform("places", lambda p, k: F.greatest(zero, p["end"] - F.greatest(p["start"], before(k))))
        return F.aggregate(new, zero, lambda a, b: a + b)

    reached = running(F.transform("places", lambda p: p["end"]), lambda a, b: F.greatest(a, b))
    same = F.col("key").eqNullSafe(F.col("hit_key")) & (F.col("text_hash") == F.col("hit_hash"))
    return grouped.select("hit_key", "hit_hash", let(reached, covered).alias("n_hit"), "items"), same


def overlap_report(documents: DataFrame, items: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document its words, hit words and hit items (their number and a digest of their keys)."""
    return benchmark_overlap(documents, items, key).select(
        F.col(key),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without the contaminated ones; all other rows stay as they are."""
    overlap = benchmark_overlap(documents, items, key, text).where("contaminated")
    bad = overlap.select(F.col(key).alias("bad_key"), F.col("text_hash").alias("bad_hash"))
    rows = documents.select(F.struct("*").alias("row"))
    same = F.col("row")[key].eqNullSafe(F.col("bad_key")) & (F.xxhash64(F.col("row")[text]) == F.col("bad_hash"))
    return rows.join(bad, same, "left_anti").select("row.*")
