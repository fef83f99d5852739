"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are searched by a generalised pigeonhole: their 64 bits are split into parts, with
correlated bits together. Two fingerprints within ``d`` bits must lie within ``t_i`` bits of each
other in at least one part ``i`` whenever the thresholds add up to ``d - parts + 1``. So each
fingerprint chooses its own thresholds, by dynamic programming on the number of candidates it
expects from each part, looks up every value within them, and verifies what it finds.

The work runs on distinct fingerprints, so exact copies of a text cost nothing after the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwater.llm.components import connected_components
from headwater.session import checkpoint_root

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Two parts of 32 bits: a looked-up value is shared by chance once in four billion fingerprints.
PARTS = 2
# A fingerprint is frequent if one row in so many has it, so there are at most so many frequent ones.
FREQUENT_ONE_IN = 1000
_HASHES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles: a bit is 1 if over half of the shingles' hashes have it.

    Words are separated by ASCII white space and compared with A-Z in lower case. A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    first, last = (ends - lengths).tolist(), ends[min(len(words), shingle_words) - 1 :].tolist()
    ones, count = np.zeros(BITS, np.int64), len(last)
    for at in range(0, count, _HASHES_AT_ONCE):
        places = zip(first[at : at + _HASHES_AT_ONCE], last[at : at + _HASHES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in places], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprints(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``key, text_hash, fingerprint`` (a signed long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            columns = [batch.column(0), batch.column(1), pa.array(prints.view(np.int64))]
            yield pa.record_batch(columns, ["key", "text_hash", "fingerprint"])

    rows = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    return rows.mapInArrow(hashed, f"key {dict(rows.dtypes)['key']}, text_hash long, fingerprint long")


def _bits(prints: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per fingerprint, lowest bit first."""
    return np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both bits ``i`` and ``j`` set (64 x 64)."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float64)
            total += bits.T @ bits
            rows += len(bits)
        cells = np.append(total.ravel(), rows).astype(np.int64)
        yield pa.record_batch([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    counted = prints.select("fingerprint").mapInArrow(together, "cell long, n long")
    cells = np.zeros(BITS * BITS + 1)
    for row in counted.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        cells[row["cell"]] = row["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def bit_parts(rows: int, together: np.ndarray, parts: int = PARTS) -> list[list[int]]:
    """The 64 bits in ``parts`` groups of about equal size, correlated bits in the same group."""
    share = together / max(rows, 1)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    related = np.abs(share - np.outer(ones, ones)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, groups = list(range(BITS)), []
    for left in range(parts, 0, -1):
        size = len(free) // left
        group = [max(free, key=lambda b: related[b, free].sum())]
        while len(group) < size:
            group.append(max((b for b in free if b not in group), key=lambda b: related[b, group].sum()))
        free = [b for b in free if b not in group]
        groups.append(sorted(group))
    return groups


def _flips(bits: list[int], distance: int) -> np.ndarray:
    """Masks that change up to ``distance`` of ``bits``."""
    chosen = [c for n in range(distance + 1) for c in combinations(bits, n)]
    return np.array([sum(1 << b for b in c) for c in chosen], np.uint64)


def thresholds(prints: np.ndarray, groups: list[list[int]], ones: np.ndarray, rows: int, distance: int) -> np.ndarray:
    """For each fingerprint the threshold of each part (-1: part not looked up), at the least cost.

    The cost of a threshold is the number of values to look up plus the candidates expected among
    ``rows`` fingerprints whose bits are set with chances ``ones``.
    """
    total = distance - len(groups) + 1
    bits = _bits(prints)
    best = np.full((len(prints), total + len(groups) + 1), np.inf)
    best[:, 0] = 0
    picks = []
    for group in groups:
        differs = np.where(bits[:, group] == 1, 1 - ones[group], ones[group])
        exactly = np.zeros((len(prints), total + len(groups)))
        exactly[:, 0] = 1
        for chance in differs.T:
            exactly[:, 1:] = exactly[:, 1:] * (1 - chance)[:, None] + exactly[:, :-1] * chance[:, None]
            exactly[:, 0] *= 1 - chance
        within = np.cumsum(exactly, axis=1) * rows
        cost = np.stack([np.zeros(len(prints))] + [within[:, t] + len(_flips(group, t)) for t in range(distance + 1)], 1)
        options = np.full((len(prints), best.shape[1], cost.shape[1]), np.inf)
        for step in range(min(cost.shape[1], best.shape[1])):
            options[:, step:, step] = best[:, : best.shape[1] - step] + cost[:, step, None]
        picks.append(options.argmin(axis=2))
        best = options.min(axis=2)
    at, chosen = np.full(len(prints), total + len(groups)), []
    for pick in reversed(picks):
        step = pick[np.arange(len(prints)), at]
        chosen.append(step - 1)
        at = at - step
    return np.stack(chosen[::-1], axis=1)


def near_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE, parts: int = PARTS) -> DataFrame:
    """All pairs ``a > b`` of the distinct ``fingerprint`` values that differ in up to ``distance`` bits."""
    rows, together = bit_statistics(prints)
    groups = bit_parts(rows, together, min(parts, distance + 1))
    masks = [np.uint64(sum(1 << b for b in group)) for group in groups]
    ones = np.diag(together) / max(rows, 1)

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(values), 4096):
                some = values[at : at + 4096]
                limits = thresholds(some, groups, ones, rows, distance)
                for part, (group, mask) in enumerate(zip(groups, masks)):
                    for limit in np.unique(limits[:, part][limits[:, part] >= 0]):
                        own = some[limits[:, part] == limit]
                        flips = _flips(group, int(limit))
                        found = ((own & mask)[:, None] ^ flips[None, :]).ravel()
                        yield pa.record_batch(
                            [
                                pa.array(np.full(len(found), part, np.int32)),
                                pa.array(found.view(np.int64)),
                                pa.array(np.repeat(own, len(flips)).view(np.int64)),
                            ],
                            ["part", "value", "a"],
                        )

    values = prints.select("fingerprint")
    probes = values.mapInArrow(looked_up, "part int, value long, a long")
    signed = [int(m.view(np.int64)) for m in masks]
    own = F.array(*[F.struct(F.lit(k).alias("part"), F.col("b").bitwiseAND(F.lit(m)).alias("value")) for k, m in enumerate(signed)])
    index = values.select(F.col("fingerprint").alias("b")).select("b", F.inline(own))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return probes.join(index, ["part", "value"]).where((F.col("a") > F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``key, fingerprint, component_id, text_hash`` of every row.

    ``component_id`` is the smallest key that links of up to ``distance`` bits lead to, the row's
    own key included. Rows without words share fingerprint 0 and are linked like all others. Rows
    with a null key get the smallest other key of their component, or null if there is none.
    """
    checkpoint_root(documents.sparkSession)
    prints = with_fingerprints(documents, key, text, shingle_words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("key").alias("least"), F.count("*").alias("copies")).checkpoint()
    linked = connected_components(near_fingerprints(classes, distance)).checkpoint()
    members = linked.join(classes, F.col("node") == F.col("fingerprint")).select("node", "component", "least")
    lowest = members.groupBy("component").agg(F.min("least").alias("lowest"))
    moved = members.join(lowest, "component").select(F.col("node").alias("fingerprint"), "lowest")
    component = classes.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest", "least").alias("component_id"), "copies"
    )
    return _joined_to_rows(prints, component.checkpoint()).select(
        F.col("key").alias(key), "fingerprint", "component_id", "text_hash"
    )


def _joined_to_rows(prints: DataFrame, component: DataFrame) -> DataFrame:
    """``prints`` with their component. Rows of frequent fingerprints stay where they are.

    Sent to one task by fingerprint, a large group of copies would hold up the join. The components
    of frequent fingerprints are few at any data size, so they are broadcast instead.
    """
    frequent = F.col("copies") * FREQUENT_ONE_IN >= prints.count()
    few = F.broadcast(component.where(frequent))
    others = prints.join(few, "fingerprint", "left_anti").join(component.where(~frequent), "fingerprint")
    return prints.join(few, "fingerprint").unionByName(others)


def near_duplicate_report(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's fingerprint as 16 hexadecimal digits, and its component."""
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(documents, key, text).select(F.col(key), digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each component of near duplicates: the one with the smallest key.

    Of rows that share this key one stays. A row with a null key stays only if its component has no
    other keys, and then it is the only one.
    """
    checkpoint_root(documents.sparkSession)
    # The checkpoint fixes the numbers, which tell rows apart that are equal in all columns.
    number = F.monotonically_increasing_id().alias("number")
    rows = documents.select(F.struct("*").alias("row"), number).checkpoint()
    place = F.struct(F.col("row")[key].isNull().alias("no_key"), F.col("row")[key].alias("key"), "number")
    marked = near_duplicates(rows.select(place.alias("place"), F.col("row")[text].alias("text")), "place", "text")
    copies = marked.where(F.col("place")["number"] != F.col("component_id")["number"]).select("place.number")
    return rows.join(copies, "number", "left_anti").select("row.*")
