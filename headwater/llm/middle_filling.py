"""Fill-in-the-middle examples: each text is cut twice and its parts are put in another order.

A cut falls on a unit boundary: of characters, words or lines. The UTF-8 bytes of a block of texts
are put into character classes, and a wavelet matrix counts each class before any place. Counts of
the classes that begin a unit add up to boundary counts, and bisection on these finds every cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwater.llm.batches import small_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

# Classes of bytes: the rest of a character, and characters by what begins with them.
CONTINUED, INNER, WORD, LINE, LINE_AND_WORD = np.arange(5, dtype=np.uint8)
BEGINNINGS = {"character": (INNER, WORD, LINE, LINE_AND_WORD), "word": (WORD, LINE_AND_WORD), "line": (LINE, LINE_AND_WORD)}


class WaveletMatrix:
    """Counts of each symbol before any place of a sequence, in a few bits a symbol."""

    def __init__(self, symbols: np.ndarray, bits: int = 3):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.levels.append((bit, words, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def count(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each of ``places``."""
        ends = np.append(places, 0)
        for bit, words, before, zeros in self.levels:
            within = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[ends >> 6] + np.bitwise_count(words[ends >> 6] & within)
            ends = zeros + ones if symbol >> bit & 1 else ends - ones
        return ends[:-1] - ends[-1]


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of texts that lie one after another and begin at ``starts``."""
    white = (data == 32) | ((data >= 9) & (data <= 13))
    begins_line = np.concatenate(([True], data[:-1] == 10))
    after_white = np.concatenate(([True], white[:-1]))
    begins_line[starts] = after_white[starts] = True
    begins_word = after_white & ~white
    classes = np.where(begins_line, np.where(begins_word, LINE_AND_WORD, LINE), np.where(begins_word, WORD, INNER))
    return np.where((data & 0xC0) == 0x80, CONTINUED, classes)


def cut_places(data: np.ndarray, edges: np.ndarray, draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and for its two random ``draws`` the units and the byte before which it is cut.

    Text ``k`` lies between ``edges[k]`` and ``edges[k + 1]``. Cuts are given in order.
    """
    first, last = edges[:-1], edges[1:]
    matrix = WaveletMatrix(byte_classes(data, first[first < last]) if len(data) else np.zeros(0, np.uint8))
    begun = lambda places: sum(matrix.count(symbol, places) for symbol in BEGINNINGS[unit])
    before = begun(edges)
    units = np.diff(before)
    wanted = np.sort(draws % (units + 1), axis=0)
    goal = (wanted + before[:-1]).ravel()
    low, high = np.tile(first, 2), np.tile(last, 2)
    while (low < high).any():
        half = (low + high + 1) >> 1
        inside = begun(half) <= goal
        low, high = np.where(inside, half, low), np.where(inside, high, half - 1)
    return units, wanted, low.reshape(2, -1)


def _rearranged(batches: Iterator[pa.RecordBatch], unit: str) -> Iterator[pa.RecordBatch]:
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    for batch in small_blocks(batches):
        texts = batch.column("text").cast(pa.large_string())
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[edges[0] : edges[-1]] if raw else np.zeros(0, np.uint8)
        edges = edges - edges[0]
        draws = np.array([batch.column(c).to_numpy() for c in ("draw_1", "draw_2")])
        units, wanted, places = cut_places(data, edges, draws, unit)
        forms = batch.column("form").to_pylist()
        view, outputs = data.data, []
        for form, start, one, two, end in zip(forms, edges.tolist(), *places.tolist(), edges[1:].tolist()):
            if form == "plain":
                outputs.append(bytes(view[start:end]))
            elif form == "psm":
                outputs.append(b"".join((p, view[start:one], s, view[two:end], m, view[one:two])))
            else:
                outputs.append(b"".join((s, view[two:end], p, view[start:one], m, view[one:two])))
        plain = np.array([form == "plain" for form in forms], bool)
        columns = [
            batch.column("key"), pa.array(units), batch.column("form"),
            pa.array(wanted[0], mask=plain), pa.array(wanted[1] - wanted[0], mask=plain),
            pa.array(outputs, pa.large_binary()).view(pa.large_string()).cast(pa.string()),
        ]
        yield pa.record_batch(columns, ["key", "n", "form", "prefix_units", "middle_units", "output"])


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "character",
                   seed: int = 1) -> DataFrame:
    """Every text as a training example: ``key, n, form, prefix_units, middle_units, output``.

    ``n`` counts the text's units. Two draws from the key's hash choose the cuts, another two the form:
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``, the text as it is,
    whose cuts are null. Empty texts and texts that hold one of the marks stay plain, and a null text
    counts as empty. Equal keys have equal draws; a null key draws like an empty one. What stands before
    the first word stays in front of every cut. Other columns take no part.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | body.contains(mark)
    form = (
        F.when((body == "") | marked | (draw(2) % 100 >= 100 - PLAIN_PERCENT), "plain")
        .when(draw(3) % 100 < SUFFIX_FIRST_PERCENT, "spm")
        .otherwise("psm")
    )
    rows = documents.select(
        F.col(key).alias("key"), body.alias("text"), draw(0).alias("draw_1"), draw(1).alias("draw_2"), form.alias("form")
    )
    schema = f"key {dict(rows.dtypes)['key']}, n long, form string, prefix_units long, middle_units long, output string"
    return rows.mapInArrow(lambda batches: _rearranged(batches, unit), schema).withColumnRenamed("key", key)


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )


def middle_filling_report(documents: DataFrame) -> DataFrame:
    """Per document the cuts in code points, and digests of the example and of the text rebuilt from it."""
    digest = lambda value: F.sha2(value.cast("binary"), 256)
    return fill_in_middle(documents).select(
        "doc_id", "n", "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        digest(F.col("output")).alias("output_sha256"),
        digest(restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
