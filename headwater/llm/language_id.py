"""Language identification by character language models with interpolated Kneser-Ney smoothing.

One 4-gram model per language is counted by Spark on a bounded sample of labelled documents. The
n-grams of all languages lie in one sorted array of 64-bit codes beside a table of their log
probabilities, so a text takes one binary search per letter whatever the number of languages. The
language with the lowest cross-entropy per letter wins; a text is rejected if even that one is
higher than texts of the language ever have, allowing for its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
# Labelled documents to learn from, about so many of each language; whole texts are used.
SAMPLE_DOCUMENTS = 1000
DISCOUNT = 0.75
UNKNOWN = "und"
# A text is rejected beyond so many standard errors plus a fixed slack in nats per letter.
REJECT_ERRORS = 6.0
REJECT_SLACK = 0.5
_LETTERS_AT_ONCE = 1 << 19


class Model(NamedTuple):
    """``codes[n]``, ``chances[n]``: sorted n-grams and their log probabilities, a column per language.

    ``histories[n]``, ``rests[n]``: sorted (n-1)-grams and the log weight they leave to shorter n-grams.
    """

    languages: list[str]
    codes: list[np.ndarray]
    chances: list[np.ndarray]
    histories: list[np.ndarray]
    rests: list[np.ndarray]
    usual: np.ndarray
    spread: np.ndarray


@cache
def _symbols() -> np.ndarray:
    """For every code point its letter in lower case as a 16-bit symbol, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            table[point] = min(ord(letter.lower()[0]), 0xFFFF)
    return table


def _grams(text: str) -> np.ndarray:
    """The 4-gram ending at each letter or word end, 16 bits per symbol; runs of non-letters are one 0."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = _symbols()[points]
    letter = np.append(symbols, 0) != 0
    kept = np.append(symbols, 0)[letter | np.append(False, letter[:-1])].astype(np.uint64)
    padded = np.append(np.zeros(ORDER - 1, np.uint64), kept)
    grams = np.zeros(len(kept), np.uint64)
    for k in range(ORDER):
        grams = (grams << np.uint64(16)) | padded[k : k + len(kept)]
    return grams


def _suffix(codes: np.ndarray, order: int) -> np.ndarray:
    return codes & np.uint64((1 << (16 * order)) - 1)


def _find(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``codes`` in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return at, table[at] == codes


def _log_chances(model: Model, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Log probability of each n-gram's last symbol after the others, a column per language."""
    if order == 0:
        return np.full((len(codes), len(model.languages)), -np.log(1 << 16))
    at, there = _find(model.codes[order], codes)
    found = model.chances[order][at] if len(model.codes[order]) else np.zeros((len(codes), len(model.languages)))
    if not there.all():
        rare = codes[~there]
        lower = _log_chances(model, _suffix(rare, order - 1), order - 1)
        at, there_too = _find(model.histories[order], rare >> np.uint64(16))
        if there_too.any():
            lower = lower + np.where(there_too[:, None], model.rests[order][at], 0)
        found[~there] = lower
    return found


def _build(languages: list[str], counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Model:
    """The smoothed models from each language's distinct 4-grams and their counts."""
    size = len(languages)
    empty = [np.zeros(0, np.uint64)] * (ORDER + 1), [np.zeros((0, size))] * (ORDER + 1)
    model = Model(languages, list(empty[0]), list(empty[1]), list(empty[0]), list(empty[1]), np.zeros(size), np.ones(size))
    by_order = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        # Below the highest order an n-gram counts once for each different symbol before it.
        by_order[order] = {
            k: np.unique(_suffix(codes, order), return_counts=True) for k, (codes, _) in by_order[order + 1].items()
        }
    for order in range(1, ORDER + 1):
        codes = np.unique(np.concatenate([c for c, _ in by_order[order].values()]))
        histories = np.unique(codes >> np.uint64(16))
        lower = np.exp(_log_chances(model, _suffix(codes, order - 1), order - 1))
        place = np.searchsorted(histories, codes >> np.uint64(16))
        chances, rests = np.zeros((len(codes), size)), np.zeros((len(histories), size))
        for column, language in enumerate(languages):
            own, n = by_order[order][language]
            count = np.zeros(len(codes))
            count[np.searchsorted(codes, own)] = n
            total = np.bincount(place, count, len(histories))
            followers = np.bincount(place, count > 0, len(histories))
            rest = np.where(total > 0, DISCOUNT * followers / np.maximum(total, 1), 1.0)
            seen = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[place]
            chances[:, column] = np.log(seen + rest[place] * lower[:, column])
            rests[:, column] = np.log(rest)
        model.codes[order], model.chances[order] = codes, chances.astype(np.float32)
        model.histories[order], model.rests[order] = histories, rests.astype(np.float32)
    return model


def cross_entropy(model: Model, text: str | None) -> tuple[int, np.ndarray]:
    """The number of symbols in a text, and per language the mean of their negative log probabilities."""
    grams = _grams(text or "")
    total = np.zeros(len(model.languages))
    for at in range(0, len(grams), _LETTERS_AT_ONCE):
        total -= _log_chances(model, grams[at : at + _LETTERS_AT_ONCE]).sum(0, dtype=np.float64)
    return len(grams), total / max(len(grams), 1)


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> Model:
    """Learn from rows with a language, from about ``SAMPLE_DOCUMENTS`` of each chosen by their key's hash."""
    known = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = {r["language"]: r["count"] for r in known.groupBy(F.col(language).alias("language")).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return _build([], {"": (np.zeros(0, np.uint64), np.zeros(0))})
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, SAMPLE_DOCUMENTS / n)])
    chosen = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < share[F.col(language)] * 1_000_000
    sample = known.where(chosen).select(F.col(language).alias("language"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams, n = np.unique(_grams(body.as_py()), return_counts=True)
                names = pa.array([name]).take(pa.array(np.zeros(len(grams), np.int64)))
                yield pa.record_batch([names, pa.array(grams.view(np.int64)), pa.array(n)], ["language", "gram", "n"])

    counted = sample.mapInArrow(count, "language string, gram long, n long")
    table = counted.groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(table["language"].to_pylist(), object)
    grams, n = table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy()
    counts = {}
    for name in languages:
        own = names == name
        order = np.argsort(grams[own])
        counts[name] = grams[own][order], n[own][order]
    return _calibrated(_build(languages, counts), sample)


def _calibrated(model: Model, sample: DataFrame) -> Model:
    """``model`` with the usual cross-entropy of each language's texts and its spread per letter."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            pairs = [cross_entropy(model, body.as_py()) for body in batch.column(1)]
            own = [float(bits[model.languages.index(name)]) for name, (_, bits) in zip(names, pairs)]
            columns = [pa.array(names), pa.array([size for size, _ in pairs], pa.int64()), pa.array(own, pa.float64())]
            yield pa.record_batch(columns, ["language", "size", "bits"])

    measured = sample.mapInArrow(measure, "language string, size long, bits double").where("size > 0")
    usual = F.sum(F.col("bits") * F.col("size")) / F.sum("size")
    square = F.avg(F.col("size") * F.col("bits") * F.col("bits"))
    parts = measured.groupBy("language").agg(
        usual.alias("usual"), square.alias("square"), F.avg(F.col("size") * F.col("bits")).alias("cross"), F.avg("size").alias("size")
    )
    for row in parts.collect():
        column = model.languages.index(row["language"])
        variance = row["square"] - 2 * row["usual"] * row["cross"] + row["usual"] ** 2 * row["size"]
        model.usual[column], model.spread[column] = row["usual"], max(variance, 0) ** 0.5
    return model


def identify(documents: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, text_hash, lang_pred, score, rejected`` of every row.

    ``score`` is the winner's share of the languages' likelihoods per letter. A text that is null or
    has no letters gets ``und`` with score 0 and is rejected.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def label(body: str | None) -> tuple[str, float, bool]:
        own = shared.value
        size, bits = cross_entropy(own, body)
        if not size or not own.languages:
            return UNKNOWN, 0.0, True
        best = int(bits.argmin())
        limit = own.usual[best] + REJECT_ERRORS * own.spread[best] / size**0.5 + REJECT_SLACK
        return own.languages[best], float(1 / np.exp(bits[best] - bits).sum()), bool(bits[best] > limit)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [label(body.as_py()) for body in batch.column(2)]
            names, scores, rejected = (list(x) for x in zip(*found)) if found else ([], [], [])
            columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), *columns], ["key", "text_hash", "lang_pred", "score", "rejected"]
            )

    rows = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    schema = f"key {dict(rows.dtypes)['key']}, text_hash long, lang_pred string, score double, rejected boolean"
    return rows.mapInArrow(predict, schema).withColumnRenamed("key", key)


def held_out_report(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Predictions for every document by a model that never sees a quarter of them.

    ``held_out`` marks that quarter, chosen by the CRC-32 of the key's text.
    """
    held_out = F.crc32(F.col(key).cast("string")) % 4 == 2
    model = train(documents.where(~held_out), key)
    return identify(documents, model, key).select(F.col(key), held_out.alias("held_out"), "lang_pred", "score", "rejected")


def drop_unidentified(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without those whose text is in none of the languages that their labels name."""
    rejected = identify(documents, train(documents, key, text), key, text).where("rejected")
    bad = rejected.select(F.col(key).alias("bad_key"), F.col("text_hash").alias("bad_hash"))
    rows = documents.select(F.struct("*").alias("row"))
    same = F.col("row")[key].eqNullSafe(F.col("bad_key")) & (F.xxhash64(F.col("row")[text]) == F.col("bad_hash"))
    return rows.join(bad, same, "left_anti").select("row.*")
