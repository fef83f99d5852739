"""Packing tokenised documents into training sequences of about equal attention cost.

A document of n tokens costs n, plus a share of n squared for attention. Documents are placed longest
first, each in the sequence that costs least so far among those with room for it. Where none has room,
the document is cut to fill the one with most room, and the rest goes on. The sequences of a window hold
exactly its tokens: full ones, and shorter ones whose lengths are powers of two, so nothing is padded.

Each task packs its own documents, one window of bounded size after another. No row is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from headwater.llm.batches import small_blocks

SEQUENCE_TOKENS = 4096
# The length at which attention costs a document as much as all other work on its tokens.
EVEN_COST_TOKENS = 24_576
# Tokens that are packed together, four bytes each in memory.
WINDOW_TOKENS = 1 << 21
# Encoded chunks that a worker remembers before it starts anew.
KNOWN_CHUNKS = 1 << 20


class ChunkEncoder:
    """Token ids of texts, as little-endian 32-bit numbers.

    Tokens never reach over white space, so every distinct chunk between blanks is encoded once.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        # Names of special tokens inside a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        chunks = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        new = set().union(*chunks).difference(self.known)
        # A comma or full stop after letters and digits is a token of its own.
        stopped = {chunk for chunk in new if chunk[-1:] in (",", ".") and chunk[:-1].isalnum()}
        whole = list((new - stopped | {chunk[:-1] for chunk in stopped} | {",", "."}).difference(self.known))
        for chunk, found in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            self.known[chunk] = np.array(found.ids, "<u4").tobytes()
        self.known |= {chunk: self.known[chunk[:-1]] + self.known[chunk[-1]] for chunk in stopped}
        return [b"".join(map(self.known.__getitem__, own)) for own in chunks]


@lru_cache(1)
def _encoder(vocabulary: Broadcast) -> ChunkEncoder:
    """One encoder per Python worker, so that chunks known from one task serve later ones."""
    return ChunkEncoder(vocabulary.value)


def balance(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that place every token of ``lengths`` once."""
    full, rest = divmod(sum(lengths), capacity)
    sizes = [capacity] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    room, cost = sizes.copy(), [0.0] * len(sizes)
    pieces = [(-length, document, 0) for document, length in enumerate(lengths) if length]
    heapify(pieces)
    # Sequences with room for the piece at hand, cheapest first, and those without, roomiest first.
    fitting = [(0.0, sequence) for sequence in range(len(sizes))]
    tight: list[tuple[int, int]] = []
    placed = []
    while pieces:
        length, document, start = heappop(pieces)
        length = -length
        while tight and -tight[0][0] >= length:
            sequence = heappop(tight)[1]
            heappush(fitting, (cost[sequence], sequence))
        while fitting and room[fitting[0][1]] < length:
            sequence = heappop(fitting)[1]
            heappush(tight, (-room[sequence], sequence))
        taken = length
        if fitting:
            sequence = heappop(fitting)[1]
        else:
            sequence = heappop(tight)[1]
            taken = room[sequence]
            heappush(pieces, (taken - length, document, start + taken))
        placed.append((document, start, taken, sequence, sizes[sequence] - room[sequence]))
        room[sequence] -= taken
        cost[sequence] += taken + taken * taken / EVEN_COST_TOKENS
        if room[sequence]:
            heappush(fitting, (cost[sequence], sequence))
    return placed


def pack_tokens(documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                capacity: int = SEQUENCE_TOKENS, end_id: int = 2) -> DataFrame:
    """The pieces of every document: ``key, start, length, ids, doc_tokens, sequence_id, offset``.

    A document is its token ids and ``end_id``; a null or empty text is ``end_id`` alone. ``ids`` holds a
    piece's tokens as little-endian 32-bit numbers, ``start`` its place in the document and ``offset`` the
    place in the sequence. Every row is a document of its own, also if its key is null or repeats, and other
    columns take no part. Sequence numbers follow the partitions of ``documents``: write the result once.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        next_id = TaskContext.get().partitionId() << 33

        def packed(keys: list[pa.Array], texts: list[bytes]) -> pa.RecordBatch:
            nonlocal next_id
            placed = balance([len(ids) // 4 for ids in texts], capacity)
            document, start, length, sequence, offset = np.array(placed, np.int64).reshape(-1, 5).T
            ids = [texts[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in placed]
            tokens = np.array([len(ids) // 4 for ids in texts], np.int64)[document]
            columns = [pa.concat_arrays(keys).take(pa.array(document)), start, length, pa.array(ids, pa.binary()), tokens, sequence + next_id, offset]
            next_id += int(sequence.max()) + 1
            return pa.record_batch(columns, ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        keys, texts, held = [], [], 0
        for batch in small_blocks(batches):
            encoded = [ids + end for ids in encoder.encode(batch.column(1).to_pylist())]
            first = 0
            for row, ids in enumerate(encoded, 1):
                texts.append(ids)
                held += len(ids) // 4
                if held >= WINDOW_TOKENS:
                    yield packed([*keys, batch.column(0)[first:row]], texts)
                    keys, texts, held, first = [], [], 0, row
            keys.append(batch.column(0)[first:])
        if texts:
            yield packed(keys, texts)

    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"key {dict(rows.dtypes)['key']}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(pack, schema).withColumnRenamed("key", key)


def packed_tokens_report(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """The pieces of every document, with a checksum in place of their tokens."""
    pieces = pack_tokens(documents, tokenizer_file)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
