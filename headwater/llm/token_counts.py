"""Token counts of documents under a public merge-based (BPE) vocabulary, by a shared trie.

The distinct pre-tokens of a batch are walked in sorted order, which is the depth-first order of
their trie. Each trie node, a prefix, is solved once for all pre-tokens that share it: from shorter
prefixes it takes the last token of its own encoding and its number of tokens. The number at the
node where a pre-token ends is that pre-token's count.

A token can be the last one of a prefix if the merges keep it apart from the token before it. Only
one can, so the counts are exactly those of the vocabulary's own tokenizer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# A pre-token starts with its spaces; no piece of the vocabulary has a space after another character.
_PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def read_pieces(model_file: str) -> dict[str, float]:
    """The pieces of a sentencepiece model and their scores; a higher score merges first."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    normal = (i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in normal}


class PrefixCounter:
    """Counts the tokens of pre-tokens given in sorted order, solving each shared prefix once."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.sizes: dict[str, set[int]] = {}
        for piece in pieces:
            self.sizes.setdefault(piece[-3:], set()).add(len(piece))
        self.ending = lru_cache(1 << 17)(self._ending)
        self.apart = lru_cache(1 << 18)(self._apart)
        self.word = ""
        self.last, self.count = [""], [0]

    def _ending(self, tail: str) -> list[int]:
        """Lengths, longest first, of the pieces that can end where the text ends in ``tail``."""
        return sorted(set().union(*(self.sizes.get(tail[k:], ()) for k in range(len(tail)))), reverse=True)

    def _apart(self, left: str, right: str) -> bool:
        """Whether the merges of ``left + right`` end in exactly these two tokens."""
        parts = list(left + right)
        while len(parts) > 1:
            scores = [self.pieces.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == float("-inf"):
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [left, right]

    def tokens(self, word: str) -> int:
        pieces, last, count = self.pieces, self.last, self.count
        shared = len(commonprefix((self.word, word)))
        del last[shared + 1 :], count[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            for size in self.ending(word[max(0, end - 3) : end]):
                start = end - size
                piece = word[start:end] if start >= 0 else ""
                if piece in pieces and (not last[start] or self.apart(last[start], piece)):
                    last.append(piece)
                    count.append(count[start] + 1)
                    break
            else:
                # A character outside the vocabulary is one token per byte, and merges with nothing.
                last.append("")
                count.append(count[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass")))
        self.word = word
        return count[-1]


@lru_cache(1)
def _solver(shared: Broadcast) -> PrefixCounter:
    """One solver per Python worker, so that what it learns about pairs of tokens serves later tasks."""
    return PrefixCounter(shared.value)


def count_tokens(documents: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens`` of every row, without begin and end marks. Null and empty texts have none."""
    shared = documents.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solver = _solver(shared)
        for batch in batches:
            texts = [SPACE + t.replace(" ", SPACE) if t else "" for t in batch.column(1).to_pylist()]
            tokens = {word: solver.tokens(word) for word in sorted(set().union(*map(_PRE_TOKEN.findall, texts)))}
            totals = [sum(map(tokens.__getitem__, _PRE_TOKEN.findall(t))) for t in texts]
            yield pa.record_batch([batch.column(0), pa.array(totals, pa.int64())], ["key", "n_tokens"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(count, f"key {dict(rows.dtypes)['key']}, n_tokens long").withColumnRenamed("key", key)
