"""Training examples against brute force: cuts for filling in the middle, and packed tokens."""

import hashlib
import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from headwater.llm import balanced_packing, middle_filling

# Made-up texts with marks, several scripts and odd white space.
TEXTS = ["", None, "a", "é漢字😀 x", "  two\n\nlines\n", "has <S> inside", "<P", "S><P>", "x\x1cy\x85z ́e é E'LL 12,3 <|endoftext|>"]


@pytest.fixture
def documents(spark, odd_documents):
    more = spark.createDataFrame([(1000 + k, t, "en", "a", k) for k, t in enumerate(TEXTS * 9)], odd_documents.schema)
    return odd_documents.unionAll(more)


def expected_example(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    one, two = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:one], text[one:two], text[two:]
    if h[3] % 100 < 20:
        return len(text), "spm", one, two - one, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", one, two - one, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_at_characters_and_can_be_rebuilt(documents, no_documents):
    want = [(r["doc_id"], *expected_example(r["doc_id"], r["text"])) for r in documents.collect()]
    got = middle_filling.fill_in_middle(documents)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    report = middle_filling.middle_filling_report(documents)
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert sorted(r["restored_sha256"] for r in report.collect()) == sorted(digest(r["text"]) for r in documents.collect())
    assert middle_filling.fill_in_middle(no_documents).count() == 0


@pytest.mark.parametrize("unit", ["word", "line"])
def test_cuts_keep_words_and_lines_whole(documents, unit):
    words = lambda text: len(re.findall("[^\t-\r ]+", text))
    texts = {r["doc_id"]: r["text"] or "" for r in documents.where("doc_id is not null").collect()}
    rows = middle_filling.fill_in_middle(documents.where("doc_id is not null"), unit=unit).where("form = 'psm'").collect()
    assert rows
    for row in rows:
        text = texts[row["doc_id"]]
        units = words(text) if unit == "word" else len(text.split("\n")) - text.endswith("\n")
        prefix, rest = row["output"][3:].split("<S>")
        suffix, middle = rest.split("<M>")
        assert row["n"] == units and prefix + middle + suffix == text
        count = lambda part: words(part) if unit == "word" else part.count("\n")
        assert (count(prefix), count(middle)) == (row["prefix_units"], row["middle_units"]) or not suffix


def test_symbol_counts_equal_plain_counting():
    symbols = np.random.default_rng(3).integers(0, 5, 1000).astype(np.uint8)
    matrix = middle_filling.WaveletMatrix(symbols)
    places = np.arange(1001)
    for symbol in range(8):
        assert matrix.count(symbol, places).tolist() == [int((symbols[:k] == symbol).sum()) for k in places]


def test_every_token_is_packed_once_without_padding(documents, no_documents, monkeypatch):
    monkeypatch.setattr(balanced_packing, "WINDOW_TOKENS", 3000)
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    want = sorted([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2] for r in documents.collect())
    unique = documents.selectExpr("monotonically_increasing_id() AS doc_id", "text")
    pieces, sequences = {}, {}
    for row in balanced_packing.pack_tokens(unique, tokenizer_file, capacity=256).collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == row["length"]
        pieces.setdefault(row["doc_id"], []).append((row["start"], ids, row["doc_tokens"]))
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    rebuilt = []
    for own in pieces.values():
        ids = []
        for start, piece, total in sorted(own):
            assert start == len(ids)
            ids += piece
        assert total == len(ids)
        rebuilt.append(ids)
    assert sorted(rebuilt) == want
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256 and end.bit_count() == 1
    assert balanced_packing.pack_tokens(no_documents, tokenizer_file).count() == 0


def test_documents_go_to_the_cheapest_sequence_with_room():
    # Two sequences of 8: the long ones go apart, then each next one to the cheaper side.
    placed = balanced_packing.balance([5, 4, 3, 2, 2], capacity=8)
    assert placed == [(0, 0, 5, 0, 0), (1, 0, 4, 1, 0), (2, 0, 3, 1, 4), (3, 0, 2, 0, 5), (4, 0, 1, 0, 7), (4, 1, 1, 1, 7)]
    lengths = np.random.default_rng(1).integers(1, 900, 3000).tolist()
    cost = {}
    for _, _, length, sequence, _ in balanced_packing.balance(lengths):
        cost[sequence] = cost.get(sequence, 0) + length + length**2 / balanced_packing.EVEN_COST_TOKENS
    full = sorted(cost.values())[12:]
    assert full[-1] < 1.02 * full[0]
