"""Near duplicates, benchmark overlap, packing, languages and tokens against brute force on small rows."""

import os
import re

import sentencepiece
from pyspark.sql import functions as F

from headwater.llm import decontamination, language_id, packing, simhash, token_counts
from headwater.llm.components import connected_components


def test_components_follow_long_chains(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_near_duplicates_link_all_close_fingerprints(odd_documents, no_documents):
    rows = [(r["doc_id"], simhash.fingerprint(r["text"])) for r in odd_documents.collect()]
    component = {print_: print_ for _, print_ in rows}
    for _ in component:
        for a in component:
            component[a] = min((component[b] for b in component if (a ^ b).bit_count() <= 3))
    least = {c: min((k for k, p in rows if k is not None and component[p] == c), default=None) for c in component.values()}
    got = simhash.near_duplicates(odd_documents).collect()
    assert sorted(map(str, ((r["doc_id"], r["component_id"]) for r in got))) == sorted(
        map(str, ((k, least[component[p]]) for k, p in rows))
    )
    assert simhash.drop_near_duplicates(no_documents).count() == 0


def test_one_document_of_each_group_stays(spark, odd_documents):
    component = {}
    for row in simhash.near_duplicates(odd_documents).collect():
        component.setdefault(row["component_id"], []).append(row["doc_id"])
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted(component, key=str)
    nameless = spark.createDataFrame([(None, "one two three four")] * 5, "doc_id long, text string")
    assert simhash.drop_near_duplicates(nameless).count() == 1


def test_close_fingerprints_are_found_at_every_distance(spark):
    start = 0x0123456789ABCDEF
    prints = {start, *(start ^ (1 << k) ^ (7 << 3 * k) for k in range(20)), *(start ^ (5 << k) for k in range(60))}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in (q & ((1 << 64) - 1) for q in prints)]
    rows = spark.createDataFrame(signed, "fingerprint long")
    want = {(a, b) for (a,) in signed for (b,) in signed if a > b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3}
    assert {tuple(r) for r in simhash.near_fingerprints(rows).collect()} == want


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_overlap_counts_words_inside_benchmark_windows(spark, odd_documents, no_documents):
    texts = [r["text"] for r in odd_documents.where("doc_id < 9").collect()] + ["", None, "one two", "Two three four"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    windows = {}
    for item, text in enumerate(texts):
        own = words(text)
        size = min(13, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[k : k + size]), set()).add(str(item))
    for row in odd_documents.where("length(text) < 2000").join(
        decontamination.benchmark_overlap(odd_documents, items), "doc_id"
    ).collect():
        own, hit, found = words(row["text"]), set(), set()
        for window, keys in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= keys
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(own), len(hit), sorted(found))
    assert decontamination.drop_contaminated(odd_documents, items.limit(0)).count() == odd_documents.count()
    assert decontamination.drop_contaminated(no_documents, items).columns == no_documents.columns


def test_packing_places_every_word_once_without_conflicts(odd_documents, no_documents):
    packed = packing.pack_documents(odd_documents, capacity=64, per_source=2).cache()
    total = sum(len((r["text"] or "").split()) for r in odd_documents.collect())
    assert packed.agg(F.sum("n_words")).first()[0] == total
    sequences = packed.where("sequence is not null").groupBy("sequence").agg(
        F.sum("n_words").alias("words"), F.count("*").alias("n"), F.countDistinct("text_hash").alias("clusters")
    )
    assert sequences.where("words > 64 or n > clusters").count() == 0
    assert packing.pack_documents(no_documents).count() == 0


def test_missing_numeric_sources_are_one_source(spark):
    rows = spark.createDataFrame([(k, f"text {k}", k if k > 20 else None) for k in range(24)], "doc_id long, text string, source long")
    packed = packing.pack_documents(rows, per_source=2).where("doc_id <= 20").groupBy("sequence").count()
    assert max(r["count"] for r in packed.collect()) == 2


def test_repeated_documents_are_packed_in_groups_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_DOCUMENTS", 50)
    rows = spark.range(1000).selectExpr("1L AS doc_id", "'one two three' AS text", "'a' AS source")
    packed = packing.pack_documents(rows).groupBy(F.substring_index("sequence", "-", 1)).count().collect()
    assert sum(r["count"] for r in packed) == 1000 and max(r["count"] for r in packed) < 100


def test_languages_are_told_apart_and_texts_without_letters_rejected(spark, no_documents):
    texts = {"en": "the house and the garden with a thing", "de": "das haus und der garten mit einem ding für dich"}
    rows = [(k, " ".join(sorted(t.split(), key=lambda w: hash((w[0], k)))), n, 0) for n, t in texts.items() for k in range(30)]
    rows += [(90, None, None, 0), (91, "12 !", "en", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, key int")
    found = language_id.identify(documents, language_id.train(documents)).collect()
    labels = sorted((r["doc_id"], r["lang_pred"]) for r in found)
    assert labels == sorted([(k, n) for n in texts for k in range(30)] + [(90, "und"), (91, "und")])
    assert {r["doc_id"] for r in found if r["rejected"]} == {90, 91}
    assert language_id.drop_unidentified(no_documents).count() == 0


def test_token_counts_equal_the_tokenizers_own(spark, odd_documents):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    more = spark.createDataFrame([(900, "a  b\n  Élan 漢字 ﬁ  x▁y 1234 unbelievable")], "doc_id long, text string")
    rows = odd_documents.select("doc_id", "text").unionAll(more)
    want = sorted(len(model.encode(r["text"] or "")) for r in rows.collect())
    assert sorted(r["n_tokens"] for r in token_counts.count_tokens(rows, model_file).collect()) == want
