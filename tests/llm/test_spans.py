"""Secrets and personal data against plain regular expressions. All credentials here are made up."""

import hashlib
import random
import re

import pytest

from headwater.llm.personal_data import find_personal_data, personal_data_report, redact_personal_data
from headwater.llm.secrets import secrets_report

PARTS = (
    'token|=|:| |"|abcdef012345|AKIA|ABCDEFGH12345678|a@b.c|_d@e.f|@|.|1|22|255|256|-|+1|(407)|4111111111111111'
    "|4111-1111 1111 1111|555|é|𝄞|password|secret|0|+|\n|x|email: |phone #"
).split("|")


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(text):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits(text)))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRETS = [
    ("assign", ASSIGN, lambda m: len(m[1]) >= 6),
    ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24),
]
PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(m[0])),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
]


def digest(text, kinds):
    found = [
        (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
        for rank, (kind, pattern, valid) in enumerate(kinds)
        for m in re.finditer(pattern, text or "")
        if valid(m)
    ]
    return hashlib.sha256(",".join(s for _, _, s in sorted(found)).encode()).hexdigest()


@pytest.mark.parametrize(("report", "kinds"), [(secrets_report, SECRETS), (personal_data_report, PERSONAL)])
def test_fixed_forms_match_plain_expressions(spark, report, kinds):
    chance = random.Random(1)
    texts = ["".join(chance.choice(PARTS) for _ in range(chance.randrange(60))) for _ in range(1500)]
    texts += [None, "", "1 " * 30_000, "a" * 100_000 + " " + "a.b" * 20_000, "1.2" * 20_000 + "a@b.c " * 1000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["base_sha256"] for r in report(rows).collect()}
    assert got == {k: digest(t, kinds) for k, t in enumerate(texts)}


def test_entropy_finds_random_tokens_and_spares_harmless_ones(spark):
    texts = ["x Zk39fQp2LmX7vB1nR8tYw5Ds end", "123e4567-e89b-12d3-a456-426614174000", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["n_entropy"] for r in secrets_report(rows).orderBy("doc_id").collect()] == [1, 0, 0]


def test_entropy_by_characters_and_length(spark):
    # All keys are made up for the test.
    texts = {
        "x q7m2zk9x4vw8r3tn6yb1hd5c end": 1,
        "JBSWY3DPEHPK3PXPQ4ZTN7RA": 1,
        "k9x2mq7vz4tw8r3n": 1,
        "Zk39fQp2LmX7vB1nR8": 1,
        "key-k9x2mq7vz4tw8r3n": 1,
        "sample_key=Zk39fQp2LmX7vB1nR8tYw5Ds": 1,
        "sample_key=q7m2zk9x4vw8r3tn6yb1hd5c==": 1,
        "key=sample-Zk39fQp2LmX7vB1nR8tYw5Ds": 0,
        "id=123e4567-e89b-12d3-a456-426614174000": 0,
        "sha256=9b0b3c6a43eb78aa99cbd7049c572391524f37a8": 0,
        "4080250821787625 internationalization2023 a-page-about-2023-and-more": 0,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: r["n_entropy"] for r in secrets_report(rows, "text").collect()} == texts


def test_trusted_labels_find_other_identifiers(spark):
    texts = [f"contact: user{k}@example.com" for k in range(9)] + ["contact: QX-77120-B", "order: QX-99999-B"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data_report(rows).collect()}
    assert found[9] == "labelled:9:19" and found[10] == ""


def test_trust_spreads_to_labels_without_values_of_fixed_form(spark):
    # People and numbers are made up for the test.
    texts = [f"contact: user{k}@example.com" for k in range(9)]
    texts += [f"{label}: QX-7712{k}-B" for label in ("contact", "passport") for k in range(3)]
    texts += ["passport: QX-88888-C", "contact: ZZ-10001-A", "order: ZZ-10001-A", "order: ZZ-10002-A"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r["doc_id"]]: r["n_labelled"] for r in personal_data_report(rows).collect()}
    assert found["passport: QX-77120-B"] == found["passport: QX-88888-C"] == 1
    assert found["order: ZZ-10001-A"] == found["order: ZZ-10002-A"] == 0


def _discovered(spark, texts):
    """The identifiers found by context, per text."""
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r["doc_id"]: r["labelled"] for r in find_personal_data(rows).collect()}
    return [[s["found"] for s in spans[k]] for k in range(len(texts))]


def test_words_before_seeds_become_patterns(spark):
    # People and numbers are made up for the test.
    texts = [f"Please write to user{k}@example.com." for k in range(4)]
    texts += [f"You may write to QX-7712{k}-B, or call." for k in range(3)]
    texts += [f"My passport number is QX-7712{k}-B." for k in range(3)]
    texts += ["His passport number is KK-55555.", "The order number is 4711471."]
    texts += [f"An order number is 99{k}1471." for k in range(9)]
    found = _discovered(spark, texts)
    assert found[4:7] == found[7:10] == [["QX-77120-B"], ["QX-77121-B"], ["QX-77122-B"]]
    assert found[10] == ["KK-55555"] and not any(found[:4] + found[11:])


def test_trust_reaches_the_end_of_a_chain(spark):
    # Each label shares three values with the one before it. All values are made up for the test.
    labels = ["mail", "client", "member", "a_label_of_more_than_thirty_letters", "badge", "pass"]
    texts = [f"mail: user{k}@example.com" for k in range(9)]
    for k, label in enumerate(labels):
        texts += [f"{label}: N-{1000 + 3 * k + n}" for n in range(-3 if k else 0, 3)]
    texts += ["room: N-1017"]
    found = _discovered(spark, texts)
    assert all(len(f) == 1 for f in found[9:-1]) and found[-1] == []


def test_long_runs_of_words_are_read_once(spark):
    texts = ["a-" * 100_000 + ": 12345", "word " * 200_000 + "12345", "a" * 200_000 + ": 12345"]
    assert _discovered(spark, texts) == [[], [], []]


def test_redaction_keeps_rows_and_columns(spark, odd_documents, no_documents):
    assert redact_personal_data(odd_documents).exceptAll(odd_documents).count() == 0
    assert redact_personal_data(odd_documents).count() == odd_documents.count()
    assert redact_personal_data(no_documents).columns == no_documents.columns
    row = spark.createDataFrame([(1, "é a@b.c, +1 (407) 555-3824.")], "doc_id long, text string")
    assert redact_personal_data(row).first()["text"] == "é <EMAIL>, <PHONE>."
