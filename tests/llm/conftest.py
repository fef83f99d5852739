import random

import pytest


@pytest.fixture
def odd_documents(spark):
    """Rows made up for the tests: nulls, empty and long texts, ties, repeated rows, a clashing column."""
    chance = random.Random(5)
    words = "one Two three four five six seven eight É é nine9 ten, eleven. twelve".split()
    rows = [(k, " ".join(chance.choice(words) for _ in range(chance.randrange(60))), "en", "a", k) for k in range(120)]
    rows += [(200, None, None, None, 0), (201, "", "en", None, 0), (202, "one two " * 30_000, "en", "b", 0)]
    rows += [(203, rows[7][1], "en", "a", 0), (None, "one two three", "en", "a", 0), rows[3], rows[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key int")


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.limit(0)
