"""JSON parsing: one whole value or nothing, and which values count as empty. The texts are made up."""

import pytest
from pyspark.sql import functions as F

from headwater.functions import json_values as J

TEXTS = {
    '{"a": 1}': ("object", False),
    " [1, 2] \n": ("array", False),
    '{"a": 1} <html>': (None, None),
    "[1] trailing": (None, None),
    "1, 2": (None, None),
    "[1": (None, None),
    "": (None, None),
    '{"a": 1, "a": 2}': ("object", False),
    "null": ("null", True),
    "-0e5": ("number", True),
    "0.0": ("number", True),
    '"0"': ("string", False),
    "false": ("boolean", True),
    "true": ("boolean", False),
    "{}": ("object", True),
}


@pytest.mark.parametrize("text", TEXTS)
def test_parse_accepts_one_whole_value(spark, text):
    value = J.parse(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(J.json_type(value), J.is_empty_value(value)).first()
    assert (row[0], row[1]) == TEXTS[text]
