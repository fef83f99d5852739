"""Checks on parsed JSON values (Spark VARIANT), kept on the JVM side.

``try_parse_json`` returns SQL NULL for text that is not JSON, and a variant holding JSON null for
the text ``null``, so "missing" and "null" stay distinguishable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical forms of the JSON values that count as "no payload": {}, [], null, false, "" and zero.
EMPTY_JSON_FORMS = ("{}", "[]", "null", "false", '""', "0")
# Stands after the text while it is parsed. It is missing from the result if the text goes on after
# its first value, because the parser stops there.
_END = "#end#"


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def parse(text: Column) -> Column:
    """Text parsed as one JSON value (surrounding white space allowed); NULL if not JSON.

    Text after the value makes it no JSON. Objects that repeat a key are JSON only where
    ``spark.sql.variant.allowDuplicateKeys`` is on.
    """
    enclosed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    complete = lambda e: F.try_variant_get(e, "$[1]", "string") == _END
    return once(enclosed, lambda e: F.when(complete(e), F.try_variant_get(e, "$[0]", "variant")))


def elements(text: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL if the text is anything else.

    Elements are parsed one by one, so the size of a single value does not bound the array.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    enclosed = F.from_json(F.concat(F.lit("["), text, F.lit(f',["{_END}"]]')), "array<array<variant>>", strict)
    complete = lambda e: (F.size(e) == 2) & (F.try_variant_get(F.get(F.get(e, F.lit(1)), F.lit(0)), "$", "string") == _END)
    return once(enclosed, lambda e: F.when(complete(e), F.get(e, F.lit(0))))


def is_empty_value(value: Column) -> Column:
    """True for an empty/false JSON value: ``{}``, ``[]``, ``null``, ``false``, ``""`` or a zero.

    A zero counts in any notation (``0``, ``0.0``, ``-0e5``); the text ``"0"`` is not empty.
    """
    zero = (F.schema_of_variant(value) != "STRING") & (F.try_variant_get(value, "$", "double") == 0)
    return F.is_variant_null(value) | F.to_json(value).isin(*EMPTY_JSON_FORMS) | F.coalesce(zero, F.lit(False))


def json_type(value: Column) -> Column:
    """JSON type name of a parsed value: array, object, string, number, boolean or null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def field(value: Column, path: str) -> Column:
    """The value at ``path`` as a variant: SQL NULL when the key is missing, variant null for null."""
    return F.try_variant_get(value, path, "variant")


def as_array(value: Column) -> Column:
    """``array<variant>`` when the value is a JSON array, else NULL."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_object(value: Column) -> Column:
    """True when the value is a JSON object."""
    return F.coalesce(F.try_variant_get(value, "$", "map<string,variant>").isNotNull(), F.lit(False))


def is_array_of_objects(value: Column) -> Column:
    """True when the value is a JSON array whose every element is an object."""
    return F.coalesce(F.forall(as_array(value), lambda e: is_object(e)), F.lit(False))
