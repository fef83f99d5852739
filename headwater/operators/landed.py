"""Landed snapshot objects: inventory, content kinds, parsing and whole-object validation.

A landed object is the raw bytes a collector wrote: normally a UTF-8 JSON array of API responses.
An object is taken apart into one row per response, parsed as Spark's VARIANT, before anything else is
done with it. Each response is judged where it is parsed, and an object's verdict is the least of its
responses' verdicts, so only small verdicts are shuffled and no row holds a whole object's values.

An object loads only if every part of it is sound. The first failing rule gives the reason:

``not_utf8``     the bytes are not UTF-8
``not_json``     the text is not one JSON value (an empty object is not JSON)
``not_array``    the value is not an array
``empty_array``  the array is empty
``bad_element``  an element is not an object; or its ``dams`` is present but not an array; or a
                 dams element is not an object; or a dam's ``resources`` is present but not an
                 array of objects
``missing_key``  a dam with a non-empty ``resources`` array lacks ``dam_id`` or ``dam_name``, or
                 its ``dam_id`` is null; or a resource lacks ``date`` or a measure key
``bad_date``     a resource date is not text ``YYYY-MM-DD`` naming a real day
``ok``           loads; null values under present keys are fine
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwater.functions import json_values as J
from headwater.functions.dates import strict_iso_date
from headwater.sources.tables import MEASURE_TYPE
from headwater.spec import MEASURES

OBJECT_KEY = ("path", "landed_at")


def decoded_text(content: Column) -> Column:
    """The content as text when its bytes are valid UTF-8, else NULL."""
    return F.try_validate_utf8(content.cast("string"))


def _array(value: Column, path: str = "$") -> Column:
    return F.try_variant_get(value, path, "array<variant>")


def _present(value: Column, path: str) -> Column:
    return J.field(value, path).isNotNull()


def _bad_dam(d: Column) -> Column:
    resources = J.field(d, "$.resources")
    return ~J.is_object(d) | (resources.isNotNull() & ~J.is_array_of_objects(resources))


def _bad_element(e: Column) -> Column:
    dams = J.field(e, "$.dams")
    return ~J.is_object(e) | (dams.isNotNull() & (_array(dams).isNull() | F.exists(_array(dams), _bad_dam)))


def _dams_of(e: Column) -> Column:
    return F.coalesce(_array(e, "$.dams"), F.array())


def _resources_of(d: Column) -> Column:
    return F.coalesce(_array(d, "$.resources"), F.array())


def _resource_missing_key(r: Column) -> Column:
    missing = ~_present(r, "$.date")
    for m in MEASURES:
        missing = missing | ~_present(r, f"$.{m}")
    return missing


def _dam_missing_key(d: Column) -> Column:
    resources = _resources_of(d)
    dam_id = J.field(d, "$.dam_id")
    return (F.size(resources) > 0) & (
        dam_id.isNull()
        | F.is_variant_null(dam_id)
        | ~_present(d, "$.dam_name")
        | F.exists(resources, _resource_missing_key)
    )


def _bad_resource_date(r: Column) -> Column:
    date = J.field(r, "$.date")
    as_text = F.when(F.schema_of_variant(date) == "STRING", F.try_variant_get(date, "$", "string"))
    return ~F.is_variant_null(date) & strict_iso_date(as_text).isNull()


def _any_dam(element: Column, test) -> Column:
    return F.exists(_dams_of(element), test)


def _any_resource(element: Column, test) -> Column:
    return F.exists(_dams_of(element), lambda d: F.exists(_resources_of(d), test))


# Reasons in the order in which they are reported.
REASONS = ("not_utf8", "not_json", "not_array", "empty_array", "bad_element", "missing_key", "bad_date", "ok")


def _rank(reason: str) -> Column:
    return F.lit(REASONS.index(reason))


def judged_response(response: Column) -> Column:
    """The place in ``REASONS`` of the first rule that one element of an object fails."""
    return (
        F.when(_bad_element(response), _rank("bad_element"))
        .when(_any_dam(response, _dam_missing_key), _rank("missing_key"))
        .when(_any_resource(response, _bad_resource_date), _rank("bad_date"))
        .otherwise(_rank("ok"))
    )


def _unopened(text: Column) -> Column:
    """The place in ``REASONS`` of the rule that a text without any responses fails."""
    return (
        F.when(text.isNull(), _rank("not_utf8"))
        .when(text.rlike(r"\A[ \t\n\r]*\[[ \t\n\r]*\][ \t\n\r]*\z"), _rank("empty_array"))
        .when(J.parse(text).isNull(), _rank("not_json"))
        .otherwise(_rank("not_array"))
    )


def _opened(text: Column) -> Column:
    """The elements of an object to judge, or one entry that says why there are none."""
    entry = lambda rank, response: F.struct(rank.alias("rank"), response.alias("response"))
    none = F.array(entry(_unopened(text), F.lit(None).cast("variant")))
    each = lambda found: F.transform(found, lambda e: entry(_rank("ok"), e))
    return J.once(J.elements(text), lambda found: F.when(F.size(found) > 0, each(found)).otherwise(none))


def object_responses(landed: DataFrame) -> DataFrame:
    """One row per response of every landed write: ``position, response, rank``.

    ``rank`` is the response's verdict. A write that holds no responses has one row, without position.
    Only the entries leave the step that parses, so an object is never copied into another row.
    """
    entries = F.posexplode(J.once(decoded_text(F.col("content")), _opened)).alias("position", "entry")
    rows = landed.select(*OBJECT_KEY, entries)
    opened = F.col("entry.rank") == _rank("ok")
    return rows.select(
        *OBJECT_KEY,
        F.when(opened, F.col("position")).alias("position"),
        F.col("entry.response").alias("response"),
        F.when(opened, judged_response(F.col("entry.response"))).otherwise(F.col("entry.rank")).alias("rank"),
    )


def verdicts(responses: DataFrame) -> DataFrame:
    """Every write with ``loads`` and the first failing ``reason`` (``ok`` when it loads)."""
    least = responses.groupBy(*OBJECT_KEY).agg(F.min("rank").alias("rank"))
    reason = F.element_at(F.array(*map(F.lit, REASONS)), F.col("rank") + 1)
    return least.select(*OBJECT_KEY, (F.col("rank") == _rank("ok")).alias("loads"), reason.alias("reason"))


def validate_objects(landed: DataFrame) -> DataFrame:
    """The verdict on every landed write."""
    return verdicts(object_responses(landed))


def object_writes(responses: DataFrame) -> DataFrame:
    """Resource rows of the responses of loadable objects, in write order.

    Order columns: ``landed_at``, ``path`` (object order), ``position`` (response), ``dam_index``,
    ``resource_index``. ``dam_id`` is exact text; ``date`` is the parsed day (NULL when the
    resource's date is null); measures are the JSON numbers as DECIMAL(18,3).
    """
    dams = responses.select(
        *OBJECT_KEY, "position", F.posexplode(_dams_of(F.col("response"))).alias("dam_index", "d")
    )
    resources = dams.select(
        *OBJECT_KEY, "position", "dam_index",
        F.try_variant_get("d", "$.dam_id", "string").alias("dam_id"),
        F.try_variant_get("d", "$.dam_name", "string").alias("dam_name"),
        F.posexplode(_resources_of(F.col("d"))).alias("resource_index", "r"),
    )
    return resources.select(
        *OBJECT_KEY,
        F.col("position").cast("int").alias("position"),
        F.col("dam_index").cast("int").alias("dam_index"),
        F.col("resource_index").cast("int").alias("resource_index"),
        "dam_id",
        "dam_name",
        strict_iso_date(F.try_variant_get("r", "$.date", "string")).alias("date"),
        *[F.try_variant_get("r", f"$.{m}", MEASURE_TYPE.simpleString()).alias(m) for m in MEASURES],
    )


def parsed_responses(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Responses of every write that is a UTF-8 JSON array, and the writes that are not.

    First frame: one row per array element with ``dam_count`` (length of its ``dams`` array, NULL
    when that is missing or not an array) and ``resource_count`` (sum of the ``resources`` array
    lengths over object dams). Second frame: (path, landed_at, reason) for writes that could not
    be parsed, reason ``not_utf8``, ``not_json`` or ``not_array``.
    """
    rows = object_responses(landed)
    dams = _array(F.col("response"), "$.dams")

    def add_resources(acc: Column, d: Column) -> Column:
        return acc + F.coalesce(F.size(_array(d, "$.resources")), F.lit(0))

    responses = rows.where("position IS NOT NULL").select(
        *OBJECT_KEY,
        F.col("position").cast("int").alias("position"),
        F.when(dams.isNotNull(), F.size(dams)).cast("int").alias("dam_count"),
        F.aggregate(F.filter(dams, J.is_object), F.lit(0), add_resources).cast("int").alias("resource_count"),
    )
    unopened = F.col("rank") < _rank("empty_array")
    return responses, verdicts(rows.where(F.col("position").isNull() & unopened)).drop("loads")


def inventory(landed: DataFrame) -> DataFrame:
    """One row per distinct path: latest write time, byte size of that write, number of writes."""
    size = F.octet_length("content").cast("bigint")
    return landed.groupBy("path").agg(
        F.max("landed_at").alias("last_landed_at"),
        F.max_by(size, F.col("landed_at")).alias("size_bytes"),
        F.count("*").alias("writes"),
    )


def content_kinds(landed: DataFrame) -> DataFrame:
    """Per distinct path, the kind of its latest content: empty, binary, json or text.

    ``chars`` counts code points of the decoded text (NULL for binary); ``top`` is the JSON type of
    a json object's value.
    """

    def described(text: Column, top: Column) -> Column:
        kind = (
            F.when(F.octet_length("content") == 0, "empty")
            .when(text.isNull(), "binary")
            .when(top.isNotNull(), "json")
            .otherwise("text")
        )
        return F.struct(kind.alias("kind"), F.char_length(text).cast("bigint").alias("chars"), top.alias("top"))

    top = lambda text: F.when(J.elements(text).isNotNull(), "array").otherwise(J.once(J.parse(text), J.json_type))
    by_text = lambda text: J.once(top(text), lambda found: described(text, found))
    # Contents are classified where they are read, so only their descriptions are shuffled.
    kinds = landed.select("path", "landed_at", J.once(decoded_text(F.col("content")), by_text).alias("found"))
    return kinds.groupBy("path").agg(F.max_by("found", "landed_at").alias("found")).select("path", "found.*")
