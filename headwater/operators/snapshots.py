"""Parsed API responses: flattening, defects that make a snapshot unloadable, current state.

A response is ``{dams: [{dam_id, dam_name, resources: [{date, measures...}]}]}``. Flattening
gives one row per resource, keeping the response position and the dam and resource indexes so
that "last write" stays defined by data, not by arrival order.

A snapshot (all responses with one ``snapshot_id``) is unloadable when any response has NULL
``dams``, or a non-NULL dam element has NULL ``resources`` or a NULL resource element, or has
resources but a NULL ``dam_id``. A NULL dam element is an empty object and yields nothing.

Responses delivered twice share (snapshot_id, position) and count once.

Plans: defect tests run per row with higher-order functions (no explode, no shuffle); snapshot
validity is one aggregation per snapshot with a partial step; explode happens after filtering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwater.functions.dates import date_text_shape, strict_iso_date
from headwater.sources.tables import MEASURE_TYPE
from headwater.spec import MEASURES

RESPONSE_KEY = ("snapshot_id", "position")


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Responses with copies of a (snapshot_id, position) counted once."""
    return responses.dropDuplicates(list(RESPONSE_KEY))


def distinct_resources(flattened: DataFrame) -> DataFrame:
    """Flattened resources with copies of a response counted once.

    Dropping copies after flattening shuffles only resource rows, never whole nested responses.
    """
    return flattened.dropDuplicates([*RESPONSE_KEY, "dam_index", "resource_index"])


def _dam_defective(d: Column) -> Column:
    resources = d.getField("resources")
    return d.isNotNull() & (
        resources.isNull()
        | F.exists(resources, lambda r: r.isNull())
        | ((F.size(resources) > 0) & d.getField("dam_id").isNull())
    )


def response_is_defective(response: Column) -> Column:
    """True when one response makes its snapshot unloadable."""
    dams = response.getField("dams")
    return dams.isNull() | F.exists(dams, _dam_defective)


def flatten(responses: DataFrame, keep: tuple[str, ...] = RESPONSE_KEY) -> DataFrame:
    """One row per non-NULL resource element, with ``dam_index`` and ``resource_index``.

    NULL or empty ``dams`` or ``resources``, NULL dam elements and NULL resource elements give no
    row. Texts are copied unchanged and measures keep their NULLs.
    """
    dams = responses.select(*keep, F.posexplode("response.dams").alias("dam_index", "d")).where(
        F.col("d").isNotNull()
    )
    resources = dams.select(
        *keep, "dam_index", "d.dam_id", "d.dam_name",
        F.posexplode("d.resources").alias("resource_index", "r"),
    ).where(F.col("r").isNotNull())
    return resources.select(
        *keep,
        F.col("dam_index").cast("int").alias("dam_index"),
        F.col("resource_index").cast("int").alias("resource_index"),
        "dam_id",
        "dam_name",
        F.col("r.date").alias("date"),
        *[F.col(f"r.{m}").alias(m) for m in MEASURES],
    )


def defects(responses: DataFrame) -> DataFrame:
    """One row per defect of a response, with its reason.

    ``null_dams`` (dam_index NULL); ``null_resources`` for a dam element whose resources are NULL;
    ``null_dam_id`` for a dam with resources and a NULL id; ``null_resource`` for each NULL
    resource element (resource_index set). Only defective responses are exploded.
    """
    bad = distinct_responses(responses.where(response_is_defective(F.col("response"))))
    null_dams = bad.where(F.col("response.dams").isNull()).select(
        *RESPONSE_KEY, F.lit(None).cast("int").alias("dam_index"), F.lit(None).cast("int").alias("resource_index"),
        F.lit("null_dams").alias("reason"),
    )
    dams = bad.select(*RESPONSE_KEY, F.posexplode("response.dams").alias("dam_index", "d")).where(
        F.col("d").isNotNull()
    )
    null_resources = dams.where(F.col("d.resources").isNull()).select(
        *RESPONSE_KEY, "dam_index", F.lit(None).cast("int").alias("resource_index"), F.lit("null_resources").alias("reason")
    )
    null_id = dams.where((F.size("d.resources") > 0) & F.col("d.dam_id").isNull()).select(
        *RESPONSE_KEY, "dam_index", F.lit(None).cast("int").alias("resource_index"), F.lit("null_dam_id").alias("reason")
    )
    null_resource = (
        dams.where(F.exists("d.resources", lambda r: r.isNull()))
        .select(*RESPONSE_KEY, "dam_index", F.posexplode("d.resources").alias("resource_index", "r"))
        .where(F.col("r").isNull())
        .select(*RESPONSE_KEY, "dam_index", "resource_index", F.lit("null_resource").alias("reason"))
    )
    out = null_dams.unionByName(null_resources).unionByName(null_id).unionByName(null_resource)
    return out.select(
        *RESPONSE_KEY,
        F.col("dam_index").cast("int").alias("dam_index"),
        F.col("resource_index").cast("int").alias("resource_index"),
        "reason",
    )


def snapshot_validity(responses: DataFrame) -> DataFrame:
    """One row per snapshot: ``valid`` is false when any of its responses is defective."""
    return responses.groupBy("snapshot_id").agg(
        (~F.bool_or(response_is_defective(F.col("response")))).alias("valid")
    )


def snapshot_contents(responses: DataFrame) -> DataFrame:
    """Per snapshot: responses, non-NULL dam elements, non-NULL resources, distinct ids, validity.

    Each response is first reduced, row by row, to a few counts and a defect flag; copies of a
    response are then collapsed on (snapshot_id, position) with a partial aggregation, so the
    shuffle carries those small summaries, never the nested responses. Distinct ids come from
    (snapshot, id) pairs, which copies cannot change.
    """
    present_dams = F.filter(F.col("response.dams"), lambda d: d.isNotNull())

    def resource_count(acc: Column, d: Column) -> Column:
        return acc + F.coalesce(F.size(F.filter(d.getField("resources"), lambda r: r.isNotNull())), F.lit(0))

    summaries = responses.select(
        *RESPONSE_KEY,
        F.coalesce(F.size(present_dams), F.lit(0)).alias("n_dams"),
        F.coalesce(F.aggregate(present_dams, F.lit(0), resource_count), F.lit(0)).alias("n_resources"),
        response_is_defective(F.col("response")).alias("defective"),
    )
    per_response = summaries.groupBy(*RESPONSE_KEY).agg(
        F.max("n_dams").alias("n_dams"), F.max("n_resources").alias("n_resources"), F.bool_or("defective").alias("defective")
    )
    counts = per_response.groupBy("snapshot_id").agg(
        F.count("*").alias("responses"),
        F.sum("n_dams").cast("bigint").alias("dams"),
        F.sum("n_resources").cast("bigint").alias("resources"),
        (~F.bool_or("defective")).alias("valid"),
    )
    ids = (
        responses.select("snapshot_id", F.explode("response.dams.dam_id").alias("dam_id"))
        .where(F.col("dam_id").isNotNull())
        .distinct()
        .groupBy("snapshot_id")
        .agg(F.count("*").alias("distinct_dams"))
    )
    return counts.join(ids, "snapshot_id", "left").select(
        "snapshot_id", "responses", "dams", "resources",
        F.coalesce("distinct_dams", F.lit(0)).cast("bigint").alias("distinct_dams"), "valid",
    )


def _measure_decimal(value: Column) -> Column:
    """A JSON number as DECIMAL(18,3), rounded half up from its shortest decimal text."""
    return value.cast(MEASURE_TYPE)


def current_state_rows(flattened: DataFrame) -> DataFrame:
    """Flattened resources in the current-state layout: date parsed strictly, measures as decimals.

    Measures are rounded half up to 3 decimals; a date that is not exactly YYYY-MM-DD is NULL.
    """
    return flattened.select(
        "dam_id",
        "dam_name",
        strict_iso_date(F.col("date")).alias("date"),
        *[_measure_decimal(F.col(m)).alias(m) for m in MEASURES],
    )


def latest_valid_snapshot_rows(responses: DataFrame) -> DataFrame:
    """The resource rows of the valid snapshot with the greatest id, as received (not deduplicated).

    The choice needs only per-snapshot validity (one small row per snapshot); the rows of that one
    snapshot are then selected with a join on its id and flattened. No valid snapshot: no rows.
    """
    validity = snapshot_validity(responses)
    newest = validity.where("valid").agg(F.max("snapshot_id").alias("snapshot_id"))
    chosen = distinct_responses(responses.join(newest, "snapshot_id", "left_semi"))
    return current_state_rows(flatten(chosen))


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def name_variants(responses: DataFrame) -> DataFrame:
    """Dams (id trimmed) whose name arrives in two or more exact spellings across snapshots.

    ``normal_forms`` counts names after trimming and case folding; 1 means only case or spacing
    differ. Distinct (id, name) pairs cannot change with delivered-twice copies, so responses
    are not de-duplicated first.
    """
    dams = responses.select(F.explode("response.dams").alias("d")).where(
        F.col("d").isNotNull() & F.col("d.dam_id").isNotNull() & F.col("d.dam_name").isNotNull()
    )
    names = dams.select(_trim_ws(F.col("d.dam_id")).alias("dam_id"), F.col("d.dam_name").alias("dam_name")).distinct()
    return (
        names.groupBy("dam_id")
        .agg(
            F.count("*").alias("variants"),
            F.count_distinct(F.lower(_trim_ws(F.col("dam_name")))).alias("normal_forms"),
        )
        .where(F.col("variants") >= 2)
    )


def date_shapes(responses: DataFrame) -> DataFrame:
    """Resources per shape of their date text (see ``date_text_shape``).

    Resources are flattened and classified row by row; copies of a response collapse on the
    resource's (snapshot, position, dam, resource) key, shuffling only those keys and the shape.
    """
    flat = flatten(responses)
    shaped = flat.select(
        *RESPONSE_KEY, "dam_index", "resource_index", date_text_shape(F.col("date")).alias("shape")
    ).distinct()
    return shaped.groupBy("shape").agg(F.count("*").alias("resources"))


def snapshot_writes(responses: DataFrame) -> DataFrame:
    """Keyed writes of the valid snapshots with their write order (snapshot, position, dam, resource).

    Resources whose date text is not exactly YYYY-MM-DD are not written.
    """
    valid = snapshot_validity(responses).where("valid").select("snapshot_id")
    loadable = responses.join(valid, "snapshot_id", "left_semi")
    return (
        distinct_resources(flatten(loadable))
        .select(
            *RESPONSE_KEY, "dam_index", "resource_index", "dam_id",
            strict_iso_date(F.col("date")).alias("date"),
            *[_measure_decimal(F.col(m)).alias(m) for m in MEASURES],
        )
        .where(F.col("date").isNotNull())
    )
