"""Exports of the current history: JSON lines, and API-shaped responses (the inverse of flattening)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headwater.sources.tables import RESPONSE
from headwater.spec import MEASURES


def write_json_lines(history: DataFrame, root: str) -> str:
    """Write the history as JSON lines under a new folder and return it.

    Dates are ``YYYY-MM-DD`` text; decimals are written as plain JSON numbers equal to the stored
    values; NULL measures are written as explicit ``null`` (Spark drops NULL fields by default).
    """
    path = f"{root.rstrip('/')}/history_json/{uuid.uuid4().hex}"
    rows = history.select("dam_id", F.date_format("date", "yyyy-MM-dd").alias("date"), *MEASURES)
    rows.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def read_json_lines(spark, path: str) -> DataFrame:
    """Read exported JSON lines with a declared schema, measures as DOUBLE."""
    schema = T.StructType(
        [T.StructField("dam_id", T.StringType()), T.StructField("date", T.StringType())]
        + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    )
    return spark.read.schema(schema).json(path)


def nest_responses(history: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """One API-shaped response per history dam: ``{dams: [{dam_id, dam_name, resources}]}``.

    Resources hold every history row of the dam ordered by date. A dam's history has at most one
    row per calendar day, so the nested array is bounded by the dated span, not by data volume;
    it is built with a partial ``collect_list`` and sorted once merged. The catalog name comes
    from a join on the exact id (NULL when the dam is not catalogued).
    """
    resource = F.struct(
        F.col("date").alias("sort_date"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
    )
    per_dam = history.groupBy("dam_id").agg(F.array_sort(F.collect_list(resource)).alias("items"))
    if catalog is not None:
        names = catalog.where(F.col("dam_id").isNotNull()).groupBy("dam_id").agg(F.min("dam_name").alias("dam_name"))
        per_dam = per_dam.join(names, "dam_id", "left")
    else:
        per_dam = per_dam.withColumn("dam_name", F.lit(None).cast("string"))
    resources = F.transform(
        "items", lambda i: F.struct(i.getField("date").alias("date"), *[i.getField(m).alias(m) for m in MEASURES])
    )
    dam = F.struct(F.col("dam_id"), F.col("dam_name"), resources.alias("resources"))
    return per_dam.select("dam_id", F.struct(F.array(dam).alias("dams")).cast(RESPONSE).alias("response"))
