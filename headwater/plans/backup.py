"""Back up the history as one snapshot object, and rebuild a store from such an object alone.

The object has the form that collectors land: a JSON array of API responses. Each response stands on a line
of its own and holds a dam's readings of one year, so an object of any size is written row by row and
read back by many tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwater.functions import json_values as J
from headwater.operators.landed import OBJECT_KEY, REASONS, judged_response
from headwater.plans.load import LoadTables, load_responses
from headwater.plans.store import delete_own_folder
from headwater.spec import MEASURES

# Opens every backup, so that one without readings is still an object that loads.
_NO_DAMS = '{"dams": []}'


def write_backup(history: DataFrame, path: str) -> None:
    """Write ``history`` (one row per dam and date) as one JSON array file under the new folder ``path``."""
    resource = F.struct(F.date_format("date", "yyyy-MM-dd").alias("date"), *MEASURES)
    by_year = history.groupBy("dam_id", F.year("date")).agg(F.sort_array(F.collect_list(resource)).alias("resources"))
    dam = F.struct("dam_id", F.lit(None).cast("string").alias("dam_name"), "resources")
    body = F.to_json(F.struct(F.array(dam).alias("dams")), {"ignoreNullFields": "false"}).alias("body")

    def as_array(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lines of one JSON array that holds the texts of all batches, in any order."""
        yield pa.record_batch([pa.array(["[", _NO_DAMS])], ["value"])
        for batch in batches:
            yield pa.record_batch([pc.binary_join_element_wise(",", batch.column(0).cast(pa.string()), "")], ["value"])
        yield pa.record_batch([pa.array(["]"])], ["value"])

    # The responses are made by many tasks. One task then passes them on, and neither sorts nor holds them.
    stage = f"{path.rstrip('/')}_stage/{uuid.uuid4().hex}"
    by_year.select(body).write.mode("errorifexists").parquet(stage)
    spark = history.sparkSession
    lines = spark.read.schema("body string").parquet(stage).coalesce(1).mapInArrow(as_array, "value string")
    lines.write.mode("errorifexists").text(f"{path.rstrip('/')}/backup=history")
    delete_own_folder(spark, stage)


def backup_responses(spark: SparkSession, path: str) -> DataFrame:
    """The judged responses of a backup, as ``object_responses`` gives them for other objects.

    A backup holds each dam and date once, so its responses need no order. One that was cut short, or has
    anything but one response on a line, does not load.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("landed_at"), "value"
    )
    edges = lines.where(F.col("value").isin("[", "]"))
    cut = edges.groupBy(*OBJECT_KEY).agg(F.sort_array(F.collect_list("value")).alias("found")).where(
        F.col("found") != F.array(F.lit("["), F.lit("]"))
    )
    bodies = lines.where(~F.col("value").isin("[", "]"))
    response = J.parse(F.regexp_replace("value", "^,", "")).alias("response")
    rank = F.when(F.col("response").isNull(), REASONS.index("not_json")).otherwise(judged_response(F.col("response")))
    parsed = bodies.select(*OBJECT_KEY, F.lit(0).alias("position"), response).withColumn("rank", rank)
    return parsed.unionByName(cut.select(*OBJECT_KEY, F.lit(REASONS.index("not_json")).alias("rank")), allowMissingColumns=True)


def restore_backup(spark: SparkSession, path: str, tables: LoadTables) -> dict:
    """Fill the history and the current state of ``tables`` from a backup, if all of it is sound."""
    return load_responses(backup_responses(spark, path), tables)
