"""Declared schemas of the stored tables, and readers that apply them.

Schemas are declared, never inferred: ids stay text (with their leading zeros), measures stay
exact decimals and timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from headwater.spec import MEASURES

MEASURE_TYPE = T.DecimalType(18, 3)

DAMS = T.StructType([
    T.StructField("dam_id", T.StringType()),
    T.StructField("dam_name", T.StringType()),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("longitude", T.DecimalType(9, 6)),
    T.StructField("full_volume", T.DecimalType(18, 3)),
])

FETCH_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("dam_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])

LANDED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

# One resource of an API response: a date as text and the four measures as JSON numbers.
RESOURCE = T.StructType(
    [T.StructField("date", T.StringType())] + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)
DAM_ELEMENT = T.StructType([
    T.StructField("dam_id", T.StringType()),
    T.StructField("dam_name", T.StringType()),
    T.StructField("resources", T.ArrayType(RESOURCE)),
])
RESPONSE = T.StructType([T.StructField("dams", T.ArrayType(DAM_ELEMENT))])

SNAPSHOT_RESPONSES = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("response", RESPONSE),
])

DAM_READINGS = T.StructType(
    [T.StructField("dam_id", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(m, MEASURE_TYPE) for m in MEASURES]
    + [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

AVERAGE_COLUMNS = [f"avg_{m}_{h}" for m in MEASURES for h in ("12_months", "5_years", "20_years")]

DAM_ANALYSIS = T.StructType(
    [
        T.StructField("dam_id", T.StringType()),
        T.StructField("analysis_date", T.DateType()),
        T.StructField("computed_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in AVERAGE_COLUMNS]
)

CAPACITY_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("dam_id", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("full_volume", T.DecimalType(18, 3)),
])

SCHEMAS: dict[str, T.StructType] = {
    "capacity_changes": CAPACITY_CHANGES,
    "dams": DAMS,
    "fetch_attempts": FETCH_ATTEMPTS,
    "landed_files": LANDED_FILES,
    "snapshot_responses": SNAPSHOT_RESPONSES,
    "dam_readings": DAM_READINGS,
    "dam_analysis": DAM_ANALYSIS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read stored table ``name`` (a Parquet dataset ``{folder}/{name}.parquet``) with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table over JDBC, split into ``num_partitions`` range reads when a column is given.

    Filters and column selections applied to the result are pushed into the database query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()
