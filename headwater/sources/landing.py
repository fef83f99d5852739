"""Read a landing zone (a folder tree of collected objects) as landed-object rows.

Rows have the layout of the stored ``landed_files`` table: ``path`` (relative to the landing
root), ``landed_at`` (the object's modification time) and ``content`` (its bytes), so the
validation, inventory and load jobs run unchanged on a live landing folder.

Spark's file scan skips zero-length files and those whose names start with ``_`` or a dot, yet they are
objects like any others. They are found in the file-system listing, which is metadata that every file
source reads on the driver, and read by tasks of their own.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headwater.sources.tables import LANDED_FILES

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def _qualified(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def _relative(path_col, prefix: str):
    inside = path_col.startswith(prefix + "/")
    return F.when(inside, F.substr(path_col, F.lit(len(prefix) + 2))).otherwise(path_col)


def _skipped_by_scan(status, prefix: str) -> bool:
    """Whether Spark's file scan leaves an object out: for its size, or a name on its path."""
    names = status.getPath().toString()[len(prefix) + 1:].split("/")
    return status.getLen() == 0 or any(n.startswith(".") or (n.startswith("_") and "=" not in n) or n.endswith("._COPYING_") for n in names)


def _skipped_objects(spark: SparkSession, root: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = _qualified(spark, root)
    rows = []
    listing = fs.listFiles(base, True)
    while listing.hasNext():
        status = listing.next()
        if _skipped_by_scan(status, prefix):
            landed = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
            rows.append((status.getPath().toUri().toString(), status.getPath().toString()[len(prefix) + 1:], landed, status.getLen()))

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, path, landed_at, size in batch.itertuples(index=False):
                content = b""
                if size:
                    files, name = FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
                    with files.open_input_stream(name, compression=None) as stream:
                        content = stream.read()
                yield pd.DataFrame({"path": [path], "landed_at": [landed_at], "content": [content]})

    listed = spark.createDataFrame(rows, "uri string, path string, landed_at timestamp, size long")
    return listed.repartition("uri").mapInPandas(contents, LANDED_FILES)


def read_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """Every object under ``root`` (recursively) as (path, landed_at, content)."""
    prefix = _qualified(spark, root)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    objects = files.select(
        _relative(F.col("path"), prefix).alias("path"),
        F.col("modificationTime").alias("landed_at"),
        "content",
    )
    return objects.unionByName(_skipped_objects(spark, root))


def landing_stream(spark: SparkSession, root: str) -> DataFrame:
    """New objects under ``root`` as a file stream, in the same layout (empty and hidden objects are not seen)."""
    prefix = _qualified(spark, root)
    stream = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true").load(root)
    )
    return stream.select(
        _relative(F.col("path"), prefix).alias("path"), F.col("modificationTime").alias("landed_at"), "content"
    )
