"""Stored tables on plain Parquet: a year-partitioned keyed history and keyed summary tables.

Upserts follow one pattern: read only the partitions a batch touches, merge, write the merged
partitions to a new staging folder, then publish them with a dynamic partition overwrite from
that staging copy. The live folder is never overwritten while it is being read, untouched
partitions are never rewritten, and every step can be replayed: the merge keeps the write order
of each row, so re-applying an old batch cannot undo a newer write.

Publishing is per partition, not atomic across partitions; recovery from a failure between the
two writes is to replay the batch.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headwater.spec import DEFAULT_SPEC, ReadingSpec


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def has_partitions(spark: SparkSession, root: str, column: str) -> bool:
    """Whether a partitioned table has data. A first write that was cut off leaves none."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and any(s.getPath().getName().startswith(f"{column}=") for s in fs.listStatus(hpath))


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created in the same call."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _clustered(frame: DataFrame, partition_cols: Sequence[str], cluster_by: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write, at balanced task sizes.

    The ``rebalance`` hint shuffles on the partition column and lets adaptive execution split
    an oversized partition (one busy year) into several advisory-sized tasks and merge small
    ones, so the write makes few, evenly sized files per partition without a sampling pass.
    Rows are then sorted by the cluster columns inside each task for tight Parquet statistics.
    """
    balanced = frame.hint("rebalance", *partition_cols)
    return balanced.sortWithinPartitions(*partition_cols, *cluster_by) if cluster_by else balanced


def publish_partitions(merged: DataFrame, root: str, partition_col: str | Sequence[str], staging_root: str,
                       cluster_by: Sequence[str] = ()) -> None:
    """Write ``merged`` to a fresh staging folder, then replace only its partitions under ``root``."""
    spark = merged.sparkSession
    parts = [partition_col] if isinstance(partition_col, str) else list(partition_col)
    staging = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    _clustered(merged, parts, cluster_by).write.mode("errorifexists").partitionBy(*parts).parquet(staging)
    # The schema is given because a stage without rows has no files to take it from.
    staged = spark.read.schema(merged.schema).parquet(staging)
    (
        staged.select(*merged.columns).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(root)
    )
    delete_own_folder(spark, staging)


class PublishedTable:
    """A table that is replaced whole: readers see the old rows or the new ones, never a part.

    Every replacement is a folder of its own. It becomes the table once a pointer with its name exists,
    which is written last and put in place by a rename. The pointer also holds a short label, such as what
    the rows were taken from. Earlier folders stay for readers that still use them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _files(self):
        return self._path("").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _newest(self) -> str | None:
        pointers, files = self._path("pointers"), self._files()
        names = [s.getPath().getName() for s in files.listStatus(pointers)] if files.exists(pointers) else []
        return max((n for n in names if not n.startswith(".")), default=None)

    def exists(self) -> bool:
        return self._newest() is not None

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/rows/{self._newest()}")

    def label(self) -> str | None:
        """The label of the published rows; None before any are published."""
        newest = self._newest()
        if newest is None:
            return None
        stream = self._files().open(self._path(f"pointers/{newest}"))
        label = stream.readUTF()
        stream.close()
        return label

    def _next_name(self) -> str:
        number = int((self._newest() or "0").split("-")[0]) + 1
        return f"{number:012d}-{uuid.uuid4().hex}"

    def replace(self, frame: DataFrame, label: str = "") -> None:
        name = self._next_name()
        frame.write.mode("errorifexists").parquet(f"{self.root}/rows/{name}")
        self._point_to(name, label)

    def replace_each(self, frame: DataFrame, column: str, labels: dict[str, str]) -> None:
        """Replace the table once per entry of ``labels`` with the rows that have its key in ``column``.

        All rows are written in one go, into folders named by a digest of the key.
        """
        stage = f"_stage/{uuid.uuid4().hex}"
        versions = _clustered(frame.withColumn("version", F.md5(column)).drop(column), ["version"], [])
        versions.write.partitionBy("version").parquet(f"{self.root}/{stage}")
        files = self._files()
        files.mkdirs(self._path("rows"))
        for value, label in labels.items():
            name, written = self._next_name(), self._path(f"{stage}/version={hashlib.md5(value.encode()).hexdigest()}")
            if files.exists(written):
                files.rename(written, self._path(f"rows/{name}"))
                self._point_to(name, label)
            else:
                self.replace(frame.drop(column).limit(0), label)
        delete_own_folder(self.spark, f"{self.root}/{stage}")

    def _point_to(self, name: str, label: str) -> None:
        files, hidden = self._files(), self._path(f"pointers/.{name}")
        stream = files.create(hidden)
        stream.writeUTF(label)
        stream.close()
        files.rename(hidden, self._path(f"pointers/{name}"))


class YearPartitionedHistory:
    """The keyed history of readings stored as Parquet partitioned by the year of the date.

    Each row keeps the columns that order writes (by default ``snapshot_id`` and ``position``) so
    later upserts resolve "last write" by data, whatever order batches arrive in.

    An upsert rewrites every partition its batch touches. With ``by_month`` a month level is added
    under each year, so frequent batches of recent readings rewrite a month rather than a year:
    worth it once a year of history is large; on small tables the extra files cost more.
    """

    def __init__(self, spark: SparkSession, root: str, order: Sequence[str] = ("snapshot_id", "position"),
                 spec: ReadingSpec = DEFAULT_SPEC, by_month: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.order = list(order)
        self.spec = spec
        self.by_month = by_month
        self.PARTITIONS = ("year", "month") if by_month else ("year",)
        self.staging_root = f"{self.root}_staging"

    @property
    def columns(self) -> list[str]:
        return [self.spec.key, self.spec.date, *self.spec.measures, *self.order]

    def exists(self) -> bool:
        return has_partitions(self.spark, self.root, "year")

    def read(self) -> DataFrame:
        """All stored rows, with their ``year`` (and ``month`` when stored by month)."""
        return self.spark.read.parquet(self.root)

    def _last_writes(self, rows: DataFrame) -> DataFrame:
        keys = [self.spec.key, self.spec.date]
        taken = [*self.spec.measures, *self.order]
        winner = F.max_by(F.struct(*taken), F.struct(*self.order))
        return rows.groupBy(*keys).agg(winner.alias("w")).select(*keys, *[F.col(f"w.{c}").alias(c) for c in taken])

    def _with_partitions(self, rows: DataFrame) -> DataFrame:
        date = F.col(self.spec.date)
        rows = rows.withColumn("year", F.year(date).cast(T.IntegerType()))
        return rows.withColumn("month", F.month(date).cast(T.IntegerType())) if self.by_month else rows

    def upsert(self, batch: DataFrame) -> list | None:
        """Merge a batch of writes (key, date, measures, order columns) and publish touched partitions.

        Returns the partitions published, as years or (year, month) pairs, or None for the first
        write, which publishes everything. The touched list comes to the driver: at most one entry
        per calendar year (or month) of the batch's dates.
        """
        columns = [*self.columns, *self.PARTITIONS]
        incoming = self._with_partitions(self._last_writes(batch.select(*self.columns)))
        if not self.exists():
            publish_partitions(incoming.select(*columns), self.root, self.PARTITIONS, self.staging_root,
                               cluster_by=[self.spec.key, self.spec.date])
            return None
        touched = [tuple(r) for r in
                   self._with_partitions(batch.select(self.spec.date)).select(*self.PARTITIONS).distinct().collect()]
        if not touched:
            return []
        code = F.col("year") * 100 + F.col("month") if self.by_month else F.col("year")
        codes = [p[0] * 100 + p[1] if self.by_month else p[0] for p in touched if p[0] is not None]
        in_touched = code.isin(codes) if codes else F.lit(False)
        if any(p[0] is None for p in touched):
            in_touched = in_touched | F.col("year").isNull()
        stored = self.read().where(in_touched).select(*self.columns)
        merged = self._with_partitions(self._last_writes(stored.unionByName(incoming.select(*self.columns))))
        publish_partitions(merged.select(*columns), self.root, self.PARTITIONS, self.staging_root,
                           cluster_by=[self.spec.key, self.spec.date])
        ordered = sorted(touched, key=lambda p: (p[0] is None, p))
        return ordered if self.by_month else [p[0] for p in ordered]


def upsert_rows(stored: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key has no new row, plus every new row; new rows replace whole rows."""
    kept = stored.join(new.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(new.select(*stored.columns))


class KeyedSummaryTable:
    """A summary table keyed by ``keys`` and partitioned by ``partition_col`` (an analysis date).

    Each upsert reads only the partitions the new rows fall in, replaces matching keys whole,
    and republishes those partitions; a rerun for the same date replaces rather than adds.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], partition_col: str = "analysis_date"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.partition_col = partition_col
        self.staging_root = f"{self.root}_staging"

    def exists(self) -> bool:
        return has_partitions(self.spark, self.root, self.partition_col)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.root)

    def upsert(self, new: DataFrame, partitions: Sequence | None = None) -> None:
        """Replace the keys of ``new`` in the partitions it falls in.

        ``partitions`` lists those partition values when the caller knows them (an analysis date),
        which saves computing ``new`` once just to find them.
        """
        part = self.partition_col
        merged = new
        if self.exists():
            values = partitions if partitions is not None else [r[part] for r in new.select(part).distinct().collect()]
            stored = self.read().where(F.col(part).isin(list(values))).select(*new.columns)
            merged = upsert_rows(stored, new, self.keys).select(*new.columns)
        publish_partitions(merged, self.root, part, self.staging_root, cluster_by=[k for k in self.keys if k != part])
