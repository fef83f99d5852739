"""Dense 0-based positions within a group, without sorting a whole group in one task.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends every row of a group to one task.
When a group can hold a large share of the rows (one busy collection run), the position is
instead built in two levels:

1. rows are cut into buckets by a coarsened first order column (a time slice of a timestamp);
   per (group, bucket) only a count is aggregated, with a map-side partial step;
2. a running sum over those counts, one row per occupied bucket, gives each bucket's offset;
3. inside each (group, bucket) a ``row_number()`` numbers the rows; offset + number - 1 is the
   position.

Buckets follow the order of their first column, so positions equal the plain window's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def positions_within(frame: DataFrame, group: Sequence[str], time_col: str, tie_breakers: Sequence[str],
                     out: str = "position", bucket_seconds: int = 1) -> DataFrame:
    """``frame`` with ``out``: the 0-based rank of each row in its group by (time_col, tie breakers).

    ``time_col`` must be a non-NULL timestamp; ``bucket_seconds`` sets the slice width.
    """
    group = list(group)
    bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000)).alias("_bucket")
    with_bucket = frame.select("*", bucket)
    counts = with_bucket.groupBy(*group, "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*group, "_bucket").orderBy(time_col, *tie_breakers)
    numbered = with_bucket.withColumn("_local", F.row_number().over(local))
    return (
        numbered.join(offsets, [*group, "_bucket"])
        .withColumn(out, (F.col("_offset") + F.col("_local") - 1).cast("int"))
        .drop("_bucket", "_local", "_offset")
    )
