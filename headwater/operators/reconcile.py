"""Comparing the readings log with what the collected responses delivered.

Both sides are reduced to their last write per (snapshot, dam, date) and compared in one
aggregation on that key. It holds the date, so a snapshot or dam with a large share of the rows
still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwater.operators.history import measures_equal
from headwater.operators.snapshots import snapshot_writes
from headwater.spec import MEASURES

DELIVERY_KEY = ("snapshot_id", "dam_id", "date")
WRITE_ORDER = ("position", "dam_index", "resource_index")


def compared_deliveries(responses: DataFrame, readings: DataFrame) -> DataFrame:
    """Every delivered or logged key with its ``outcome``.

    ``equal`` and ``different`` keys are on both sides (NULL equals NULL), ``missing`` ones were
    only delivered, ``extra`` ones only logged. Snapshots that cannot be loaded deliver nothing.
    """
    last = F.struct(*WRITE_ORDER, *MEASURES)
    nothing = F.lit(None).cast("int")
    delivered = snapshot_writes(responses).select(*DELIVERY_KEY, F.lit(True).alias("delivered"), last.alias("write"))
    logged = (
        readings.withColumns({"dam_index": nothing, "resource_index": nothing})
        .select(*DELIVERY_KEY, F.lit(False).alias("delivered"), last.alias("write"))
    )
    sides = delivered.unionByName(logged).groupBy(*DELIVERY_KEY).agg(
        F.max(F.when(F.col("delivered"), F.col("write"))).alias("sent"),
        F.max(F.when(~F.col("delivered"), F.col("write"))).alias("kept"),
    )
    same = measures_equal([F.col(f"sent.{m}") for m in MEASURES], [F.col(f"kept.{m}") for m in MEASURES])
    outcome = (
        F.when(F.col("kept").isNull(), "missing").when(F.col("sent").isNull(), "extra").when(same, "equal").otherwise("different")
    )
    return sides.select(*DELIVERY_KEY, outcome.alias("outcome"))


def reconciliation(compared: DataFrame, responses: DataFrame) -> DataFrame:
    """Per snapshot, its keys by outcome; ``complete`` when the log holds exactly what was delivered.

    Snapshots of ``responses`` without any key get a row of zeros.
    """
    collected = responses.select("snapshot_id").distinct().withColumn("outcome", F.lit(None).cast("string"))
    counts = compared.select("snapshot_id", "outcome").unionByName(collected).groupBy("snapshot_id").agg(
        *[F.count_if(F.col("outcome") == name).alias(name) for name in ("equal", "different", "missing", "extra")]
    )
    return counts.withColumn("complete", F.col("different") + F.col("missing") + F.col("extra") == 0)
