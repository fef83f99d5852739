"""Sums over the points of a key that are recent enough in one order and early enough in another.

A question asks for all points dated on or after one day and known by one instant. Comparing each question
with each point would take their product. Here days are cut into fixed periods, and a question asks its own
period for a part and every later one for the whole. All rows of a period are shuffled once and then stay
together. The days that questions start on cut a period into places; a place lies in one block of 1, 8, 64
and so on places, and the part is a few whole blocks. Inside a block one sweep in order of the instants gives
the running totals at every question, so the work grows with the number of points and questions alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwater.operators.history import dealt_by

RADIX = 8
PERIOD_DAYS = 1024
# The rows of one day of a key, once they lie together.
SAME_DAY = ("dam_id", "period", "date")


def _period(day: Column) -> Column:
    return F.floor(F.unix_date(day) / PERIOD_DAYS).cast("int")


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Each row once per block: those that hold a point's place, or those that make up a question's part."""
    asks = F.col("question").isNotNull()
    starts = F.count_if(asks & F.col("date").isNotNull())
    by_date = Window.partitionBy("dam_id", "period").orderBy("date")
    whole = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = rows.withColumns({
        "place": starts.over(by_date.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
        "places": starts.over(whole),
        "asked": F.count("question").over(whole),
    }).where("asked > 0")
    # The block of the top level is the whole period.
    top = F.when(F.col("places") > 0, F.floor(F.log(float(RADIX), F.col("places") + 0.5)) + 1).otherwise(0).cast("int")
    levels = placed.withColumn("top", top).withColumn("level", F.explode(F.sequence(F.lit(0), "top")))
    size = F.pow(F.lit(RADIX), "level")
    block, first = F.floor(F.col("place") / size), F.ceil(F.col("place") / size)
    is_top = F.col("level") == F.col("top")
    last = F.when(is_top, F.lit(0)).otherwise(F.ceil(first / RADIX) * RADIX - 1)
    # No part begins with a block that begins a larger one.
    held = F.when(is_top | (block % RADIX != 0), F.array(block))
    made_of = F.when(first <= last, F.sequence(first, last))
    return levels.withColumn("block", F.explode(F.when(asks, made_of).otherwise(held)))


def sums_since(points: DataFrame, questions: DataFrame, values: Sequence[str], until: Column | None = None) -> DataFrame:
    """``dam_id, question`` and, for each of ``values``, its sum and ``n_{value}``, the number that are not NULL.

    ``points`` has ``dam_id, date, at`` and the values; ``questions`` has ``dam_id, question, since, at``. A
    point counts if ``date >= since`` and ``point.at <= question.at``, both whole numbers, unless it has ended
    by then: ``until`` is the ``at`` of its end, if any, and may be a window over ``SAME_DAY``. A question that
    covers no points has NULL sums. The first and last ``since`` come to the driver.
    """
    first, last = questions.agg(F.min("since"), F.max("since")).first()
    # No question tells days after the last ``since`` apart.
    newest = _period(F.lit(last).cast("date"))
    own = _period(F.col("since"))
    asked = questions.withColumn("period", F.explode(F.sequence(own, newest))).select(
        "dam_id", "question", "at", "period", F.when(F.col("period") == own, F.col("since")).alias("date")
    )
    recent = points.where(F.col("date") >= F.lit(first)).withColumn("period", F.least(_period(F.col("date")), newest))
    rows = dealt_by(recent.unionByName(asked, allowMissingColumns=True), ["dam_id", "period"], points)
    rows = rows.withColumn("until", F.lit(None).cast("bigint") if until is None else until)
    asks = F.col("question").isNotNull()
    begins, ends = F.struct("at", F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))
    moments = F.when(asks | F.col("until").isNull(), F.array(begins)).when(F.col("at") < F.col("until"), F.array(begins, ends))
    signed = lambda v: F.when(F.col("m.sign") > 0, F.col(v)).otherwise(-F.col(v))
    changes = _in_blocks(rows).withColumn("m", F.explode(moments)).select(
        "dam_id", "period", "level", "block", "question", "m.at",
        *[F.when(~asks, signed(v)).alias(v) for v in values],
        *[F.when(~asks & F.col(v).isNotNull(), F.col("m.sign")).alias(f"n_{v}") for v in values],
    )
    totals = [*values, *[f"n_{v}" for v in values]]
    swept = Window.partitionBy("dam_id", "period", "level", "block").orderBy("at", F.col("question").isNotNull())
    so_far = swept.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = changes.select("dam_id", "question", *[F.sum(v).over(so_far).alias(v) for v in totals]).where(asks)
    return answered.groupBy("dam_id", "question").agg(*[F.sum(v).alias(v) for v in totals])
