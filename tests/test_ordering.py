"""Distributed positions equal a plain per-group row_number."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from headwater.operators.ordering import positions_within


def test_positions_match_row_number(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 11, 20, 6)
    rows = []
    for run in (1, 2, 3):
        size = 2000 if run == 1 else rng.randint(1, 50)          # one run far larger than the others
        for i in range(size):
            at = base + dt.timedelta(microseconds=rng.randint(0, 5_000_000))
            if i % 7 == 0:
                at = base                                          # many equal times, broken by key
            rows.append((run, f"{i:05d}", at))
    frame = spark.createDataFrame(rows, "run_id long, dam_id string, first_requested_at timestamp")
    got = positions_within(frame, ["run_id"], "first_requested_at", ["dam_id"], bucket_seconds=1)
    order = Window.partitionBy("run_id").orderBy("first_requested_at", "dam_id")
    want = frame.withColumn("position", (F.row_number().over(order) - 1).cast("int"))
    assert got.select("run_id", "dam_id", "position").exceptAll(want.select("run_id", "dam_id", "position")).count() == 0
    assert got.count() == len(rows)
