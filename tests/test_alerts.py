"""Alerts on low storage: by hand, and against a replay of every snapshot. All readings are made up."""

import datetime as dt
import random
from decimal import Decimal

from headwater.session import work_area
from headwater.sources.tables import DAM_READINGS
from headwater.streaming import alerts
from headwater.streaming import jobs as streaming

LOADED = dt.datetime(2024, 3, 1)
DAY = dt.date(2024, 1, 1)


def _readings(spark, rows):
    """Rows of ``(dam, day of the year, percentage, snapshot, position)``."""
    return spark.createDataFrame(
        [(dam, DAY + dt.timedelta(day - 1), None, None if full is None else Decimal(full), None, None, s, p, LOADED)
         for dam, day, full, s, p in rows],
        DAM_READINGS,
    )


def _alerts(spark, parts):
    """The alerts after each part was streamed as one micro-batch, in a query of its own."""
    root = work_area(spark, "test_alerts")
    for part in parts:
        _readings(spark, part).coalesce(1).write.mode("append").parquet(f"{root}/tables/dam_readings.parquet")
        stream = streaming.table_stream(spark, f"{root}/tables", "dam_readings")
        streaming.run_until_drained(alerts.stream_low_storage_alerts(stream, root, f"{root}/checkpoint"))
    found = alerts.low_storage_alerts(spark, root).collect()
    return sorted((r["dam_id"], r["snapshot_id"], (r["date"] - DAY).days + 1, r["percentage_full"]) for r in found)


def _replayed(rows):
    """The same by replaying whole snapshots one after another."""
    last, low, found = {}, {}, []
    for snapshot in sorted({r[3] for r in rows}):
        for dam, day, full, _, _ in sorted((r for r in rows if r[3] == snapshot), key=lambda r: r[4]):
            if DAY + dt.timedelta(day - 1) <= LOADED.date():
                last[dam, day] = full
        for dam in {r[0] for r in rows}:
            levels = [(day, full) for (d, day), full in last.items() if d == dam and full is not None]
            is_low = bool(levels) and Decimal(max(levels)[1]) < 20
            if is_low and not low.get(dam):
                found.append((dam, snapshot, max(levels)[0], Decimal(max(levels)[1])))
            low[dam] = is_low
    return sorted(found)


def test_alerts_by_hand(spark):
    first = [("A", 1, "50", 1, 0), ("A", 2, "19.999", 1, 1), ("B", 1, "20", 1, 2), ("C", 1, None, 1, 3), ("D", 200, "1", 1, 4)]
    second = [
        ("A", 3, "10", 2, 0),  # stays low
        ("B", 2, "5", 2, 1),
        ("B", 2, "30", 2, 2),  # the last write counts
        ("C", 1, "3", 2, 3),
    ]
    third = [("A", 4, "40", 3, 0), ("B", 1, "1", 3, 1), ("C", 2, "9", 3, 2)]  # B's older day changes no level
    fourth = [("A", 4, None, 4, 0), ("B", 2, None, 4, 1)]  # both fall back to an older, low day
    assert _alerts(spark, [first, second, third, fourth]) == [
        ("A", 1, 2, Decimal("19.999")), ("A", 4, 3, Decimal(10)), ("B", 4, 1, Decimal(1)), ("C", 2, 1, Decimal(3)),
    ]


def test_snapshot_split_over_batches_is_judged_whole(spark):
    assert _alerts(spark, [[("A", 1, "5", 7, 0)], [("A", 2, "60", 7, 1)]]) == []
    assert _alerts(spark, [[("A", 1, "60", 7, 0)], [("A", 2, "5", 7, 1), ("A", 1, "60", 7, 0)]]) == [("A", 7, 2, Decimal(5))]


def test_batches_do_not_change_the_alerts(spark):
    chance = random.Random(5)
    rows = [
        (chance.choice("ABC"), chance.randrange(1, 70), chance.choice([None, "5", "19.5", "20", "70"]), k // 12, k % 12)
        for k in range(240)
    ]
    want = _replayed(rows)
    assert want and _alerts(spark, [rows]) == want
    assert _alerts(spark, [rows[:50], rows[50:55] + rows[40:50], rows[55:]]) == want
