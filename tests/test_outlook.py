"""Droughts, monthly accounts, the outlook and withdrawn writes on a few hand-made rows."""

import datetime as dt
from decimal import Decimal as D

from headwater.operators import outlook
from headwater.sources.tables import DAM_READINGS

AS_OF = dt.date(2026, 6, 30)


def readings(spark, rows):
    """Rows ``(date, volume, percentage, inflow, release, snapshot)`` of one dam."""
    number = lambda v: None if v is None else D(v)
    return spark.createDataFrame(
        [("A", dt.date.fromisoformat(day), *map(number, values), snapshot, 0, dt.datetime(2026, 1, 1)) for day, *values, snapshot in rows],
        DAM_READINGS,
    )


def test_the_earliest_trough_and_latest_peak_describe_a_drawdown(spark):
    volumes = [("2020-01-01", 9), ("2020-01-02", 9), ("2020-01-03", 4), ("2020-01-04", None), ("2020-01-05", 4), ("2020-01-06", 8), ("2020-01-07", 9), ("2026-07-01", 0)]
    (row,) = outlook.worst_drawdowns(readings(spark, [(d, v, 1, 1, 1, 1) for d, v in volumes]), AS_OF).collect()
    day = lambda k: dt.date(2020, 1, k)
    assert tuple(row) == ("A", day(2), day(3), day(7), D(9), D(4), D(5))
    rising = readings(spark, [("2020-01-01", 1, 1, 1, 1, 1), ("2020-01-02", 2, 1, 1, 1, 1)])
    assert outlook.worst_drawdowns(rising, AS_OF).count() == 0


def test_accounts_carry_storage_over_months_without_a_volume(spark):
    rows = [("2024-01-10", 100, 1, 2, None, 1), ("2024-01-20", 110, 1, 4, None, 1), ("2024-02-01", None, 1, 1, 2, 1), ("2024-04-01", 90, 1, 1, 3, 1)]
    got = [tuple(r)[1:] for r in outlook.monthly_accounts(readings(spark, rows), AS_OF).orderBy("month").collect()]
    assert got == [
        (dt.date(2024, 1, 1), None, D(110), 93.0, None, None),
        (dt.date(2024, 2, 1), D(110), D(110), 29.0, 58.0, 29.0),
        (dt.date(2024, 4, 1), D(110), D(90), 30.0, 90.0, 40.0),
    ]


def test_outlook_uses_seasons_with_a_level_at_both_ends(spark):
    start = lambda k: AS_OF - dt.timedelta(days=365 * k)
    rows = [(str(start(3)), 1, 50, 1, 1, 1), (str(start(3) + dt.timedelta(days=90)), 1, 45, 1, 1, 1)]
    rows += [(str(start(2) + dt.timedelta(days=1)), 1, 60, 1, 1, 1), (str(start(1) - dt.timedelta(days=1)), 1, 10, 1, 1, 1)]
    # Season 3 falls by 5 and season 2 rises by 15; season 1 has no reading after its start.
    (row,) = outlook.seasonal_outlook(readings(spark, rows), AS_OF).collect()
    assert tuple(row) == ("A", D(10), 2, D(5), D(15), D(25))


def test_sound_writes_take_over_from_faulty_ones(spark):
    rows = [("2024-01-01", None, 1, 1, 1, 1), ("2024-01-01", 5, 1, 1, 1, 2), ("2024-01-02", 5, 1, 1, 1, 2), ("2024-01-03", 5, 1, 1, 1, 2), ("2024-01-03", 6, 1, 1, 1, 3)]
    log = readings(spark, rows)
    faulty = spark.createDataFrame([(2,), (9,)], "snapshot_id long")
    got = sorted(tuple(r)[1:6] for r in outlook.withdrawn_writes(log, faulty).collect())
    assert got == [(dt.date(2024, 1, 1), "restored", 2, 1, None), (dt.date(2024, 1, 2), "removed", 2, None, None)]
    assert outlook.withdrawn_writes(log.join(faulty, "snapshot_id", "left_anti"), faulty).count() == 0
