"""The dashboard's table: which entry, reading and analysis count, and how it is replaced."""

import datetime as dt
from decimal import Decimal

import pytest

from headwater.operators.dashboard import dashboard
from headwater.plans.store import PublishedTable
from headwater.session import work_area
from headwater.sources.tables import DAM_ANALYSIS, DAM_READINGS, DAMS

DAY = dt.date(2026, 6, 30)
NOW = dt.datetime(2026, 6, 30, 9)


def test_dashboard_takes_whole_rows_up_to_its_day(spark):
    one = Decimal("1")
    catalog = spark.createDataFrame([
        ("A", "second", one, one, None), ("A", "first", one, one, one), ("B", None, one, one, None), (None, "x", one, one, one),
    ], DAMS)
    readings = spark.createDataFrame([
        ("A", DAY, one, None, one, one, 1, 0, NOW), ("A", DAY, None, one, one, one, 2, 0, NOW),
        ("A", DAY + dt.timedelta(days=1), one, one, one, one, 3, 0, NOW), ("C", DAY, one, one, one, one, 3, 1, NOW),
    ], DAM_READINGS)
    analysis = spark.createDataFrame([
        ("A", DAY, NOW, *[1.0] * 12), ("A", DAY, NOW + dt.timedelta(hours=1), None, *[2.0] * 11),
        ("A", DAY + dt.timedelta(days=1), NOW, *[3.0] * 12),
    ], DAM_ANALYSIS)
    rows = {r["dam_id"]: r for r in dashboard(catalog, readings, analysis, DAY).collect()}
    assert rows.keys() == {"A", "B"}
    assert tuple(rows["A"])[1:10] == ("first", one, one, one, DAY, None, one, one, one)
    assert tuple(rows["A"])[10:] == (DAY, None, *[2.0] * 11)
    assert tuple(rows["B"])[4:] == (None,) * 19


def test_readers_keep_the_old_table_until_the_new_one_is_whole(spark):
    table = PublishedTable(spark, work_area(spark, "test_published"))
    assert not table.exists() and table.label() is None
    table.replace(spark.range(3), label="first ü")
    old = table.read()
    broken = spark.range(5).selectExpr("assert_true(id < 3) IS NULL AS id")
    with pytest.raises(Exception, match="assert|'\\(id < 3\\)'|USER_RAISED"):
        table.replace(broken, label="broken")
    assert table.label() == "first ü" and table.read().count() == 3
    table.replace(spark.range(7), label="second")
    assert (table.label(), table.read().count(), old.count()) == ("second", 7, 3)
