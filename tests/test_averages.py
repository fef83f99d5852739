"""Trailing averages on hand-built readings: horizon boundaries, NULLs, keys without rows, series."""

import datetime as dt
from decimal import Decimal

import pytest

from headwater.operators import averages
from headwater.sources.tables import DAM_READINGS, DAMS

AS_OF = dt.date(2024, 11, 20)


def _dec(v):
    return None if v is None else Decimal(str(v))


def _reading(dam, day, volume, percent, inflow, release, snapshot=1, position=0):
    return (dam, dt.date.fromisoformat(day), _dec(volume), _dec(percent), _dec(inflow), _dec(release), snapshot, position,
            dt.datetime(2024, 11, 21))


@pytest.fixture(scope="module")
def boundary(spark):
    rows = [
        _reading("A", "2024-11-21", 100, 80, 10, 4),        # future row counts
        _reading("A", "2023-11-21", 200, 60, None, 2),      # on the 365-day cutoff
        _reading("A", "2023-11-20", 300, 40, 20, None),     # one calendar year back, but outside
        _reading("A", "2019-11-22", 400, 20, 30, 6),        # on the 1825-day cutoff
        _reading("A", "2019-11-21", 500, 50, 40, 8),        # just outside it
        _reading("A", "2004-11-25", 600, 50, 50, 10),       # on the 7300-day cutoff
        _reading("A", "2004-11-24", 9999, 99, 99, 99),      # outside every horizon
        _reading("B", "2024-11-20", 1200, 10, None, 0),     # all-NULL measure; zero is a value
        _reading("C", "2000-01-01", 7, 7, 7, 7),            # key with no rows in range
    ]
    readings = spark.createDataFrame(rows, DAM_READINGS)
    one = Decimal("1")
    catalog = spark.createDataFrame([("A", "a", one, one, None), ("D", "d", one, one, None), (None, "x", one, one, None)], DAMS)
    return readings, catalog


def _by_dam(frame):
    return {r["dam_id"]: r for r in frame.collect()}


def test_boundaries_per_dam(boundary):
    readings, catalog = boundary
    got = _by_dam(averages.dam_trailing_averages(readings, catalog, AS_OF))
    assert set(got) == {"A", "B", "C", "D"}
    a = got["A"]
    assert (a["avg_storage_volume_12_months"], a["avg_storage_volume_5_years"], a["avg_storage_volume_20_years"]) == (150, 250, 350)
    assert (a["avg_percentage_full_12_months"], a["avg_percentage_full_5_years"], a["avg_percentage_full_20_years"]) == (70, 50, 50)
    assert (a["avg_storage_inflow_12_months"], a["avg_storage_inflow_5_years"], a["avg_storage_inflow_20_years"]) == (10, 20, 30)
    assert (a["avg_storage_release_12_months"], a["avg_storage_release_5_years"], a["avg_storage_release_20_years"]) == (3, 4, 6)
    b = got["B"]
    assert b["avg_storage_volume_5_years"] == 1200 and b["avg_storage_inflow_20_years"] is None
    assert b["avg_storage_release_12_months"] == 0
    for key in ("C", "D"):
        assert all(got[key][c] is None for c in got[key].asDict() if c.startswith("avg_"))
    assert a["analysis_date"] == AS_OF


def test_overall_weights_every_reading(boundary):
    readings, _ = boundary
    row = averages.overall_trailing_averages(readings, AS_OF).first()
    assert row["avg_storage_volume_12_months"] == 500          # 675 would mean averaged averages
    assert row["avg_percentage_full_5_years"] == 42
    assert row["avg_storage_volume_20_years"] == pytest.approx(3300 / 7)
    assert row["avg_percentage_full_20_years"] == pytest.approx(310 / 7)
    assert row["avg_storage_release_12_months"] == 2


def test_dam_and_overall_share_one_pass(boundary):
    readings, catalog = boundary
    rows = averages.dam_and_overall_averages(readings, catalog, AS_OF).collect()
    overall = [r for r in rows if r["scope"] == "overall"]
    assert len(overall) == 1 and overall[0]["dam_id"] is None
    assert overall[0]["avg_storage_volume_12_months"] == 500
    assert len([r for r in rows if r["scope"] == "dam"]) == 4


def test_single_dam_reproduces_the_one_dam_overall(boundary):
    readings, _ = boundary
    rows = {r["scope"]: r for r in averages.single_dam_analysis(readings, "A", AS_OF).collect()}
    assert rows["dam"].asDict()["avg_storage_volume_12_months"] == 150
    assert {k: v for k, v in rows["dam"].asDict().items() if k != "scope"} == \
        {k: v for k, v in rows["overall"].asDict().items() if k != "scope"}


def test_cap_ignores_future_rows(boundary):
    readings, catalog = boundary
    got = _by_dam(averages.dam_trailing_averages(readings, catalog, AS_OF, cap_at_as_of=True))
    assert got["A"]["avg_storage_volume_12_months"] == 200


def test_last_write_wins_with_nulls(spark):
    rows = [
        _reading("A", "2024-11-19", 5, 5, 5, 5, snapshot=1, position=0),
        _reading("A", "2024-11-19", None, None, None, None, snapshot=2, position=0),
        _reading("A", "2024-11-18", 7, 7, 7, 7, snapshot=2, position=3),
        _reading("A", "2024-11-18", 9, 9, 9, 9, snapshot=2, position=1),
    ]
    got = averages.dam_trailing_averages(spark.createDataFrame(rows, DAM_READINGS), None, AS_OF).first()
    assert got["avg_storage_volume_12_months"] == 7


def test_series_equals_each_single_day(spark, boundary):
    readings, catalog = boundary
    start, end = dt.date(2024, 11, 18), dt.date(2024, 11, 24)
    series = averages.trailing_average_series(readings, start, end, catalog=catalog).collect()
    assert len(series) == 4 * 7
    by_key = {(r["dam_id"], r["analysis_date"]): r.asDict() for r in series}
    day = start
    while day <= end:
        for r in averages.dam_trailing_averages(readings, catalog, day).collect():
            want = r.asDict()
            got = by_key[(want["dam_id"], day)]
            for col, value in want.items():
                if col.startswith("avg_"):
                    assert got[col] == pytest.approx(value) if value is not None else got[col] is None, (day, col)
        overall = averages.overall_trailing_averages(readings, day).first().asDict()
        series_overall = averages.trailing_average_series(readings, day, day, per_dam=False).first().asDict()
        for col, value in overall.items():
            if col.startswith("avg_"):
                assert series_overall[col] == pytest.approx(value) if value is not None else series_overall[col] is None
        day += dt.timedelta(days=1)


def test_horizon_row_counts(boundary):
    readings, catalog = boundary
    got = _by_dam(averages.horizon_row_counts(readings, catalog, AS_OF))
    a = got["A"]
    assert (a["total"], a["rows_12_months"], a["rows_5_years"], a["rows_20_years"], a["future"]) == (7, 2, 4, 6, 1)
    assert got["D"]["total"] == 0


def test_date_filter_reaches_the_scan(spark, small_tables):
    from headwater import queries

    plan = queries.dam_trailing_averages(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date,2006-07-05)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
