"""Analysis upserts: both summaries from one pass, reruns replace, other dates stay."""

import datetime as dt

import pytest

from headwater.operators.averages import dam_trailing_averages, overall_trailing_averages
from headwater.plans.analyse import AnalysisTables, analyse
from headwater.session import work_area
from headwater.sources.tables import AVERAGE_COLUMNS, read_table


def test_analysis_upserts_match_direct_results_and_reruns_replace(spark, small_tables):
    readings = read_table(spark, small_tables, "dam_readings")
    catalog = read_table(spark, small_tables, "dams")
    tables = AnalysisTables(work_area(spark, "test_analysis"))
    first, second = dt.date(2026, 6, 29), dt.date(2026, 6, 30)
    analyse(readings, catalog, first, tables)
    analyse(readings, catalog, second, tables)
    analyse(readings, catalog, second, tables)                      # same-day rerun

    per_dam = tables.per_dam(spark).read()
    assert per_dam.groupBy("dam_id", "analysis_date").count().where("count > 1").count() == 0
    assert {r["analysis_date"] for r in per_dam.select("analysis_date").distinct().collect()} == {first, second}
    stored = {r["dam_id"]: r for r in per_dam.where(per_dam.analysis_date == second).collect()}
    for row in dam_trailing_averages(readings, catalog, second).collect():
        for col in AVERAGE_COLUMNS:
            want, got = row[col], stored[row["dam_id"]][col]
            assert (want is None and got is None) or got == pytest.approx(want, rel=1e-12)

    overall = tables.overall(spark).read()
    assert overall.count() == 2
    want = overall_trailing_averages(readings, second).first()
    got = overall.where(overall.analysis_date == second).first()
    for col in AVERAGE_COLUMNS:
        assert (want[col] is None and got[col] is None) or got[col] == pytest.approx(want[col], rel=1e-12)
