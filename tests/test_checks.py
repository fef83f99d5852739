"""Read-back checks: loud failures on missing tables, warnings for empty ones."""

import logging

import pytest
from pyspark.errors import AnalysisException

from headwater import queries
from headwater.operators import audit
from headwater.sources.tables import DAM_ANALYSIS, DAM_READINGS


def test_missing_catalog_fails_loudly(spark, tmp_path):
    with pytest.raises(AnalysisException):
        queries.catalog_scan(spark, str(tmp_path / "nowhere")).collect()


def test_empty_tables_are_reported_and_warned(spark, caplog):
    readings = spark.createDataFrame([], DAM_READINGS)
    analysis = spark.createDataFrame([], DAM_ANALYSIS)
    report = audit.table_load_report({"dam_readings": (readings, "date"), "dam_analysis": (analysis, "analysis_date")})
    rows = {r["table_name"]: r for r in report.collect()}
    assert rows["dam_readings"]["row_count"] == 0 and rows["dam_readings"]["has_rows"] is False
    assert rows["dam_readings"]["newest_date"] is None
    with caplog.at_level(logging.WARNING, logger="headwater.operators.audit"):
        empty = audit.warn_empty_tables(report)
    assert sorted(empty) == ["dam_analysis", "dam_readings"]
    assert "dam_readings" in caplog.text
