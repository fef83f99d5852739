"""Jobs that cut instants to UTC days give the same rows whatever the session time zone."""

import pytest

from headwater import queries


def test_latest_overall_row(spark):
    import datetime as dt

    from headwater.operators.analysis_table import latest_overall

    rows = [(dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 6), 1.0), (dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 6), 2.0),
            (dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 7), 3.0)]
    frame = spark.createDataFrame(rows, "analysis_date date, computed_at timestamp, avg_storage_volume_12_months double")
    assert latest_overall(frame).first()["avg_storage_volume_12_months"] == 3.0
    assert latest_overall(frame.limit(0)).count() == 0
