"""Every job with a SQL statement returns the same rows as that statement run in DuckDB."""

import os

import pytest

from headwater import queries
from headwater.expected_sql import sql_files, sql_text
from tests.frames import assert_same_rows, duck

NAMES = sorted(sql_files())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_small_tables(spark, small_tables, name):
    result = getattr(queries, name)(spark, small_tables)
    assert_same_rows(result, duck(small_tables).execute(sql_text(name)).df())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the test data")
    result = getattr(queries, name)(spark, odd)
    assert_same_rows(result, duck(odd).execute(sql_text(name)).df())
