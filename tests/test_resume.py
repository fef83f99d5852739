"""Resumed runs end like runs that were never cut, and repeat no stored request."""

import pytest
from pyspark.sql import functions as F

from headwater.operators import fetch
from headwater.plans import resume
from headwater.session import work_area
from headwater.sources.api import next_attempts
from headwater.sources.tables import FETCH_ATTEMPTS
from tests.test_fetch import EXPECTED, SCRIPTS, _attempt_rows


def scripted(run_id_calls):
    """Answers from the made-up scripts by the number of the request, counting every request in a folder."""

    def ask(pending):
        answers = {(key, n): response for key, script in SCRIPTS.items() for n, response in enumerate(script, 1)}
        rows = []
        for r in pending.collect():
            run_id_calls.append((r["dam_id"], r["made"] + 1))
            response = answers[r["dam_id"], r["made"] + 1]
            status, body = (None, None) if response == "net" else response
            rows.append((hash((r["dam_id"], r["made"])), r["run_id"], r["dam_id"], r["made"] + 1, None, status, None, body))
        return pending.sparkSession.createDataFrame(rows, FETCH_ATTEMPTS)

    return ask


@pytest.mark.parametrize("kept", [0, 1, 5, 9, 13])
def test_any_cut_leads_to_the_same_outcomes(spark, kept):
    rows = _attempt_rows()
    stored = spark.createDataFrame(rows[:kept] * 2, FETCH_ATTEMPTS)
    keys = spark.createDataFrame([(1, key) for key in SCRIPTS], "run_id long, dam_id string")
    calls = []
    log = resume.resume_runs(stored, keys, scripted(calls), f"{work_area(spark, 'test_resume')}/log", blocks=2)
    got = {r["dam_id"]: r for r in resume.run_outcomes(log).collect()}
    assert {key: (r["outcome"], r["stored"] + r["requested"]) for key, r in got.items()} == EXPECTED
    assert sorted(calls) == sorted((r[2], r[3]) for r in rows[kept:])


def test_a_second_stop_loses_only_the_block_at_hand(spark):
    keys = spark.createDataFrame([(1, key) for key in SCRIPTS], "run_id long, dam_id string")
    path = f"{work_area(spark, 'test_resume')}/log"
    none = spark.createDataFrame([], FETCH_ATTEMPTS)
    calls, blocks = [], []

    def stops(pending):
        blocks.append(pending)
        if len(blocks) > 2:
            raise ConnectionError("stopped")
        return scripted(calls)(pending)

    with pytest.raises(ConnectionError):
        resume.resume_runs(none, keys, stops, path, blocks=4)
    log = resume.resume_runs(none, keys, scripted(calls), path, blocks=4)
    assert {r["dam_id"]: r["outcome"] for r in resume.run_outcomes(log).collect()} == {k: o for k, (o, _) in EXPECTED.items()}
    assert len(calls) == len(set(calls)) == len(_attempt_rows())


def test_live_requests_follow_the_attempts_made(spark):
    pending = spark.createDataFrame([(1, "a", 0), (1, "b", 2)], "run_id long, dam_id string, made int")
    rows = next_attempts(pending, lambda dam_id: (200, f'"{dam_id}"')).withColumn("verdict", fetch.attempt_verdict(F.col("status"), F.col("body")))
    assert sorted((r["dam_id"], r["attempt"], r["verdict"]) for r in rows.collect()) == [("a", 1, "ok"), ("b", 3, "ok")]
