"""Stored analyses against brute force: late loads, corrections and what was known at the time."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from headwater.operators import outdated
from headwater.operators.dominance import sums_since
from headwater.sources.tables import AVERAGE_COLUMNS, DAM_ANALYSIS, DAM_READINGS
from headwater.spec import HORIZONS, MEASURES

NOW = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    """Daily readings loaded one by one, corrections, a bulk reload of all dates, and loads out of order."""
    chance = random.Random(8)
    value = lambda: chance.choice([None, Decimal(chance.randrange(1000)) / 10])
    readings, analysis = [], []
    for dam in ("A", "B"):
        days = [dt.date(2005, 1, 1) + dt.timedelta(days=chance.randrange(7700)) for _ in range(150)]
        loads = [(day, dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=chance.randrange(30))) for day in days]
        loads += [(day, NOW - dt.timedelta(days=900)) for day in days] if dam == "A" else []
        for snapshot, (day, at) in enumerate(loads):
            readings.append((dam, day, value(), value(), value(), value(), snapshot, 0, at))
    for dam in ("A", "B", "unknown"):
        for _ in range(40):
            day = dt.date(2019, 1, 1) + dt.timedelta(days=chance.randrange(2600))
            analysis.append((dam, day, dt.datetime.combine(day, dt.time(7)) + dt.timedelta(days=chance.choice([0, 0, 400])), *[1.0] * 12))
    return readings, analysis, spark.createDataFrame(readings, DAM_READINGS), spark.createDataFrame(analysis, DAM_ANALYSIS)


def latest_computed(analysis):
    stored = {}
    for dam, day, at, *_ in analysis:
        stored[dam, day] = max(at, stored.get((dam, day), at))
    return stored


def last_writes(readings, dam, known_by=dt.datetime.max):
    rows = {}
    for r in sorted(readings, key=lambda r: r[6:8]):
        if r[0] == dam and r[8] <= known_by:
            rows[r[1]] = r
    return rows


def means(rows, day, until=dt.date.max):
    out = []
    for m in range(len(MEASURES)):
        for h in HORIZONS:
            own = [r[2 + m] for d, r in rows.items() if day - dt.timedelta(days=h.days) <= d <= until and r[2 + m] is not None]
            out.append(float(sum(own)) / len(own) if own else None)
    return out


def close_to(values):
    return pytest.approx(filled(values), rel=1e-12)


def filled(values):
    """Numbers outside the data stand for missing averages."""
    return [-1e9 if v is None else v for v in values]


def test_outdated_analyses_and_their_averages(tables):
    readings, analysis, readings_frame, analysis_frame = tables
    want = {}
    for (dam, day), at in latest_computed(analysis).items():
        rows = last_writes(readings, dam)
        late = sum(day - dt.timedelta(days=7300) <= d <= day and r[8] > at for d, r in rows.items())
        if late:
            want[dam, day] = [late, *means(rows, day, until=day)]
    got = outdated.recomputed_analyses(analysis_frame, readings_frame).collect()
    found = {(r["dam_id"], r["analysis_date"]): [r["late_readings"], *[r[c] for c in AVERAGE_COLUMNS]] for r in got}
    assert found.keys() == want.keys() and want
    for key, values in want.items():
        assert filled(found[key]) == close_to(values), key


def test_analyses_see_only_what_was_loaded(tables):
    readings, analysis, readings_frame, analysis_frame = tables
    recomputed = outdated.analyses_as_known(analysis_frame, readings_frame).cache()
    found = {(r["dam_id"], r["analysis_date"]): r for r in recomputed.collect()}
    stored = latest_computed(analysis)
    assert found.keys() == stored.keys()
    differing = 0
    for (dam, day), at in stored.items():
        rows = last_writes(readings, dam, at)
        row = found[dam, day]
        assert row["computed_at"] == at
        assert row["readings"] == sum(d >= day - dt.timedelta(days=7300) for d in rows)
        want = means(rows, day)
        assert filled(row[c] for c in AVERAGE_COLUMNS) == close_to(want)
        differing += sum(v != 1.0 for v in want)
    assert outdated.differing_averages(analysis_frame, recomputed).count() == differing


def shuffles(frame):
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_an_audit_shuffles_the_log_once(tables):
    """The others are of the stored analyses and of the sums at them."""
    _, _, readings_frame, analysis_frame = tables
    of_one_dam = analysis_frame.where("dam_id = 'A'")  # not what another test has cached
    assert shuffles(outdated.analyses_as_known(of_one_dam, readings_frame)) <= 4


def test_a_refresh_shuffles_the_log_once(tables):
    _, _, readings_frame, analysis_frame = tables
    assert shuffles(outdated.recomputed_analyses(analysis_frame, readings_frame)) <= 4


def test_no_questions_have_no_answers(tables):
    _, analysis, readings_frame, analysis_frame = tables
    assert outdated.analyses_as_known(analysis_frame.limit(0), readings_frame).count() == 0
    assert {r["readings"] for r in outdated.analyses_as_known(analysis_frame, readings_frame.limit(0)).collect()} == {0}


def test_sums_over_every_range_of_days(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(70)]
    points = spark.createDataFrame([("A", day, k % 5, 1) for k, day in enumerate(days)], "dam_id string, date date, at long, n long")
    questions = spark.createDataFrame([("A", k, day, 2) for k, day in enumerate(days)], "dam_id string, question long, since date, at long")
    got = {r["question"]: r["n"] for r in sums_since(points, questions, ["n"]).collect()}
    assert got == {k: sum(j % 5 <= 2 for j in range(k, 70)) or None for k in range(70)}
