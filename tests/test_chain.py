"""The chain from fetch attempts to analyses: order of runs, failing runs and repeated jobs."""

import datetime as dt
import json
import random

from headwater.plans.chain import collect_load_analyse
from headwater.session import work_area
from headwater.sources.tables import FETCH_ATTEMPTS

DAY = dt.datetime(2024, 11, 20, 12)


def _body(dam_id, date, volume, **more):
    """A made-up response with one reading."""
    reading = {"date": date, "storage_volume": volume, "percentage_full": None, "storage_inflow": 1, "storage_release": 2}
    return json.dumps({"dams": [{"dam_id": dam_id, "dam_name": "N", "resources": [reading | more]}]})


def _attempts(spark, runs):
    rows = [
        (1000 * run + n, run, f"key{n}", 1, at + dt.timedelta(seconds=n), status, None, body)
        for run, at, answers in runs
        for n, (status, body) in enumerate(answers)
    ]
    return spark.createDataFrame(rows + rows[:1], FETCH_ATTEMPTS)


def _averages(spark, analyses):
    rows = analyses.per_dam(spark).read().collect()
    return {(r["dam_id"], r["analysis_date"].isoformat()): r["avg_storage_volume_12_months"] for r in rows}


def test_runs_apply_in_order_of_their_first_request(spark):
    catalog = spark.createDataFrame([("silent",), (None,)], "dam_id string")
    runs = [
        (9, DAY, [(200, _body("A", "2024-11-19", 10))]),
        # The same day again: replaces the analyses of that day. An undated reading still names its dam.
        (3, DAY + dt.timedelta(hours=1), [(200, _body("A", "2024-11-18", 20)), (200, _body("B", None, 5))]),
        (4, DAY + dt.timedelta(days=1), [(200, _body("A", "no date", 1))]),
        (5, DAY + dt.timedelta(days=2), [(422, "")]),
    ]
    root = work_area(spark, "test_chain")
    loads, analyses = collect_load_analyse(_attempts(spark, runs), catalog, root)
    day = "2024-11-20"
    want = {("A", day): 15.0, ("B", day): None, ("silent", day): None}
    assert _averages(spark, analyses) == want
    failed = {(int(r["path"].split("=")[1]), r["reason"]) for r in spark.read.parquet(loads.quarantine_root).collect()}
    assert failed == {(4, "bad_date"), (5, "empty_array")}

    runs.append((6, DAY + dt.timedelta(days=3), [(200, _body("A", "2024-11-19", None))]))
    for _ in range(2):
        collect_load_analyse(_attempts(spark, runs), catalog, root)
        later = {("A", "2024-11-23"): 20.0, ("B", "2024-11-23"): None, ("silent", "2024-11-23"): None}
        assert _averages(spark, analyses) == want | later
    assert spark.read.parquet(loads.quarantine_root).count() == 2


def test_many_runs_take_no_more_steps_than_a_few(spark):
    """Made-up runs over 12 years correct each other's readings; each day sees what was loaded by then."""
    chance = random.Random(5)
    catalog = spark.createDataFrame([("silent",)], "dam_id string")
    days = sorted(DAY + dt.timedelta(days=chance.randrange(4400)) for _ in range(16))
    days[3] = days[2] + dt.timedelta(minutes=5)
    runs, history, want = [], {}, {}
    for run, at in enumerate(days):
        answers = []
        for _ in range(4):
            dam, volume = chance.choice("ABC"), chance.choice([None, chance.randrange(100)])
            date = (chance.choice(days[: run + 1]) - dt.timedelta(days=chance.randrange(3))).date()
            history[dam, date] = volume
            answers.append((200, _body(dam, date.isoformat(), volume)))
        runs.append((run, at, answers))
        for dam in {"silent", *(dam for dam, _ in history)}:
            own = [v for (d, date), v in history.items() if d == dam and v is not None and date >= at.date() - dt.timedelta(days=365)]
            want[dam, at.date().isoformat()] = sum(own) / len(own) if own else None
    jobs = []
    for some in (runs[:3], runs):
        root, group = work_area(spark, "test_chain"), f"{len(some)} runs"
        spark.sparkContext.setJobGroup(group, group)
        loads, analyses = collect_load_analyse(_attempts(spark, some), catalog, root)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert _averages(spark, analyses) == want
    assert jobs[1] < 1.5 * jobs[0]
    # The rows of every run were the current state once.
    states = spark.read.parquet(f"{loads.latest(spark).root}/rows/*").count()
    assert states == 4 * len(runs) and loads.latest(spark).read().count() == 4
