"""A backup holds every reading exactly, and only a whole one can be restored."""

import datetime as dt
import glob
from decimal import Decimal

from headwater.functions import json_values
from headwater.plans import backup
from headwater.plans.load import LoadTables, history_rows
from headwater.session import work_area
from headwater.spec import MEASURES

# Made-up ids with zeros, white space, quotes, line ends and rare characters, and measures with all digits.
ROWS = [
    (dam, dt.date(year, 2, 28), Decimal("123456789012345.678"), None, Decimal("-0.001"), Decimal("0"))
    for dam in ("007", " 7 ", 'a"b\\', "line\nend ", "Ünï😀", "")
    for year in (1990, 2024)
]
SCHEMA = "dam_id string, date date, " + ", ".join(
    f"{m} decimal(18,3)" for m in ("storage_volume", "percentage_full", "storage_inflow", "storage_release")
)


def test_restored_history_equals_the_one_backed_up(spark):
    root = work_area(spark, "test_backup")
    history = spark.createDataFrame(ROWS, SCHEMA)
    for name in ("first", "second"):
        backup.write_backup(history, f"{root}/{name}")
        tables = LoadTables(f"{root}/{name}_restored")
        assert backup.restore_backup(spark, f"{root}/{name}", tables) == {"loaded": 1}
        history = history_rows(tables, spark)
        assert sorted(map(tuple, history.collect())) == sorted(ROWS)
    assert tables.latest(spark).read().count() == len(ROWS)
    whole = spark.read.text(f"{root}/first", wholetext=True)
    assert whole.select(json_values.elements(whole["value"]).isNotNull()).collect() == [(True,)]


def test_a_backup_cut_short_restores_nothing(spark):
    root = work_area(spark, "test_backup")
    backup.write_backup(spark.createDataFrame(ROWS, SCHEMA), f"{root}/object")
    (file,) = glob.glob(f"{root.removeprefix('file:')}/object/*/part-*")
    with open(file, encoding="utf-8") as whole:
        lines = whole.read().split("\n")
    for name, kept in (("end", lines[:-2]), ("middle", [*lines[:3], lines[3][:20], *lines[4:]])):
        spark.createDataFrame([("\n".join(kept),)], "value string").coalesce(1).write.text(f"{root}/{name}")
        tables = LoadTables(f"{root}/{name}_restored")
        assert backup.restore_backup(spark, f"{root}/{name}", tables) == {"failed": 1}
        assert history_rows(tables, spark).count() == 0


def test_a_backup_is_written_without_sorting_it(spark):
    """One task writes the object, so it must not gather all of it in memory first."""
    root, group = work_area(spark, "test_backup"), "write a backup"
    rows = spark.range(300_000).selectExpr("cast(id % 60000 as string) dam_id", "date_add(date'2000-01-01', cast(id / 60000 as int) * 366) date", *[f"cast(id as decimal(18,3)) {m}" for m in MEASURES])
    backup.write_backup(rows, f"{root}/object")
    plans = spark._jsparkSession.sharedState().statusStore().executionsList()
    written = [plans.apply(k).physicalPlanDescription() for k in range(plans.size())]
    (last,) = [plan for plan in written if f"{root.removeprefix('file:')}/object/backup=history" in plan and "MapInArrow" in plan]
    assert "Sort" not in last and "Exchange" not in last
    assert spark.read.text(f"{root}/object").count() == 300_003
