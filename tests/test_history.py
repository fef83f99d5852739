"""Resolving a large log: the rows that one task takes do not grow with it."""

from headwater.operators import history


def test_large_logs_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 100)
    writes = spark.range(2000).selectExpr(
        "cast(id % 50 as string) dam_id", "date_add(date'2024-01-01', cast(id % 400 as int)) date", "id snapshot_id", "0 position"
    )
    found = history.distinct_writes(writes.unionAll(writes), by_key=True)
    assert found.count() == 2000
    assert found.rdd.getNumPartitions() == 40
