"""Alerts for dams that fall below a storage level, raised while snapshots of readings stream in.

Each dam's state lives in Spark's state store: the last write of every date, and whether the dam was
low before its newest snapshot. A snapshot takes effect as a whole. If a micro-batch boundary splits
one, its second part judges it anew, and the alert table keeps the newer verdict. Tables written by
replayed batches and restarts therefore stay the same.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from headwater.functions.dates import utc_day
from headwater.plans.store import KeyedSummaryTable
from headwater.streaming.jobs import start_batches

LOW_PERCENTAGE = 20
# Levels are whole thousandths of a percent, as stored.
_SCALE = 1000
# Folders of the alert table. A micro-batch rewrites those of the snapshots on which it has a verdict.
_FOLDERS = 16

_STATE = (
    "snapshot_id long, low_before boolean, days array<int>, snapshots array<long>, positions array<int>, levels array<long>"
)
_VERDICT = "dam_id string, snapshot_id long, raised boolean, day int, level long"


class StorageLevel:
    """The last write of every day of one dam; the level is that of the latest day that has one."""

    def __init__(self, writes: Iterable[tuple[int, int, int, int | None]] = ()):
        self.last: dict[int, tuple[int, int, int | None]] = {}
        self.latest: list[int] = []
        for day, snapshot, position, level in writes:
            self.write(day, snapshot, position, level)

    def write(self, day: int, snapshot: int, position: int, level: int | None) -> None:
        stored = self.last.get(day)
        if stored is None or (snapshot, position) > stored[:2]:
            self.last[day] = snapshot, position, level
            if level is not None and (stored is None or stored[2] is None):
                heapq.heappush(self.latest, -day)

    def newest(self) -> tuple[int, int] | None:
        """The latest day with a level, and that level."""
        while self.latest:
            day = -self.latest[0]
            level = self.last[day][2]
            if level is not None:
                return day, level
            heapq.heappop(self.latest)
        return None


def _judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Verdicts on the snapshots that one dam's new writes belong to.

    Only alerts are returned, and the verdict on a snapshot that an earlier batch had begun.
    """
    limit = LOW_PERCENTAGE * _SCALE
    is_low = lambda found: found is not None and found[1] < limit
    begun, low_before, levels = None, False, StorageLevel()
    if state.exists:
        begun, low_before, *columns = state.get
        levels = StorageLevel(zip(*columns))
    # Of a snapshot's writes to one day only the last counts, so long batches stay small here.
    writes: dict[int, dict[int, tuple[int, int | None]]] = {}
    for batch in batches:
        columns = (batch[name].tolist() for name in ("snapshot_id", "day", "position", "level"))
        for snapshot, day, position, level in zip(*columns):
            days = writes.setdefault(snapshot, {})
            if day not in days or position > days[day][0]:
                days[day] = position, None if pd.isna(level) else int(level)
    newest, verdicts = begun, []
    for snapshot in sorted(writes):
        if newest is None or snapshot > newest:
            low_before, newest = is_low(levels.newest()), snapshot
        for day, (position, level) in writes[snapshot].items():
            levels.write(day, snapshot, position, level)
        found = levels.newest()
        raised = is_low(found) and not low_before
        if snapshot == newest and (raised or snapshot == begun):
            verdicts.append((key[0], snapshot, raised, *(found or (None, None))))
    days = sorted(levels.last)
    stored = ([levels.last[day][k] for day in days] for k in range(3))
    state.update((newest, low_before, days, *stored))
    names = ["dam_id", "snapshot_id", "raised", "day", "level"]
    yield pd.DataFrame(verdicts, columns=names).astype({"day": "Int32", "level": "Int64"})


def alert_table(spark: SparkSession, root: str) -> KeyedSummaryTable:
    return KeyedSummaryTable(spark, f"{root}/alerts", ["dam_id", "snapshot_id"], partition_col="folder")


def stream_low_storage_alerts(readings: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table of alerts current as readings stream in, in the order of their snapshots.

    Readings dated after the day they were loaded are ignored. A snapshot that arrives after a later
    one of the same dam still writes its days, but raises no alert.
    """
    table = alert_table(readings.sparkSession, root)
    level = (F.col("percentage_full") * _SCALE).cast("long")
    writes = readings.where(F.col("date") <= utc_day(F.col("loaded_at"))).select(
        "dam_id", "snapshot_id", "position", F.unix_date("date").alias("day"), level.alias("level")
    )
    verdicts = writes.groupBy("dam_id").applyInPandasWithState(
        _judge, _VERDICT, _STATE, "update", GroupStateTimeout.NoTimeout
    )

    def handle(changed: DataFrame, _batch_id: int) -> None:
        changed = changed.withColumn("folder", F.pmod(F.xxhash64("snapshot_id"), F.lit(_FOLDERS))).persist()
        table.upsert(changed)
        changed.unpersist()

    return start_batches(verdicts, handle, checkpoint, output_mode="update", available_now=available_now)


def low_storage_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts raised so far: ``dam_id, snapshot_id, date, percentage_full``."""
    table = alert_table(spark, root)
    stored = table.read() if table.exists() else spark.createDataFrame([], _VERDICT)
    percentage = (F.col("level").cast("decimal(18,0)") / _SCALE).cast("decimal(18,3)")
    return stored.where("raised").select(
        "dam_id", "snapshot_id", F.date_from_unix_date("day").alias("date"), percentage.alias("percentage_full")
    )
