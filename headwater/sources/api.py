"""Collect the latest readings of every catalog key from the readings API.

Each catalog key gets one authenticated request per attempt, with the retry rules of the
collector: up to ``retries`` attempts in total, waiting ``delay_seconds`` before a retry after a
204 (no data), a 408 (traffic limit), a body that is not JSON, or a network error. A 200 with JSON
(even an empty value), a 422 or any other status ends the key. The wait after the last attempt
is dropped.

The requests run inside Spark tasks (``mapInPandas`` over the keys, repartitioned so that the
partition count caps concurrent calls); the transport is injected, so the job can be run against
any client. The output is the attempt log: one row per attempt, the same layout as the stored
``fetch_attempts`` table, so outcomes, snapshots and completeness are derived from it with
``headwater.operators.fetch``. Write that log once: every action on an unwritten result would
call the API again.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Statuses after which the collector waits and asks again.
RETRY_STATUSES = (204, 408)

ATTEMPT_SCHEMA = "run_id bigint, dam_id string, attempt int, requested_at timestamp, status int, error string, body string"


def _parses(body: str | None) -> bool:
    if body is None:
        return False
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


def attempts_for_key(dam_id: str, transport: Callable[[str], tuple[int, str]], retries: int,
                     delay_seconds: float, sleep: Callable[[float], None]) -> list[dict]:
    """Run the retry rules for one key; one dict per attempt made."""
    out = []
    for attempt in range(1, retries + 1):
        requested_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            status, body = transport(dam_id)
            error = None
        except OSError as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        out.append({"dam_id": dam_id, "attempt": attempt, "requested_at": requested_at,
                    "status": status, "error": error, "body": body})
        retry = status is None or status in RETRY_STATUSES or (status == 200 and not _parses(body))
        if not retry:
            break
        if attempt < retries:
            sleep(delay_seconds)
    return out


def fetch_latest(keys: DataFrame, transport: Callable[[str], tuple[int, str]], run_id: int, retries: int = 3,
                 delay_seconds: float = 5.0, concurrency: int | None = None,
                 sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """The attempt log of one collection run over the non-NULL keys of ``keys``.

    ``transport(dam_id) -> (status, body)`` performs one request (raising ``OSError`` on a
    network failure); ``concurrency`` is the number of tasks making requests at once.
    """
    fetchable = keys.where(F.col("dam_id").isNotNull()).select("dam_id").distinct()
    if concurrency:
        fetchable = fetchable.repartition(concurrency)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for dam_id in batch["dam_id"]:
                rows.extend(attempts_for_key(dam_id, transport, retries, delay_seconds, sleep))
            frame = pd.DataFrame(rows, columns=["dam_id", "attempt", "requested_at", "status", "error", "body"])
            frame.insert(0, "run_id", run_id)
            frame["status"] = frame["status"].astype("Int32")
            frame["attempt"] = frame["attempt"].astype("int32")
            yield frame

    log = fetchable.mapInPandas(run, ATTEMPT_SCHEMA)
    attempt_id = F.xxhash64(F.col("run_id"), F.col("dam_id"), F.col("attempt"))
    return log.select(attempt_id.alias("attempt_id"), *[c.split(" ")[0] for c in ATTEMPT_SCHEMA.split(", ")])


def next_attempts(pending: DataFrame, transport: Callable[[str], tuple[int, str]]) -> DataFrame:
    """One request for each of the ``run_id, dam_id, made`` given, as rows of the attempt log.

    ``made`` is the number of attempts made before, which the new one follows. Write the result once.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for run_id, dam_id, made in batch.itertuples(index=False):
                (row,) = attempts_for_key(dam_id, transport, 1, 0, time.sleep)
                rows.append({**row, "run_id": run_id, "attempt": made + 1})
            frame = pd.DataFrame(rows, columns=["run_id", "dam_id", "attempt", "requested_at", "status", "error", "body"])
            yield frame.astype({"status": "Int32", "attempt": "int32"})

    log = pending.select("run_id", "dam_id", "made").mapInPandas(run, ATTEMPT_SCHEMA)
    return log.select(F.xxhash64("run_id", "dam_id", "attempt").alias("attempt_id"), "*")
