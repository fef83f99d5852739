"""Allow and block rules for URLs, by host and path prefix.

A host's labels are reversed, so that a domain and all its subdomains form one interval of sorted
keys. Each task sorts its own URLs by that key and sweeps them together with the sorted rules; a
stack holds the nested rules whose interval covers the current URL. Nothing is shuffled, so a host
with very many URLs is no burden. The rules are a list in the calling program, and so fit in memory.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = "\x00"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of a URL; both empty if it is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def _host_key(host: str) -> str:
    return "".join(label + _END for label in reversed(host.split(".")))


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule] = RULES, default: str = "allow", key: str = "page_id", url: str = "url"
) -> DataFrame:
    """``key, host, path, rule, verdict`` of every row, in any order.

    A rule covers its host and all subdomains where the URL's path starts with the rule's path. Of
    several the one with the longest host and path decides; without any, ``rule`` is null and the
    verdict is ``default``.
    """
    ordered = sorted((_host_key(r.host), r) for r in rules)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active, upcoming = [], 0
        for batch in batches:
            found, verdicts = [], []
            for own, path in zip(batch.column("host_key").to_pylist(), batch.column("path").to_pylist()):
                while active and not own.startswith(active[-1][0]):
                    active.pop()
                while upcoming < len(ordered) and ordered[upcoming][0] <= own:
                    if own.startswith(ordered[upcoming][0]):
                        active.append(ordered[upcoming])
                    upcoming += 1
                fitting = [r for _, r in active if path.startswith(r.path)]
                rule = max(fitting, key=lambda r: len(r.host) + len(r.path), default=None)
                found.append(rule and rule.host + rule.path)
                verdicts.append(rule.verdict if rule else default)
            columns = [batch.column(name) for name in ("key", "host", "path")]
            names = ["key", "host", "path", "rule", "verdict"]
            yield pa.record_batch([*columns, pa.array(found, pa.string()), pa.array(verdicts, pa.string())], names)

    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    host_key = F.concat(F.array_join(F.reverse(F.split("host", r"\.")), _END), F.lit(_END))
    keyed = rows.withColumn("host_key", host_key).sortWithinPartitions("host_key")
    schema = f"key {dict(rows.dtypes)['key']}, host string, path string, rule string, verdict string"
    return keyed.mapInArrow(sweep, schema).withColumnRenamed("key", key)
