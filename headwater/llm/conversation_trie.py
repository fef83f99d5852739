"""The trie of turns that conversations share from their start, with totals for every node.

A turn becomes a 16-byte id that ends in its number of words, a conversation the string of its ids. Equal
conversations are counted first. The others are cut into shards by the order of their ids, and each shard
is solved with numpy: rows of a padded matrix of turns are sorted, the first column in which a row
differs from the one before marks where its nodes start, and runs of rows add up to nodes, depth by depth.

Every shard also gets the last row before it and the first one after it. Nodes that reach over a shard's
edge give partial sums, which are added up afterwards; there are few, one path for each edge.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwater.session import checkpoint_root

TURN_BYTES = 16
# Distinct conversations' turns in a shard, and columns of a padded matrix.
SHARD_TURNS = 1 << 20
MATRIX_COLUMNS = 32
# Copies of a node that spread the lookups of its children.
SALTS = 32

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PART = "edge binary, parent_edge binary, conv_id long, depth long, parent_conv_id long, sequence binary, " + ", ".join(
    f"{name} long" for name in _SUMS
)


def _turn_id(role: Column, text: Column) -> Column:
    """Hexadecimal id of a turn: 12 bytes of its hash, then its number of words."""
    words = F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    name = F.md5(F.concat(F.char_length(role), F.lit(":"), role, text).cast("binary"))
    return F.concat(F.substring(name, 1, 24), F.lpad(F.hex(words), 8, "0"))


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sequence``: every conversation's turn ids in order, and a short name for them."""
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", _turn_id(text("role"), text("text")).alias("id")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.transform(F.array_sort(F.collect_list("at")), lambda t: t["id"])
    paths = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))
    return paths.select("conv_id", "path", F.unhex(F.md5("path")).alias("sequence"))


class _Rows:
    """Distinct turn sequences in order, as ragged rows from which padded matrices are taken."""

    def __init__(self, paths: list[bytes]):
        self.lengths = np.array([len(p) // TURN_BYTES for p in paths], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        high, low = np.frombuffer(b"".join(paths), ">u8").astype(np.uint64).reshape(-1, 2).T
        by_id = np.lexsort((low, high))
        new = np.ones(len(by_id), bool)
        new[1:] = (np.diff(high[by_id]) != 0) | (np.diff(low[by_id]) != 0)
        self.ids = np.empty(len(by_id), np.int64)
        self.ids[by_id] = np.cumsum(new)
        self.words = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.blocks = range(0, int(self.lengths.max(initial=1)), MATRIX_COLUMNS)

    def padded(self, values: np.ndarray, rows: np.ndarray, left: int) -> np.ndarray:
        """``values`` of the turns of ``rows`` from column ``left`` on; 0 stands after the last turn."""
        columns = left + np.arange(MATRIX_COLUMNS)
        places = self.starts[rows, None] + columns
        inside = columns < self.lengths[rows, None]
        return np.where(inside, np.append(values, 0)[np.where(inside, places, -1)], 0)

    def order(self) -> np.ndarray:
        """The rows in lexicographic order. Later columns are sorted first, among the rows that reach them."""
        order = np.zeros(0, np.int64)
        for left in reversed(self.blocks):
            ending = np.flatnonzero((np.maximum(self.lengths, 1) - left - 1) // MATRIX_COLUMNS == 0)
            order = np.concatenate((ending, order))
            order = order[np.lexsort(self.padded(self.ids, order, left).T[::-1])]
        return order

    def shared(self, order: np.ndarray) -> np.ndarray:
        """For each row in order, how many turns it begins with in common with the row before it."""
        shared = np.zeros(len(order), np.int64)
        equal = np.arange(1, len(order))
        for left in self.blocks:
            here, before = (self.padded(self.ids, order[equal - back], left) for back in (0, 1))
            changed = np.logical_or.accumulate((here != before) | (here == 0), axis=1)
            shared[equal] += (~changed).sum(axis=1)
            equal = equal[~changed[:, -1]]
        return shared


def _prefix_names(path: bytes | None) -> list[bytes]:
    """A name for every prefix of a path, the empty one first."""
    running = hashlib.md5()
    names = [running.digest()]
    for start in range(0, len(path or b""), TURN_BYTES):
        running.update(path[start : start + TURN_BYTES])
        names.append(running.copy().digest())
    return names


def _solve(shard: pa.Table) -> pa.Table:
    """The nodes of one shard; those that reach over its edges carry the name of their path in ``edge``."""
    paths = shard["path"].to_pylist()
    rows = _Rows(paths)
    order = rows.order()
    shared = rows.shared(order)
    lengths = rows.lengths[order]
    take = lambda name: shard[name].to_numpy()[order]
    weight, smallest = take("n"), take("conv_id")
    real = weight > 0
    # A sequence is a leaf unless the next one goes on from it.
    leaf = real & np.append(shared[1:] != lengths[:-1], True)
    tail = np.zeros(len(order), np.int64)
    before = _prefix_names(paths[order[0]]) if not real[0] else None
    after = _prefix_names(paths[order[-1]]) if not real[-1] else None
    parts = []
    deeper = None

    def nodes(at: np.ndarray, begins: np.ndarray, depth: int, saved: np.ndarray, children: np.ndarray) -> None:
        """Add the nodes of one depth, whose runs of rows ``at`` start where ``begins`` says."""
        nonlocal deeper
        runs = np.flatnonzero(begins)
        first = at[runs]
        total = lambda values: np.add.reduceat(values, runs)
        conv = np.minimum.reduceat(smallest[at], runs)
        edge = np.full(len(runs), None, object)
        if depth == 0:
            edge[0] = _prefix_names(None)[0]
        if after and at[-1] == len(order) - 1:
            edge[-1] = after[depth]
        if before and at[0] == 0:
            edge[0] = before[depth]
        ends = np.where((lengths[first] == depth) & real[first], order[first], -1)
        if deeper is not None:
            parent = np.searchsorted(first, deeper["first"], "right") - 1
            deeper["parent_edge"] = edge[parent]
            deeper["parent_conv_id"] = conv[parent]
            parts.append(deeper)
        found = {"first": first, "edge": edge, "conv_id": conv, "depth": np.full(len(runs), depth), "ends": ends}
        sums = (weight[at], children, leaf[at].astype(np.int64), saved)
        found |= {name: total(values) for name, values in zip(_SUMS, sums)}
        kept = found["n_convs"] > 0
        deeper = {name: values[kept] for name, values in found.items()}

    for left in reversed(rows.blocks):
        reach = np.flatnonzero(lengths > left)
        column = left + np.arange(MATRIX_COLUMNS + 1)
        starts = (shared[reach, None] <= column) & (column < lengths[reach, None]) & real[reach, None]
        words = rows.padded(rows.words, order[reach], left)
        saved = words * weight[reach, None] - words * starts[:, :-1]
        saved = np.cumsum(saved[:, ::-1], axis=1)[:, ::-1] + tail[reach, None]
        tail[reach] = saved[:, 0]
        for k in reversed(range(MATRIX_COLUMNS)):
            inside = lengths[reach] > left + k
            at = reach[inside]
            if len(at):
                nodes(at, shared[at] <= left + k, left + k + 1, saved[inside, k], starts[inside, k + 1].astype(np.int64))
    everything = np.arange(len(order))
    nodes(everything, everything == 0, 0, tail, ((shared == 0) & (lengths > 0) & real).astype(np.int64))
    deeper |= {"parent_edge": np.full(len(deeper["first"]), None, object), "parent_conv_id": np.zeros(len(deeper["first"]), np.int64)}
    parts.append(deeper)

    joined = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    names = shard["sequence"].combine_chunks()
    ends = pa.array(joined["ends"], mask=joined["ends"] < 0)
    binary = {name: pa.array(joined[name].tolist(), pa.binary()) for name in ("edge", "parent_edge")}
    parent = pa.array(joined["parent_conv_id"], mask=np.array([e is not None for e in joined["parent_edge"]]) | (joined["depth"] == 0))
    return pa.table({
        **binary, "conv_id": joined["conv_id"], "depth": joined["depth"], "parent_conv_id": parent,
        "sequence": names.take(ends).cast(pa.binary()), **{name: joined[name] for name in _SUMS},
    })


def conversation_trie(sequences: DataFrame) -> DataFrame:
    """One row per node of the trie over ``turn_sequences``: what conversations share, and what that saves.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null at the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree), ``saved_tokens`` (words that need
    no second pass if shared turns are computed once) and ``sequence``, the name of the whole conversation
    that ends at the node, if any. Without conversations there are no nodes.
    """
    checkpoint_root(sequences.sparkSession)
    distinct = sequences.groupBy("sequence").agg(
        F.first("path").alias("path"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id")
    ).checkpoint()
    turns = distinct.agg(F.sum(F.octet_length("path") + TURN_BYTES)).first()[0] or 0
    shards = max(1, math.ceil(turns / TURN_BYTES / SHARD_TURNS))
    # The checkpoint fixes the shards.
    cut = distinct.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()).checkpoint()
    # One row per shard.
    edges = cut.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    in_order = Window.orderBy("shard")
    beside = F.array(F.lag("last").over(in_order), F.lead("first").over(in_order)).alias("beside")
    neighbours = edges.select("shard", beside).select("shard", F.explode("beside").alias("path")).where("path IS NOT NULL").select(
        "shard", "path", F.lit(0).cast("long").alias("n"), F.lit((1 << 63) - 1).alias("conv_id"),
        F.lit(None).cast("binary").alias("sequence"),
    )
    parts = cut.unionByName(neighbours).groupBy("shard").applyInArrow(_solve, _PART).checkpoint()

    over_edges = parts.where("edge IS NOT NULL").groupBy("edge").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_edge").alias("parent_edge"),
        F.max("sequence").alias("sequence"), *[F.sum(name).alias(name) for name in _SUMS],
    )
    parents = over_edges.select(
        F.col("edge").alias("parent_edge"), F.col("conv_id").alias("parent_conv_id"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
    )
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "sequence"]
    inner = parts.where("edge IS NULL")
    below_edges = inner.drop("parent_conv_id", "edge").unionByName(over_edges.drop("edge")).where("parent_edge IS NOT NULL")
    salt = F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).alias("salt")
    found = below_edges.select("*", salt).join(parents, ["parent_edge", "salt"])
    root = over_edges.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return inner.where("parent_edge IS NULL").select(columns).unionAll(found.select(columns)).unionAll(root.select(columns))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of equal sequences, over its conversations' keys joined by commas."""
    current, running = None, None
    as_batch = lambda rows: pa.record_batch([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["sequence", "ends_sha256"])
    for batch in batches:
        done = []
        for sequence, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if sequence == current:
                running.update(b",%d" % conv_id)
                continue
            if running:
                done.append((current, running.hexdigest()))
            current, running = sequence, hashlib.sha256(b"%d" % conv_id)
        yield as_batch(done)
    if running:
        yield as_batch([(current, running.hexdigest())])


def shared_turns_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns``, each with a digest of the conversations that end there.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``. A conversation's turns follow
    ``turn``, nulls first; turns with equal numbers follow the hashes of their content, and repeated rows
    are turns of their own. A null role or text is empty, and turns without ``conv_id`` are left out.
    ``conversations`` names further conversations, which may have no turns. Other columns take no part.

    A conversation is held as one row of 16 bytes a turn. Equal conversations stream through one task
    in order for the digest, however many there are.
    """
    checkpoint_root(turns.sparkSession)
    sequences = turn_sequences(turns, conversations).checkpoint()
    nodes = conversation_trie(sequences)
    in_order = sequences.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id")
    digests = in_order.mapInArrow(_digests, "sequence binary, ends_sha256 string")
    # Nodes where no conversation ends get keys of their own, which spread them and match nothing.
    own = F.coalesce("sequence", F.concat(F.lit("-"), F.col("conv_id"), F.lit("-"), F.col("depth")).cast("binary"))
    joined = nodes.withColumn("sequence", own).join(digests, "sequence", "left")
    return joined.select(
        "conv_id", "depth", "parent_conv_id", *_SUMS, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    )
