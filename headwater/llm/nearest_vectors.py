"""Nearest neighbours by inner product, as a block matrix join.

Vectors are rounded to 8 bits with a scale of their own and packed into tiles. Each pair of a query
tile and a candidate tile is multiplied in 8-bit values. The rounding errors are known, so each
product has an upper and a lower bound; pairs that may still reach a query's ``k`` nearest are
computed again in double precision. Heaps merge what the tiles give. No true neighbour is lost.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwater.session import checkpoint_root

NEAREST = 20
TILE_ROWS = 2048
# The candidate tiles of a query tile are dealt to so many lanes. Each keeps one running result, so
# what is shuffled afterwards does not grow with the number of tiles.
LANES = 8
_PAIRS_AT_ONCE = 1 << 16


def _usable(vector: Column) -> Column:
    """Not null or zero, and without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(finite(x), F.lit(False))) & F.exists(vector, lambda x: x != 0)


def _tiles(vectors: DataFrame, side: str) -> DataFrame:
    """Vectors packed into rows of up to about ``TILE_ROWS``: ``tile, width, ids, values``.

    Repeated rows are dropped. All rows of an id and width are in one tile.
    """
    count = math.ceil(vectors.count() / TILE_ROWS)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(group["vector"].to_list()).astype("<f8")
        ids = group["id"].to_numpy("<i8")
        tile = int(group["tile"].iloc[0])
        return pd.DataFrame({"tile": [tile], "width": [values.shape[1]], "ids": [ids.tobytes()], "values": [values.tobytes()]})

    tile = F.pmod(F.xxhash64("id"), F.lit(max(count, 1)))
    # Dealt out first, so that dropping repeated rows and packing share one shuffle.
    dealt = vectors.withColumns({"tile": tile, "width": F.size("vector")}).repartition("tile", "width")
    packed = dealt.dropDuplicates(["tile", "width", "id", "vector"]).groupBy("tile", "width")
    schema = "tile long, width int, ids binary, values binary"
    return packed.applyInPandas(pack, schema).withColumnsRenamed({"ids": f"{side}_ids", "values": f"{side}_values", "tile": f"{side}_tile"})


def _rounded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each row as 8-bit integers times a scale, with the norms of the rounded row and of its error."""
    scale = np.abs(values).max(axis=1) / 127
    scale = np.where(scale > 0, scale, 1.0)
    small = np.rint(values / scale[:, None]).astype(np.int8)
    back = small * scale[:, None]
    return small, scale, np.linalg.norm(back, axis=1), np.linalg.norm(values - back, axis=1)


def tile_nearest(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """The ``k`` best candidates of one tile for each query: query ids, candidate ids, products.

    An id with several vectors counts once, with its highest product.
    """
    small_q, scale_q, norm_q, error_q = _rounded(queries)
    small_c, scale_c, norm_c, error_c = _rounded(candidates)
    # Products of up to 1,000 8-bit pairs are exact in single precision, longer ones in double.
    kind = np.float32 if queries.shape[1] <= 1000 else np.float64
    product = (small_q.astype(kind) @ small_c.astype(kind).T).astype(np.float64) * scale_q[:, None] * scale_c
    bound = norm_q[:, None] * error_c + error_q[:, None] * (norm_c + error_c)
    bound += 1e-12 * (norm_q + error_q)[:, None] * (norm_c + error_c)
    other = query_ids[:, None] != ids
    low = np.where(other, product - bound, -np.inf)
    order = np.argsort(ids, kind="stable")
    firsts = np.flatnonzero(np.diff(ids[order], prepend=ids[order[:1]] - 1))
    if len(firsts) < len(ids):
        low = np.maximum.reduceat(low[:, order], firsts, axis=1)
    count = low.shape[1]
    least = np.partition(low, count - k, axis=1)[:, count - k] if count > k else np.full(len(low), -np.inf)
    rows, columns = np.nonzero(other & (product + bound >= least[:, None]))
    exact = np.empty(len(rows))
    for at in range(0, len(rows), _PAIRS_AT_ONCE):
        some = slice(at, at + _PAIRS_AT_ONCE)
        exact[some] = (queries[rows[some]] * candidates[columns[some]]).sum(axis=1)
    found = query_ids[rows], ids[columns], exact
    if len(firsts) < len(ids) or len(np.unique(query_ids)) < len(query_ids):
        found = _highest_of_each_pair(*found)
    return _best(*found, k)


def _highest_of_each_pair(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each pair of query and candidate once, with its highest score."""
    order = np.lexsort((-scores, ids, query_ids))
    queries, others = query_ids[order], ids[order]
    first = np.ones(len(order), bool)
    first[1:] = (queries[1:] != queries[:-1]) | (others[1:] != others[:-1])
    return query_ids[order[first]], ids[order[first]], scores[order[first]]


def _best(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query_ids))
    queries = query_ids[order]
    kept = order[np.arange(len(order)) - np.searchsorted(queries, queries) < k]
    return query_ids[kept], ids[kept], scores[kept]


def nearest(queries: DataFrame, candidates: DataFrame, k: int = NEAREST, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest candidates other than itself.

    Keys are whole numbers. Nearest first, ties to the smaller key, all candidates if there are
    fewer than ``k``. Vectors that are null, zero, or hold null or non-finite components take no
    part; nor do candidates of another length than the query's, or rows with a null key. Repeated
    rows count once. If a key has several vectors, the score of two keys is the highest product of
    any of their vectors.
    """
    checkpoint_root(queries.sparkSession)
    clean = lambda rows: rows.where(_usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")
    )
    asked, offered = _tiles(clean(queries), "query").checkpoint(), _tiles(clean(candidates), "own").checkpoint()

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted by query tile; one running result at a time."""
        names = ("query_id", "vec_id", "score")
        current, best = None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                sides = [np.frombuffer(v, "<f8").reshape(-1, row.width) for v in (row.query_values, row.own_values)]
                ids = [np.frombuffer(v, "<i8") for v in (row.query_ids, row.own_ids)]
                found = tile_nearest(ids[0], sides[0], ids[1], sides[1], k)
                if current == (row.query_tile, row.width):
                    best = _best(*(np.concatenate(x) for x in zip(best, found)), k)
                    continue
                if best:
                    yield pd.DataFrame(dict(zip(names, best)))
                current, best = (row.query_tile, row.width), found
        if best:
            yield pd.DataFrame(dict(zip(names, best)))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One heap at a time: rows arrive sorted by query, each query's best scores first."""
        query, heap, seen = None, [], set()

        def ranked() -> pd.DataFrame:
            best = sorted(heap, reverse=True)
            return pd.DataFrame(
                {"query_id": query, "rank": range(1, len(best) + 1), "vec_id": [-i for _, i in best], "score": [s for s, _ in best]}
            )

        for batch in batches:
            done = []
            for own, vec, score in zip(batch["query_id"].tolist(), batch["vec_id"].tolist(), batch["score"].tolist()):
                if own != query:
                    if heap:
                        done.append(ranked())
                    query, heap, seen = own, [], set()
                # Vectors of other widths may have given the same key again, with a lower score.
                if vec not in seen:
                    seen.add(vec)
                    (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec))
            if done:
                yield pd.concat(done)
        if heap:
            yield ranked()

    dealt = asked.join(offered, "width").repartition(F.col("query_tile"), F.col("own_tile") % LANES)
    pairs = dealt.sortWithinPartitions("query_tile", "width")
    found = pairs.mapInPandas(multiply, "query_id long, vec_id long, score double")
    by_query = found.repartition("query_id").sortWithinPartitions("query_id", F.desc("score"))
    return by_query.mapInPandas(merge, "query_id long, rank int, vec_id long, score double")


def search_every_twentieth(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The nearest neighbours of all vectors whose key is divisible by 20, among all vectors."""
    return nearest(vectors.where(F.col(key) % 20 == 0), vectors, NEAREST, key, vector)
