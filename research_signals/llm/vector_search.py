"""Nearest neighbours by inner product with collision-counting hashing.

One more component makes all vectors equally long, after which the largest inner product
is the smallest distance. The vectors of a shard are projected on single random
directions, and each direction keeps them in a sorted array. A query opens a window
around its own projection in every array; the windows widen level by level, which stands
for hashing again with wider buckets. Vectors that lie in enough windows at once are
candidates, and widening ends when there are enough of them; collisions are counted for
several queries at a time. Candidates are verified on the original vectors. Every shard
answers every block of queries, so no task holds all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from research_signals.llm.vectors import matrix, unit, usable

SHARD_ROWS = 8192
QUERY_ROWS = 8192
QUERIES_AT_ONCE = 64  # their counts over a shard take a few MB
WIDTHS = (0.7, 0.85, 1.0, 1.2, 1.5, 2.0)


def directions(dim: int, seed: int = 5) -> np.ndarray:
    """As many random directions as components, at right angles to each other."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))[0]


class CollisionIndex:
    """The projections of some vectors on each direction as sorted arrays, and the place of
    every vector in each of them: a window holds a vector if it holds its place."""

    def __init__(self, projected: np.ndarray):
        order, rows = np.argsort(projected, axis=0), len(projected)
        self.sorted = np.take_along_axis(projected, order, 0).T.copy()
        self.places = np.empty(self.sorted.shape, np.min_scalar_type(rows))
        np.put_along_axis(self.places, order.T, np.arange(rows, dtype=self.places.dtype)[None], 1)

    def collisions(self, queries: np.ndarray, width: float) -> np.ndarray:
        """A row per query: in how many of its windows, `width` to either side, each vector lies."""
        shape = len(queries), self.places.shape[1]
        counts = np.zeros(shape, np.min_scalar_type(len(self.places)))
        above, inside = np.empty(shape, self.places.dtype), np.empty(shape, bool)
        for line, places, centres in zip(self.sorted, self.places, queries.T, strict=True):
            low = np.searchsorted(line, centres - width).astype(places.dtype)[:, None]
            high = np.searchsorted(line, centres + width, "right").astype(places.dtype)[:, None]
            np.subtract(places, low, out=above)  # unsigned: places below the window become large
            np.less(above, high - low, out=inside)
            np.add(counts, inside.view(np.uint8), out=counts)
        return counts

    def candidates(self, queries: np.ndarray, wanted: int, widths: np.ndarray, threshold: int) -> list[np.ndarray]:
        """For each query the vectors in at least `threshold` of its windows, at the first
        width that gives `wanted` of them; all vectors if none does."""
        found = [np.arange(self.places.shape[1])] * len(queries)
        left = np.arange(len(queries) if wanted < self.places.shape[1] else 0)
        for width in widths:
            enough = self.collisions(queries[left], width) >= threshold
            done = np.count_nonzero(enough, axis=1) >= wanted
            for at, row in zip(left[done], enough[done], strict=True):
                found[at] = np.flatnonzero(row)
            left = left[~done]
            if not len(left):
                break
        return found


def largest_products(vectors: np.ndarray, found: np.ndarray, query: np.ndarray, rough: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray]:
    """Those `k` of the rows `found` with the largest inner product, ties to the first, and
    the products. `rough` tells them in single precision, at a scale where none exceeds 1;
    only rows that may be among the largest are multiplied again."""
    if len(found) > k:
        slack = 4 * np.finfo(np.float32).eps * (len(query) + 1)
        found = found[rough >= np.partition(rough, -k)[-k] - slack]
    scores = (vectors[found] * query).sum(1)
    best = np.argsort(-scores, kind="stable")[:k]
    return found[best], scores[best]


def nearest_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.2) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of `queries` its `k` nearest found among
    the other rows of `vectors` (both vec_id, embedding), nearest first, ties to the
    smaller vec_id; all of them if there are fewer.

    score is the inner product of the original vectors. `share` of each shard is verified
    at least. Vectors that are null, zero or not finite take no part.
    """
    rows, asked = usable(vectors.select("vec_id", "embedding")), usable(queries.select("vec_id", "embedding"))
    longest = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    total, length = rows.agg(F.count("*"), F.max(longest)).first()
    shards, blocks = -(-total // SHARD_ROWS) or 1, -(-asked.count() // QUERY_ROWS) or 1

    def deal(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(block):
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        shard = shard.sort_values("vec_id")
        ids, x, q = shard["vec_id"].to_numpy(), matrix(shard["embedding"]), matrix(block["embedding"])
        turn = directions(x.shape[1] + 1)
        scaled = x / length
        level = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(1)))
        index = CollisionIndex(np.column_stack([scaled, level]) @ turn)
        towards = unit(q)
        asked_for = np.column_stack([towards, np.zeros(len(q))]) @ turn
        widths = np.array(WIDTHS) / np.sqrt(len(turn))
        wanted, threshold = int(k + 1 + share * len(x)), int(0.62 * len(turn))
        small, towards, own, out = scaled.astype(np.float32), towards.astype(np.float32), block["vec_id"].to_numpy(), []
        for start in range(0, len(q), QUERIES_AT_ONCE):
            some = asked_for[start:start + QUERIES_AT_ONCE]
            for at, found in enumerate(index.candidates(some, wanted, widths, threshold), start):
                found = found[ids[found] != own[at]]
                best, scores = largest_products(x, found, q[at], small[found] @ towards[at], k)
                out.append((np.full(len(best), own[at]), ids[best], scores))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    keys = ("dim", "shard", "block")
    found = deal(rows, "shard", shards, "block", blocks).groupBy(*keys).cogroup(
        deal(asked, "block", blocks, "shard", shards).groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
