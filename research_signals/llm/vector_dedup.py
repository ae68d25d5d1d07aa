"""Near-duplicate vectors with a pivot-permutation index.

Pivots are random reference directions. A vector is described by its nearest pivots in
order, and stands in the inverted list of each. Two vectors are candidates when they
share enough pivots; a candidate pair is compared in the list of the first pivot that it
shares, once. Long lists are cut into blocks, and each pair of blocks is a task of its
own, so a large group of near copies is spread; its links are counted there and only a
star of them per task leaves it.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from research_signals.llm.vectors import matrix, unit, usable
from research_signals.operators.graph import connected_components
from research_signals.workspace import shared_dir

PIVOTS = 256
NEAREST = 10
SHARED = 3
BLOCK_ROWS = 1024


@cache
def pivots(dim: int, seed: int = 11) -> np.ndarray:
    """Reference directions, spread evenly over all directions."""
    return unit(np.random.default_rng(seed).standard_normal((PIVOTS, dim)))


def nearest_pivots(vectors: np.ndarray) -> np.ndarray:
    """Numbers of each unit vector's nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots(vectors.shape[1]).T), axis=1, kind="stable")[:, :NEAREST]


def smallest_reached(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest id that links reach."""
    reached = ids.copy()
    while True:
        new = np.minimum(reached, np.where(linked, reached, np.iinfo(np.int64).max).min(1))
        if (new == reached).all():
            return reached
        reached = new


def group_near_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id,
    embedding, label).

    Two vectors link when their labels are equal and not null, they share SHARED of their
    NEAREST pivots and their cosine, in double precision, is `least_cosine` or more.
    Vectors that are null, zero or not finite link with nothing.
    """
    shared_dir(vectors.sparkSession)
    rows = usable(vectors.select("vec_id", "embedding", "label").filter("label is not null"))

    def describe(batches):
        for batch in batches:
            near = np.empty((len(batch), NEAREST), np.int32)
            for _, same in batch.reset_index(drop=True).groupby("dim"):
                near[same.index] = nearest_pivots(unit(matrix(same["embedding"])))
            yield batch.assign(pivots=list(near))

    described = rows.mapInPandas(describe, "vec_id long, embedding array<double>, label " + dict(
        rows.dtypes)["label"] + ", dim int, pivots array<int>")
    listed = described.withColumn("pivot", F.explode("pivots")).checkpoint()
    key = ["label", "dim", "pivot"]
    blocks = listed.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = listed.join(blocks, key).withColumn("own", own).withColumn("other", other).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, pivot = group["vec_id"].to_numpy(), group["pivot"].iloc[0]
        near = np.zeros((len(ids), PIVOTS), np.float32)
        near[np.arange(len(ids))[:, None], np.stack(group["pivots"].to_list())] = 1
        x = unit(matrix(group["embedding"]))
        linked = (x @ x.T >= least_cosine) & (near @ near.T >= SHARED) & (near[:, :pivot] @ near[:, :pivot].T == 0)
        if group["low"].iloc[0] != group["high"].iloc[0]:  # pairs within a block have a task of their own
            block = group["own"].to_numpy()
            linked &= block[:, None] != block
        np.fill_diagonal(linked, False)
        out = pd.DataFrame({"vec_id": ids, "n": linked.sum(1), "root": smallest_reached(linked, ids)})
        return out[out["n"] > 0]

    found = dealt.groupBy(*key, "low", "high").applyInPandas(compare, "vec_id long, n long, root long").checkpoint()
    groups = connected_components(found.select(F.col("vec_id").alias("node")),
                                  found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(counts, "vec_id", "left").join(
        groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
