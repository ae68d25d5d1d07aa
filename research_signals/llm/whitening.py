"""Whitening of embedding vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X with one row per vector. Products X v and Xᵀ u
alternate, each new vector made orthogonal to all earlier ones, until X is a small upper
bidiagonal matrix between two orthogonal bases. The singular values of that matrix are those of X,
which give the standard deviations; its right singular vectors, turned back, are the components.

A left vector u is as long as the table, so it is never built: it is X c for a short vector c.
Its products with the earlier left vectors follow from c and their images Xᵀ u, which are short
as well. One pass over the stored rows therefore does both products of a step, and only sums as
long as one vector reach Spark's driver. There are as many steps as a vector has entries, since a
shorter run would miss components of equal deviation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from research_signals.workspace import shared_dir

PART_ROWS = 4096
_NOTHING = 1e-10  # a length this small beside the largest is rounding


@dataclass
class Whitening:
    """Mean and principal components of a set of vectors.

    `sums` holds the sum of each entry over all `count` vectors, exact for whole numbers up to
    2 ** 53. Rows of `components` are unit vectors by falling `variances`; `explained` is each
    one's share of the total variance. `identity_error` is the largest absolute entry of the
    whitened vectors' covariance less the identity, as measured.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean; its whole part goes first, so that large entries lose no digits."""
        mean = self.sums / self.count
        whole = np.rint(mean)
        return (rows - whole) - (self.sums - whole * self.count) / self.count

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened rows: one column per component."""
        return self.centred(rows) @ (self.components / np.sqrt(self.variances)[:, None]).T


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose `embedding` is neither null nor empty and holds only finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(finite & (F.size("embedding") > 0))


def _total(blocks: DataFrame, part_of: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of what `part_of` returns for every block of rows, added up task by task."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            for data in batch["rows"]:
                total = total + part_of(np.frombuffer(data).reshape(-1, width))
        if np.ndim(total):
            yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    parts = blocks.mapInPandas(add, "at int, value double").repartition(1)
    return np.array([r["value"] for r in parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()])


def bidiagonalise(multiply: Callable[[np.ndarray], tuple[np.ndarray, float]], dim: int,
                  seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Singular values, falling, and right singular vectors (as rows) of a matrix X with `dim`
    columns, given `multiply`: c -> (Xᵀ X c, |X c|²)."""
    random = np.random.default_rng(seed)
    right, coefficients, images = (np.zeros((dim, dim)) for _ in range(3))
    small, largest = np.zeros((dim, dim)), 0.0

    def apart(vector: np.ndarray, steps: int) -> np.ndarray:
        for _ in range(2):
            vector = vector - right[:steps].T @ (right[:steps] @ vector)
        return vector

    following = random.standard_normal(dim)
    for step in range(dim):
        following = apart(following, step)
        if np.linalg.norm(following) <= _NOTHING * max(largest, 1e-300):
            following = apart(random.standard_normal(dim), step)  # the vectors so far are closed under XᵀX
        right[step] = vector = following / np.linalg.norm(following)
        for _ in range(2):
            vector = vector - coefficients[:step].T @ (images[:step] @ vector)
        image, square = multiply(vector)
        length = np.sqrt(square)
        largest = max(largest, length)
        if length > _NOTHING * largest:
            coefficients[step], images[step], small[step, step] = vector / length, image / length, length
        if step:
            small[step - 1, step] = images[step - 1] @ right[step]
        following = images[step]
    _, values, turned = np.linalg.svd(small)
    return values, turned @ right


def fit_whitening(vectors: DataFrame, most: int = 32) -> Whitening | None:
    """Mean and up to `most` components of the column `embedding`, over all rows that
    `finite_vectors` keeps; None without any. A vector shorter than the longest counts as
    having zeros in the missing places. Directions without variance are left out, so equal
    vectors, or a single one, have no components."""
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = finite_vectors(vectors).select("embedding")
    count, dim = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return None

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), PART_ROWS):
                yield pd.DataFrame({"rows": [as_matrix(batch["embedding"][at:at + PART_ROWS], dim).tobytes()]})

    packed = rows.coalesce(-(-count // PART_ROWS)).mapInPandas(pack, "rows binary").checkpoint()
    model = Whitening(count, _total(packed, lambda x: x.sum(0), dim), *(np.empty(0),) * 3, 0.0)

    def multiply(vector: np.ndarray) -> tuple[np.ndarray, float]:
        def products(x: np.ndarray) -> np.ndarray:
            x = model.centred(x)
            along = x @ vector
            return np.append(along @ x, along @ along)

        found = _total(packed, products, dim)
        return found[:-1], found[-1]

    lengths, components = bidiagonalise(multiply, dim)
    kept = int((lengths[:most] > 1e-7 * lengths[0]).sum())
    model.components, model.variances = components[:kept], lengths[:kept] ** 2 / count
    model.explained = lengths[:kept] ** 2 / max((lengths ** 2).sum(), 1e-300)
    if kept:
        def squares(x: np.ndarray) -> np.ndarray:
            x = model.project(x)
            return x.T @ x

        covariance = _total(packed, squares, dim).reshape(kept, kept) / count
        model.identity_error = float(np.abs(covariance - np.eye(kept)).max())
    return model


def as_matrix(column: pd.Series, dim: int) -> np.ndarray:
    """Vectors as rows of doubles, filled up with zeros to `dim` entries."""
    out = np.zeros((len(column), dim))
    for row, vector in zip(out, column, strict=True):
        row[:len(vector)] = vector
    return out


def whiten(vectors: DataFrame, model: Whitening | None, column: str = "whitened") -> DataFrame:
    """The rows of `vectors` that `finite_vectors` keeps, with one more column: one number per
    component, with mean 0, variance 1 and no correlation over the rows that the model was
    fitted on. Without a model it is null."""
    rows = finite_vectors(vectors)
    if model is None:
        return rows.withColumn(column, F.lit(None).cast("array<double>"))
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def project(embedding: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.project(as_matrix(embedding, len(shared.value.sums)))))

    return rows.withColumn(column, project("embedding"))
