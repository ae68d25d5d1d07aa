"""What the operators on embedding vectors have in common."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose `embedding` is not null or zero and has only finite components, with
    its length as `dim`. Vectors of different lengths are never compared."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(finite & F.exists("embedding", lambda x: x != 0)).withColumn("dim", F.size("embedding"))


def matrix(column: pd.Series) -> np.ndarray:
    """The vectors as rows, in double precision."""
    return np.stack(column.to_list()).astype(np.float64)


def unit(rows: np.ndarray) -> np.ndarray:
    """The rows divided by their lengths; very large and very small components are safe."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))
