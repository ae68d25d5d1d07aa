"""Finding keys that several documents share, without a row per key.

Documents are dealt into chunks by a hash of their id. A chunk sends each of its keys
at most twice, packed into one row per bucket of keys, so a key that a third of all
documents hold costs its bucket two entries per chunk and never one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKED_KEYS = "chunk int, bucket int, keys binary"


def free_unused() -> None:
    """Give back the memory that Arrow keeps from earlier batches. Python workers outlive
    their tasks, and would hold it through all later stages of a session."""
    pa.default_memory_pool().release_unused()


def chunk_count(spark: SparkSession) -> int:
    """Twice the shuffle partitions of the session: the setting that grows with the data."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_chunk(df: DataFrame, chunks: int, id_column: str = "doc_id") -> DataFrame:
    """Add column `chunk`, from 0 to `chunks` - 1, by a hash of the id."""
    return df.withColumn("chunk", F.pmod(F.xxhash64(id_column), F.lit(chunks)).cast("int"))


def at_most_twice(keys_by_document: list[np.ndarray]) -> np.ndarray:
    """Keys of a chunk, each once, or twice if more than one of its documents has it.
    Every document brings a key once at most."""
    if not keys_by_document:
        return np.empty(0, np.uint64)
    keys, counts = np.unique(np.concatenate(keys_by_document), return_counts=True)
    return np.concatenate([keys, keys[counts > 1]])


def packed(chunk: int, keys: np.ndarray, buckets: int) -> pd.DataFrame:
    """One row per bucket that has keys of this chunk."""
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    present, starts = np.unique(bucket[order], return_index=True)
    parts = np.split(keys[order], starts[1:]) if len(present) else []
    return pd.DataFrame({"chunk": np.full(len(present), chunk, np.int32), "bucket": present,
                         "keys": [part.tobytes() for part in parts]})


def unpacked(column: pd.Series, dtype=np.uint64) -> np.ndarray:
    """All values of a column of packed arrays, in one array."""
    return np.frombuffer(b"".join(column), dtype)


def shared_keys(packed_keys: DataFrame) -> DataFrame:
    """(chunk, keys): for each chunk those of its keys that at least two documents hold."""

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.sort(unpacked(rows["keys"]))
        shared = np.unique(keys[1:][keys[1:] == keys[:-1]])
        own = [np.unique(np.frombuffer(x, np.uint64)) for x in rows["keys"]]
        own = [x[member_of(x, shared)].tobytes() for x in own]
        found = pd.DataFrame({"chunk": rows["chunk"], "keys": own})
        return found[found["keys"].str.len() > 0]

    return packed_keys.groupBy("bucket").applyInPandas(find, "chunk int, keys binary")


def member_of(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array `table`."""
    if not len(table):
        return np.zeros(len(values), bool)
    at = np.searchsorted(table, values)
    at[at == len(table)] = 0
    return table[at] == values


def by_chunk(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """All batches of an iterator in one frame."""
    return pd.concat(list(frames), ignore_index=True)
