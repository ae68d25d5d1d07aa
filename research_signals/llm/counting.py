"""Counts of hashed keys over a whole table, in an array of fixed size, or just which occur.

Every task counts all of its rows into an array with one slot per key hash; the arrays
are added up block by block. The result has the same size for any corpus, which bounds
what is sent to the driver and to the executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

_BLOCK_SLOTS = 1 << 15


def slots(keys: np.ndarray, size: int) -> np.ndarray:
    """The slot of each key in an array of `size` slots, a power of two."""
    return (keys >> np.uint64(65 - size.bit_length())).astype(np.int64)


def count_slots(rows: DataFrame, size: int, slots_of: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """How often each slot from 0 to `size` - 1 occurs in what `slots_of` returns for the
    batches of `rows`. An empty table counts nothing."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int32)
        for batch in batches:
            found = slots_of(batch)
            if len(found) > size // 8:
                total += np.bincount(found, minlength=size).astype(np.int32)
            else:
                np.add.at(total, found, 1)
        blocks = [(i, zlib.compress(part.tobytes(), 1)) for i, part in enumerate(_blocks(total)) if part.any()]
        yield pd.DataFrame(blocks, columns=["block", "counts"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zlib.decompress(x), np.int32).astype(np.int64) for x in parts["counts"])
        return pd.DataFrame({"block": parts["block"].iloc[:1], "counts": [zlib.compress(total.tobytes(), 1)]})

    kind = "block int, counts binary"
    out = np.zeros(size, np.int64)
    for block, counts in rows.mapInPandas(count, kind).groupBy("block").applyInPandas(add, kind).collect():
        part = np.frombuffer(zlib.decompress(counts), np.int64)
        out[block * _BLOCK_SLOTS:block * _BLOCK_SLOTS + len(part)] = part
    return out


def used_slots(rows: DataFrame, size: int, slots_of: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """Which slots from 0 to `size` - 1 occur in what `slots_of` returns for the batches of
    `rows`: one bit for each, packed as `np.packbits` does."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used = np.zeros(size, bool)
        for batch in batches:
            used[slots_of(batch)] = True
        blocks = [(i, np.packbits(part).tobytes()) for i, part in enumerate(_blocks(used)) if part.any()]
        yield pd.DataFrame(blocks, columns=["block", "bits"])

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        used = np.bitwise_or.reduce([np.frombuffer(x, np.uint8) for x in parts["bits"]])
        return pd.DataFrame({"block": parts["block"].iloc[:1], "bits": [used.tobytes()]})

    kind = "block int, bits binary"
    out = np.zeros(-(-size // 8), np.uint8)
    for block, bits in rows.mapInPandas(mark, kind).groupBy("block").applyInPandas(join, kind).collect():
        part = np.frombuffer(bits, np.uint8)
        out[block * _BLOCK_SLOTS // 8:block * _BLOCK_SLOTS // 8 + len(part)] = part
    return out


def _blocks(total: np.ndarray) -> list[np.ndarray]:
    return [total[i:i + _BLOCK_SLOTS] for i in range(0, len(total), _BLOCK_SLOTS)]
