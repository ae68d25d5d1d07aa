"""Packing documents into sequences of a fixed length with non-negative least squares.

A document's ids are cut into pieces of the window's length; what remains is a shorter
piece. All ways to fill the window exactly with up to three pieces are enumerated, and
non-negative least squares finds how often to use each so that together they use up the
histogram of piece lengths. The counts are rounded down, and what is left over is packed
greedily, longest piece first with the longest that still fit. Only the histogram, of one
number per length, is solved on the driver. The pieces find their places by their rank
among those of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from research_signals.llm.token_ids import word_tokenizer
from research_signals.workspace import shared_dir


def combinations(window: int) -> np.ndarray:
    """All sorted triples of lengths that add up to `window`; 0 stands for no piece."""
    first = np.arange(window // 3 + 1)
    a = np.repeat(first, (window - first) // 2 - first + 1)
    b = a + np.concatenate([np.arange(n) for n in (window - first) // 2 - first + 1])
    return np.column_stack([a, b, window - a - b])


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to use each combination: x >= 0 with the least squares of A x - histogram,
    by multiplicative steps, which keep x from turning negative."""
    used = lambda x: sum(np.bincount(c, x, minlength=len(histogram)) for c in combos.T) * present
    gain = lambda h: h[combos].sum(1)
    present = (np.arange(len(histogram)) > 0).astype(float)
    target = histogram * present
    x = np.where((histogram[combos] > 0) | (combos == 0), 1.0, 0.0).prod(1) * (gain(target) / len(combos) + 1e-9)
    for _ in range(rounds):
        x *= gain(target) / np.maximum(gain(used(x)), 1e-12)
    return x


def plan_sequences(histogram: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of sequences that use up the histogram exactly."""
    left, out = histogram.astype(np.int64).copy(), []

    def take(lengths: tuple[int, ...], most: int | None = None) -> None:
        needs = {n: lengths.count(n) for n in lengths}
        times = min(left[n] // k for n, k in needs.items())
        times = int(times if most is None else min(times, most))
        if times:
            out.append((lengths, times))
            for n, k in needs.items():
                left[n] -= k * times

    combos = combinations(window)
    counts = repeat_counts(combos, left.astype(float))
    for i in np.argsort(-counts, kind="stable")[:int((counts >= 1).sum())]:
        take(tuple(int(n) for n in combos[i][::-1] if n), int(counts[i]))
    while left[1:].any():
        room, lengths, stock = window, [], left.copy()
        while room and (fits := np.flatnonzero(stock[1:room + 1])).size:
            lengths.append(int(fits[-1]) + 1)
            stock[lengths[-1]] -= 1
            room -= lengths[-1]
        take(tuple(lengths))
    return out


def token_pieces(documents: DataFrame, tokenizer: str, keeps_spaces: bool, end_id: int, window: int) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens): the pieces of each document's ids,
    with `end_id` as the last. A null text is an empty one."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokenizer(tokenizer, keeps_spaces)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], words.encode_each(batch["text"].tolist()), strict=True):
                data = ids.astype("<u4").tobytes() + end_id.to_bytes(4, "little")
                total = len(data) // 4
                rows += [(doc_id, at, min(window, total - at), zlib.crc32(data[4 * at:4 * (at + window)]), total)
                         for at in range(0, total, window)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(documents: DataFrame, tokenizer: str, keeps_spaces: bool = True, end_id: int = 0,
                   window: int = 1024) -> DataFrame:
    """The pieces of `documents` (doc_id, text), each with its sequence_id and its offset in
    that sequence. Every id is in exactly one piece, and no sequence is longer than `window`."""
    spark = documents.sparkSession
    shared_dir(spark)
    pieces = token_pieces(documents, tokenizer, keeps_spaces, end_id, window)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))).checkpoint()
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).checkpoint()
    histogram = np.zeros(window + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n

    places: dict[int, list[tuple[int, int, int]]] = {n: [] for n in range(window + 1)}
    ranks, sequences = np.zeros(window + 1, np.int64), 0
    for lengths, repeats in plan_sequences(histogram, window):
        offset = 0
        for n in lengths:
            places[n].append((int(ranks[n]), sequences, offset))
            ranks[n] += repeats
            offset += n
        sequences += repeats
    shared = spark.sparkContext.broadcast({n: np.array(x, np.int64) for n, x in places.items() if x})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    order = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(order) - 1).join(base, ["length", "part"]).withColumn(
        "rank", F.col("rank") + F.col("base")).drop("part", "base")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.zeros((len(batch), 2), np.int64)
            for length, rows in batch.reset_index(drop=True).groupby("length"):
                table, rank = shared.value[length], rows["rank"].to_numpy()
                own = table[np.searchsorted(table[:, 0], rank, "right") - 1]
                found[rows.index] = np.column_stack([own[:, 1] + rank - own[:, 0], own[:, 2]])
            yield batch.drop(columns="rank").assign(sequence_id=found[:, 0], offset=found[:, 1])

    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank").mapInPandas(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
