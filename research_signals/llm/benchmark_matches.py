"""Finding benchmark passages in training documents with suffix arrays.

Words are runs of letters and digits, A-Z read as a-z; every character beyond ASCII counts as a
letter. A window is a run of `window` words of a benchmark item, or the whole item if it is
shorter. A document word that lies in an occurrence of a window is hit.

The words of many documents, one after the other, make a shard. Its suffix array holds every
position, ordered by the words that follow. Every benchmark suffix is searched in it by bisection,
word by word, which gives the longest verbatim match and all the places where a whole window
occurs. Documents never travel: each task builds the arrays of the texts that it reads.

The benchmark is sent to the executors in parts of at most PART_WORDS words or so, and each part
searches all documents, so its size has no limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from research_signals.llm.words import word_keys
from research_signals.workspace import shared_dir

PART_WORDS = 1 << 22
SEGMENT_WORDS = 1 << 16
SHARD_WORDS = 1 << 20
_LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_NO_PLACES = np.empty(0, np.int64)


def letter_word_keys(text: str | None) -> np.ndarray:
    """One key per word of letters and digits."""
    return word_keys((text or "").encode("utf-8", "surrogatepass").translate(_LETTERS))


class SuffixArray:
    """All positions of a sequence of at most SHARD_WORDS words, ordered by the next `depth`."""

    def __init__(self, words: np.ndarray, depth: int):
        self.vocabulary, rank = np.unique(words, return_inverse=True)
        self.words = rank.astype(np.int64)
        place = np.arange(len(words), dtype=np.uint64)
        known, rank = 1, rank.astype(np.uint64)
        self.order = np.argsort(rank, kind="stable")
        while known < depth and len(words):
            after = np.zeros_like(rank)  # 0 stands for the end of the sequence
            after[:-known] = rank[known:] + np.uint64(1)
            both = np.sort(rank << np.uint64(42) | after << np.uint64(21) | place)
            self.order = (both & np.uint64((1 << 21) - 1)).astype(np.int64)
            both >>= np.uint64(21)
            rank[self.order] = np.concatenate([[0], np.cumsum(both[1:] != both[:-1])]).astype(np.uint64)
            known *= 2
            if int(rank[self.order[-1]]) == len(words) - 1:
                break  # no two positions are alike any more
        self.starts = np.searchsorted(self.words[self.order], np.arange(len(self.vocabulary) + 1))

    def search(self, words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """For the runs of `sizes` words from the places `first` of `words`: how many of their
        words the longest match has, and the part of `order` with its occurrences."""
        own = np.searchsorted(self.vocabulary, words)
        own[own == len(self.vocabulary)] = 0
        own = np.where(self.vocabulary[own] == words, own, -1) if len(self.vocabulary) else np.full(len(words), -1)
        matched = np.zeros(len(first), np.int64)
        low, high = np.zeros(len(first), np.int64), np.full(len(first), len(self.order))
        active = np.flatnonzero(own[first] >= 0)
        low[active], high[active] = self.starts[own[first[active]]], self.starts[own[first[active]] + 1]
        while len(active):
            matched[active] += 1
            active = active[matched[active] < sizes[active]]
            wanted, depth = own[first[active] + matched[active]], matched[active]
            a = self._bisect(low[active], high[active], depth, wanted)
            b = self._bisect(a, high[active], depth, wanted + 1)
            found = (a < b) & (wanted >= 0)
            active = active[found]
            low[active], high[active] = a[found], b[found]
        return matched, low, high

    def _bisect(self, low: np.ndarray, high: np.ndarray, depth: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The first place in each part of `order` whose suffix has no lesser word at `depth`."""
        low, high = low.copy(), high.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            at = self.order[middle] + depth[open_]
            held = np.where(at < len(self.words), self.words[np.minimum(at, len(self.words) - 1)], -1)
            less = held < word[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        return low


class Passages:
    """All windows of some benchmark items, and the number of the item that each is from."""

    def __init__(self, texts: list[np.ndarray], window: int):
        self.words = np.concatenate([np.empty(0, np.uint64), *texts])
        self.window = window
        ends = np.cumsum([len(x) for x in texts])
        first, sizes, owner = [_NO_PLACES], [_NO_PLACES], [_NO_PLACES]
        for item, (text, end) in enumerate(zip(texts, ends, strict=True)):
            count = max(1, len(text) - window + 1)
            first.append(end - len(text) + np.arange(count))
            sizes.append(np.full(count, min(window, len(text))))
            owner.append(np.full(count, item))
        self.first, self.sizes, self.owner = map(np.concatenate, (first, sizes, owner))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of the ranges, and for each the number of its range."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner], owner


def matches(texts: list[np.ndarray], passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Over the words of all texts laid end to end: whether each is hit; and the distinct pairs
    of a text's number and an item that has a window in it."""
    words = np.concatenate([np.empty(0, np.uint64), *texts])
    text_of = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    change, pairs = np.zeros(len(words) + 1, np.int64), [np.empty((0, 2), np.int64)]
    for start in range(0, len(words), SHARD_WORDS - passages.window + 1):
        shard = SuffixArray(words[start:start + SHARD_WORDS], passages.window)
        matched, low, high = shard.search(passages.words, passages.first, passages.sizes)
        whole = np.flatnonzero(matched == passages.sizes)
        alike, group = np.unique(np.stack([low, high, matched])[:, whole], axis=1, return_inverse=True)
        place, of = _ranges(alike[0], alike[1])
        place, size = shard.order[place] + start, alike[2][of]
        within = text_of[place] == text_of[place + size - 1]
        place, size, of = place[within], size[within], of[within]
        np.add.at(change, place, 1)
        np.add.at(change, place + size, -1)
        seen = np.unique(np.column_stack([of, text_of[place]]), axis=0)
        items = np.unique(np.column_stack([group.ravel(), passages.owner[whole]]), axis=0)
        row, of = _ranges(np.searchsorted(items[:, 0], seen[:, 0]), np.searchsorted(items[:, 0], seen[:, 0], "right"))
        pairs.append(np.column_stack([seen[of, 1], items[row, 1]]))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    return np.cumsum(change)[:-1] > 0, pairs[:, 0], pairs[:, 1]


def find_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, spans, items) for every row of `documents` (doc_id, text): `spans` are
    the hit runs of words (start, end; the end isn't part of it) and `items` the item_id of all
    items of `benchmark` (item_id, text) with a window in the document, both in rising order.

    A null text has no words, and an item without words matches nothing. Items that share an id
    are listed once; items without one are left out of `items`, not of `spans`. Each doc_id
    stands for one document. Other columns are ignored.
    """
    spark = documents.sparkSession
    shared_dir(spark)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                keys = letter_word_keys(text)
                rows += [(item, at, keys[at:at + SEGMENT_WORDS + window - 1].tobytes())
                         for at in range(0, max(len(keys) - window + 1, min(len(keys), 1)), SEGMENT_WORDS)]
            yield pd.DataFrame(rows, columns=["item_id", "at", "keys"])

    segments = benchmark.select(F.col("item_id").cast("string"), "text").mapInPandas(
        cut, "item_id string, at long, keys binary").distinct().checkpoint()
    size = segments.agg(F.sum(F.length("keys") / 8)).first()[0] or 0
    parts = int(size // PART_WORDS) + 1
    found = []
    for number in range(parts):
        rows = segments.filter(F.pmod(F.xxhash64("item_id", "at", "keys"), F.lit(parts)) == number).collect()
        passages = Passages([np.frombuffer(r["keys"], np.uint64) for r in rows], window)
        ids = [r["item_id"] and int(r["item_id"]) for r in rows]
        found.append(_search(documents, spark.sparkContext.broadcast((passages, ids))))
    lists = [F.flatten(F.collect_list(name)).alias(name) for name in ("starts", "ends", "items")]
    found = reduce(DataFrame.unionByName, found).groupBy("doc_id").agg(F.max("n_words").alias("n_words"), *lists)
    return found.mapInPandas(_merge, _FOUND).select(
        "doc_id", "n_words", F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end")).alias("spans"),
        "items")


def _runs(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place, and the place after the last, of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
    return edges[::2], edges[1::2]


def _search(documents: DataFrame, benchmark) -> DataFrame:
    def describe(rows: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
        passages, ids = benchmark.value
        hit, text, item = matches([keys for _, keys in rows], passages)
        after = np.cumsum([len(keys) for _, keys in rows]).tolist()
        bounds = np.searchsorted(text, np.arange(len(rows) + 1))
        return pd.DataFrame([
            (doc_id, len(keys), *_runs(hit[end - len(keys):end]), [ids[i] for i in item[a:b] if ids[i] is not None])
            for (doc_id, keys), end, a, b in zip(rows, after, bounds, bounds[1:], strict=False)], columns=_NAMES)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            waiting, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                waiting.append((doc_id, letter_word_keys(text)))
                size += len(waiting[-1][1])
                if size >= SHARD_WORDS * 3 // 4:
                    yield describe(waiting)
                    waiting, size = [], 0
            if waiting:
                yield describe(waiting)

    return documents.select("doc_id", "text").mapInPandas(search, _FOUND)


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins what the parts of the benchmark found in a document."""
    for batch in batches:
        runs = []
        for size, starts, ends in zip(batch["n_words"], batch["starts"], batch["ends"], strict=True):
            if len(starts) > 1:
                change = np.zeros(size + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, ends, -1)
                starts, ends = _runs(np.cumsum(change)[:-1] > 0)
            runs.append((starts, ends))
        yield batch.assign(starts=[x for x, _ in runs], ends=[x for _, x in runs],
                           items=[np.unique(x) for x in batch["items"]])


_FOUND = "doc_id long, n_words long, starts array<long>, ends array<long>, items array<long>"
_NAMES = ["doc_id", "n_words", "starts", "ends", "items"]


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of `documents` without a word that is hit."""
    hit = find_matches(documents, benchmark, window).filter(F.size("spans") > 0)
    return documents.join(hit.select("doc_id"), "doc_id", "left_anti").select(documents.columns)
