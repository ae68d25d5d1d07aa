"""Removal of passages that an earlier document already holds.

A window is a run of `window` consecutive words. A word goes when a window that covers
it also starts in a document with a smaller id; windows are judged on the input.

Every window belongs to an anchor: the smallest key among the short word sequences in
it. Equal windows have equal anchors, so
1. anchors that only one document has are set aside (most of any corpus);
2. the segments of text around the shared anchors are dealt into reference shards by
   anchor. Each shard becomes a suffix automaton, to which its segments are streamed in
   the order of their documents; the matching statistics tell which windows an earlier
   document has;
3. the documents are cut accordingly.
The corpus is its own reference and has no size bound, so each shard's automaton goes to
the task that holds the segments in question, and not to every executor. A chunk of
documents sends each distinct segment once, however many of its documents repeat it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from research_signals.llm import exchange
from research_signals.llm.words import sequence_keys, span_keys, word_keys, word_spans

ANCHOR_WORDS = 8


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self):
        self.steps, self.link, self.length = [{}], [-1], [0]
        self.last, self.breaks = 0, 0

    def add(self, symbols: list[int]) -> None:
        """Add a sequence. A negative symbol of its own closes it, so that no match runs
        across two sequences."""
        self.breaks -= 1
        for symbol in (*symbols, self.breaks):
            self._extend(symbol)

    def _extend(self, symbol: int) -> None:
        steps, link, length = self.steps, self.link, self.length
        new, at = len(steps), self.last
        steps.append({})
        length.append(length[at] + 1)
        link.append(0)
        while at != -1 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at != -1:
            old = steps[at][symbol]
            if length[at] + 1 == length[old]:
                link[new] = old
            else:
                copy = len(steps)
                steps.append(steps[old].copy())
                length.append(length[at] + 1)
                link.append(link[old])
                link[new] = link[old] = copy
                while at != -1 and steps[at].get(symbol) == old:
                    steps[at][symbol] = copy
                    at = link[at]
        self.last = new

    def matches(self, symbols: list[int]) -> list[int]:
        """Matching statistics: for each position the length of the longest run that ends
        there and occurs in an added sequence."""
        steps, link, length = self.steps, self.link, self.length
        at, size, out = 0, 0, []
        for symbol in symbols:
            while at and symbol not in steps[at]:
                at = link[at]
                size = length[at]
            if symbol in steps[at]:
                at = steps[at][symbol]
                size += 1
            out.append(size)
        return out


def window_anchors(keys: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window: the least key of its runs of ANCHOR_WORDS words."""
    part = min(ANCHOR_WORDS, window)
    least, width, wanted = sequence_keys(keys, part), 1, window - part + 1
    if len(least) < wanted:
        return np.empty(0, np.uint64)
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def anchor_runs(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window, and the window after the last, of each run of windows with one anchor."""
    if not len(anchors):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    return starts, np.append(starts[1:], len(anchors))


class Segments:
    """The runs of windows with one shared anchor, in the documents of a chunk.

    `first` and `end` are the positions of a segment's windows among the words of all
    texts laid end to end; `digest` is equal for segments of equal words.
    """

    def __init__(self, texts: list[str | None], shared: np.ndarray, window: int):
        keys = [word_keys(text) for text in texts]
        self.counts = np.array([len(x) for x in keys], np.int64)
        self.offsets = np.cumsum(self.counts) - self.counts
        rows, first, end, anchor, digest = [], [], [], [], []
        for row, own in enumerate(keys):
            anchors = window_anchors(own, window)
            starts, ends = anchor_runs(anchors)
            found = exchange.member_of(anchors[starts], shared)
            if found.any():
                starts, ends = starts[found], ends[found]
                rows.append(np.full(len(starts), row))
                first.append(starts + self.offsets[row])
                end.append(ends + self.offsets[row])
                anchor.append(anchors[starts])
                digest.append(span_keys(own, starts, ends + window - 1))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
        self.words = join(keys, np.uint64)
        self.row, self.first, self.end = (join(x, np.int64) for x in (rows, first, end))
        self.anchor, self.digest = join(anchor, np.uint64), join(digest, np.uint64)


def repeated_windows(docs: np.ndarray, anchors: np.ndarray, digests: np.ndarray,
                     segments: list[np.ndarray], window: int) -> list[np.ndarray]:
    """For each segment, whether each of its windows occurs in a segment of a document
    with a smaller id. Equal windows must have equal anchors."""
    out = [np.zeros(len(x) - window + 1, bool) for x in segments]
    order = np.lexsort((docs, digests))
    later = np.concatenate([[False], digests[order][1:] == digests[order][:-1]])
    for i in order[later]:
        out[i][:] = True
    order = order[~later]
    _, group, size = np.unique(anchors[order], return_inverse=True, return_counts=True)
    order = order[size[group] > 1]  # a segment alone with its anchor has nothing to match
    automaton, waiting, document = SuffixAutomaton(), [], None
    for i in order[np.argsort(docs[order], kind="stable")].tolist():
        if docs[i] != document:
            document = docs[i]
            for words in waiting:
                automaton.add(words)
            waiting = []
        words = segments[i].tolist()
        out[i] = np.array(automaton.matches(words)[window - 1:]) >= window
        if not out[i].all():
            waiting.append(words)
    return out


def shortened(keys: np.ndarray) -> bytes:
    """The low 48 bits of each word key. The segments are most of what is shuffled; that
    two windows which differ in a word match by chance stays below 1 in 10 ** 14."""
    return keys.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def lengthened(data: bytes) -> np.ndarray:
    """Shortened keys as whole numbers again."""
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def cut_words(text: str, removed: np.ndarray) -> str:
    """`text` without the words marked in `removed`; what stays keeps its white space."""
    data = text.encode("utf-8", "surrogatepass")
    starts = np.append(word_spans(data)[0], len(data))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], removed, [True]])))
    kept = [data[starts[a]:starts[b]] for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return b"".join(kept).decode("utf-8", "surrogatepass")


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every row of `documents` (doc_id, text).

    A null text stays null and has no words; a text shorter than a window stays as it is;
    of equal documents the one with the smallest id stays whole. doc_id must be unique
    and not null. Other columns are ignored.
    """
    spark = documents.sparkSession
    chunks = exchange.chunk_count(spark)
    texts = exchange.with_chunk(documents.select("doc_id", "text"), chunks)

    def anchors_of(rows: pd.DataFrame) -> pd.DataFrame:
        exchange.free_unused()
        found = [np.unique(window_anchors(word_keys(x), window)) for x in rows["text"]]
        return exchange.packed(int(rows["chunk"].iloc[0]), exchange.at_most_twice(found), chunks)

    anchors = exchange.shared_keys(
        texts.groupBy("chunk").applyInPandas(anchors_of, exchange.PACKED_KEYS))

    def segments_of(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        exchange.free_unused()
        rows = rows.sort_values("doc_id")
        own = Segments(rows["text"].tolist(), np.sort(exchange.unpacked(found["keys"])), window)
        _, once = np.unique(own.digest, return_index=True)  # the first has the smallest id
        docs = rows["doc_id"].to_numpy(np.int64)[own.row[once]]
        first, size = own.first[once], (own.end - own.first)[once] + window - 1
        shard = (own.anchor[once] % np.uint64(chunks)).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        present, starts = np.unique(shard[order], return_index=True)
        return pd.DataFrame([
            (rows["chunk"].iloc[0], shard[at[0]], own.anchor[once[at]].tobytes(),
             own.digest[once[at]].tobytes(), docs[at].tobytes(), size[at].astype(np.int32).tobytes(),
             shortened(np.concatenate([own.words[a:a + n] for a, n in zip(first[at], size[at], strict=True)])))
            for at in (np.split(order, starts[1:]) if len(present) else [])], columns=_SEGMENTS)

    segments = texts.groupBy("chunk").cogroup(anchors.groupBy("chunk")).applyInPandas(
        lambda rows, found: segments_of(rows, found) if len(found) else pd.DataFrame(columns=_SEGMENTS),
        "chunk int, shard int, anchors binary, digests binary, docs binary, sizes binary, words binary")

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        exchange.free_unused()
        ends = np.cumsum(exchange.unpacked(rows["sizes"], np.int32))
        flags = repeated_windows(
            exchange.unpacked(rows["docs"], np.int64), exchange.unpacked(rows["anchors"]),
            exchange.unpacked(rows["digests"]), np.split(lengthened(b"".join(rows["words"])), ends[:-1]), window)
        last = np.cumsum(rows["docs"].str.len() // 8).tolist()
        flags = [np.concatenate(flags[a:b]).tobytes() for a, b in zip([0, *last], last, strict=False)]
        return rows[["chunk", "anchors", "digests", "docs", "sizes"]].assign(repeated=flags)

    matched = segments.groupBy("shard").applyInPandas(
        match, "chunk int, anchors binary, digests binary, docs binary, sizes binary, repeated binary")

    def cut(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        exchange.free_unused()
        rows = rows.sort_values("doc_id", ignore_index=True)
        own = Segments(rows["text"].tolist(), np.unique(exchange.unpacked(found["anchors"])), window)
        digests = exchange.unpacked(found["digests"])
        order = np.argsort(digests)
        answer = order[np.searchsorted(digests[order], own.digest)] if len(digests) else own.row
        copies = rows["doc_id"].to_numpy(np.int64)[own.row] > exchange.unpacked(found["docs"], np.int64)[answer]
        starts, ends = own.first[copies], own.end[copies]
        windows = exchange.unpacked(found["sizes"], np.int32) - window + 1
        flags, flags_end = exchange.unpacked(found["repeated"], bool), np.cumsum(windows)
        hits = [start + np.flatnonzero(flags[end - size:end]) for start, end, size in zip(
            own.first[~copies], flags_end[answer[~copies]], windows[answer[~copies]], strict=True)]
        hits = np.concatenate(hits) if hits else starts[:0]
        change = np.zeros(len(own.words) + 1, np.int64)
        for at, by in ((starts, 1), (ends + window - 1, -1), (hits, 1), (hits + window, -1)):
            np.add.at(change, at, by)
        removed = np.cumsum(change)[:-1] > 0
        gone = np.diff(np.concatenate([[0], np.cumsum(removed)])[np.append(own.offsets, len(removed))])
        kept = rows["text"].tolist()
        for row in np.flatnonzero(gone).tolist():
            at = own.offsets[row]
            kept[row] = cut_words(kept[row], removed[at:at + own.counts[row]])
        return pd.DataFrame({"doc_id": rows["doc_id"], "text": kept, "n_words": own.counts, "n_removed": gone})

    return texts.groupBy("chunk").cogroup(matched.groupBy("chunk")).applyInPandas(
        lambda rows, found: cut(rows, found) if len(rows) else pd.DataFrame(columns=_CUT),
        "doc_id long, text string, n_words long, n_removed long")


_SEGMENTS = ["chunk", "shard", "anchors", "digests", "docs", "sizes", "words"]
_CUT = ["doc_id", "text", "n_words", "n_removed"]
