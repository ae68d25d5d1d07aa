"""Scoring documents by cross-entropy difference (Moore and Lewis).

Two bigram models with one vocabulary are counted over the whole corpus: a target model of
the texts that are wanted, and a background model of all texts. A document's score is the
mean over its words of the target loss less the background loss: the lower, the more it is
like the target.

A document's own words are left out of the counts that score it, so that members of the
target and other documents are scored alike; a copy under another id is another document.
A model of more text also finds more of any text's words likely, so the background loss is
the one to expect from as many words as the target has.

Every word and word pair of the corpus is counted, so the counts grow with it and stay on
the executors: documents are dealt into chunks, a chunk sends each of its expressions once
with its own counts, and gets back the counts of the corpus for those and no others. Keys
travel with 48 bits, so that about one pair in 30,000 is counted with another when there are
ten billion of them.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from research_signals.llm import exchange
from research_signals.llm.substring_dedup import lengthened, shortened
from research_signals.llm.words import sequence_keys, word_keys

BACKOFF = 20.0
_PAIR = np.uint64(1)


def expressions(text: str | None) -> np.ndarray:
    """Keys of a text's lower-cased words, which are even, and then of its word pairs, which
    are odd: 2 * n - 1 keys for n words."""
    keys = word_keys(text, lower=True)
    return np.concatenate([keys & ~_PAIR, sequence_keys(keys, 2) | _PAIR])


def losses(words: np.ndarray, pairs: np.ndarray, total: int, vocabulary: int, share: float = 1.0) -> np.ndarray:
    """Negative log-likelihood of each word given the one before, from the counts of a text's
    words and pairs; it falls back on the word's own share, in which every word of the
    vocabulary counts once more. With a `share` below 1 it is the loss to expect from a model
    of that share of the counted words, drawn at random: an expression is either missing
    there or has the mean count of the draws that hold it."""

    def expected_log(counts: np.ndarray, added: np.ndarray | float) -> np.ndarray:
        held = 1 - (1 - share) ** counts
        mean = np.divide(share * counts, held, out=np.ones(len(counts)), where=held > 0)
        return (1 - held) * np.log(added) + held * np.log(mean + added)

    likely = expected_log(words, 1.0) - np.log(share * total + vocabulary)
    likely[1:] = expected_log(pairs, BACKOFF * np.exp(likely[1:])) - np.log(share * words[:-1] + BACKOFF)
    return -likely


def _in_buckets(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys by bucket, and where each bucket but the first begins."""
    bucket = ((keys >> np.uint64(16)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(1, buckets))


def _small(counts: np.ndarray) -> bytes:
    """Counts, most of which are 1, compressed."""
    return zlib.compress(counts.astype(np.int64).tobytes(), 1)


def _counts(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(zlib.decompress, column)), np.int64)


def score_domain(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, n_words, target_loss, background_loss, difference) for every row of
    `documents` (doc_id, text); `wanted` (doc_id) names the documents of the target.

    Losses are means per word. A text without words has null losses. Without any other wanted
    documents all words of the vocabulary are equally likely under both models.
    """
    chunks = exchange.chunk_count(documents.sparkSession)
    texts = exchange.with_chunk(documents.select("doc_id", "text"), chunks)
    marks = exchange.with_chunk(wanted.select(F.col("doc_id").alias("wanted_id")), chunks, "wanted_id")

    def count(rows: pd.DataFrame, marked: pd.DataFrame) -> pd.DataFrame:
        own = [expressions(x) for x in rows["text"]]
        keys, at = np.unique(np.concatenate(own), return_inverse=True)
        target = np.repeat(rows["doc_id"].isin(marked.get("wanted_id", [])).to_numpy(), [len(x) for x in own])
        order, starts = _in_buckets(keys, chunks)
        parts = [np.split(x[order], starts) for x in (
            keys, np.bincount(at, minlength=len(keys)), np.bincount(at[target], minlength=len(keys)))]
        return pd.DataFrame({  # a row for every bucket, as each answers with its share of the totals
            "chunk": rows["chunk"].iloc[0], "bucket": np.arange(chunks), "keys": [shortened(x) for x in parts[0]],
            "every": [_small(x) for x in parts[1]], "target": [_small(x) for x in parts[2]]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        keys, at = np.unique(lengthened(b"".join(rows["keys"])), return_inverse=True)
        sums = []
        for name in ("every", "target"):
            sums.append(np.zeros(len(keys), np.int64))
            np.add.at(sums[-1], at, _counts(rows[name]))
        is_word = keys & _PAIR == 0
        ends = np.cumsum(rows["keys"].str.len() // 6)[:-1]
        out = rows[["chunk", "bucket"]].assign(**{
            name: [_small(x) for x in np.split(total[at], ends)] for name, total in zip(("every", "target"), sums, strict=True)})
        return out.assign(n_every=sums[0][is_word].sum(), n_target=sums[1][is_word].sum(), n_distinct=is_word.sum())

    counts = texts.groupBy("chunk").cogroup(marks.groupBy("chunk")).applyInPandas(
        lambda rows, marked: count(rows, marked) if len(rows) else pd.DataFrame(columns=_COUNTED),
        "chunk int, bucket int, keys binary, every binary, target binary").groupBy("bucket").applyInPandas(
        add, "chunk int, bucket int, every binary, target binary, n_every long, n_target long, n_distinct long")
    marks = marks.groupBy("chunk").applyInPandas(  # they come to the texts with the counts, as a bucket of their own
        lambda rows: rows[["chunk"]].head(1).assign(bucket=-1, every=[rows["wanted_id"].to_numpy(np.int64).tobytes()]),
        "chunk int, bucket int, every binary")

    def score(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        marked = exchange.unpacked(found["every"][found["bucket"] < 0], np.int64)
        found = found[found["bucket"] >= 0]
        own = [expressions(x) for x in rows["text"]]
        keys, at = np.unique(np.concatenate(own), return_inverse=True)
        order, found = _in_buckets(keys, chunks)[0], found.sort_values("bucket")
        every, target = np.empty(len(keys)), np.empty(len(keys))
        every[order], target[order] = _counts(found["every"]), _counts(found["target"])
        n_every, n_target, vocabulary = (found[x].sum() for x in ("n_every", "n_target", "n_distinct"))
        scored, texts_at = [], np.split(at, np.cumsum([len(x) for x in own])[:-1])
        for doc_id, wanted, x in zip(rows["doc_id"], rows["doc_id"].isin(marked), texts_at, strict=True):
            n = (len(x) + 1) // 2
            if not n:
                scored.append((doc_id, 0, None, None))
                continue
            _, place, times = np.unique(x, return_inverse=True, return_counts=True)
            others, alike = every[x] - times[place], target[x] - times[place] * wanted
            n_others, n_alike = n_every - n, n_target - n * wanted
            scored.append((doc_id, n, losses(alike[:n], alike[n:], n_alike, vocabulary).mean(),
                           losses(others[:n], others[n:], n_others, vocabulary, n_alike / max(n_others, 1)).mean()))
        return pd.DataFrame(scored, columns=_SCORED)

    found = counts.unionByName(marks, allowMissingColumns=True)
    return texts.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInPandas(
        lambda rows, found: score(rows, found) if len(rows) else pd.DataFrame(columns=_SCORED),
        "doc_id long, n_words long, target_loss double, background_loss double").withColumn(
        "difference", F.col("target_loss") - F.col("background_loss"))


_COUNTED = ["chunk", "bucket", "keys", "every", "target"]
_SCORED = ["doc_id", "n_words", "target_loss", "background_loss"]
