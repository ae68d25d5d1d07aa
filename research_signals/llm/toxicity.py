"""Toxicity of texts by class-conditional Kneser-Ney models.

Words are modelled as a stem and a word given its stem, once for toxic texts and once for
ordinary ones. Both models discount their counts and give what they take back by the same
shared counts, so expressions too rare to tell the classes apart are equally likely in
both, and an unseen form of a known stem counts as the stem does. A text is as toxic as its
most toxic passage: the highest difference of the log-likelihoods per word. A logistic
curve, fitted on labelled texts that the models haven't seen, makes it a score from 0 to 1.

The models are fitted on a bounded sample of the labelled texts (`most_per_class`), which
bounds what the driver holds and what is sent to the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from research_signals.llm.words import word_keys

DISCOUNT = 3
STEM_BYTES = 4
PASSAGE_WORDS = 2


def _counts(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """How often each key of the sorted `table` occurs."""
    return np.bincount(np.searchsorted(table, keys), minlength=len(table)).astype(np.float64)


def _find(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Place of each key in the sorted `table`; the place after the last if it isn't there."""
    at = np.searchsorted(table, keys)
    known = at < len(table)
    known[known] = table[at[known]] == keys[known]
    return np.where(known, at, len(table))


def _discounted(toxic: np.ndarray, ordinary: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Log ratio of the Kneser-Ney estimates of both classes, given the counts of expressions
    in each class and the group that each expression belongs to. What the discount takes
    from a group's counts goes back to its expressions by their shared, discounted counts."""
    taken = [np.minimum(count, DISCOUNT) for count in (toxic, ordinary)]
    shared = taken[0] + taken[1]
    shared = shared / np.bincount(group, shared)[group]
    out = []
    for count, less in zip((toxic, ordinary), taken, strict=True):
        total = np.bincount(group, count)[group]
        backoff = np.where(total > 0, np.bincount(group, less)[group], 1) * shared
        out.append(np.log((count - less + backoff) / np.maximum(total, 1)))
    return out[0] - out[1]


@dataclass
class RatioModel:
    """Log of how much likelier words, and the stems of unknown words, are in toxic text."""

    words: np.ndarray
    word_ratio: np.ndarray
    stems: np.ndarray
    stem_ratio: np.ndarray

    @classmethod
    def fit(cls, toxic: list[str | None], ordinary: list[str | None]) -> RatioModel:
        """From the texts of either class."""
        word, stem = ([np.concatenate([np.empty(0, np.uint64), *(word_keys(x, True, size) for x in texts)])
                       for texts in (toxic, ordinary)] for size in (None, STEM_BYTES))
        words, first = np.unique(np.concatenate(word), return_index=True)
        stems = np.unique(np.concatenate(stem))
        own = np.searchsorted(stems, np.concatenate(stem)[first])
        stem_ratio = _discounted(*(_counts(x, stems) for x in stem), np.zeros(len(stems), np.int64))
        word_ratio = _discounted(*(_counts(x, words) for x in word), own) + stem_ratio[own]
        return cls(words, np.append(word_ratio, 0), stems, np.append(stem_ratio, 0))

    def evidence(self, text: str | None) -> float:
        """The highest mean log ratio among the text's passages of PASSAGE_WORDS words, a
        shorter text being one passage; 0 for a text without words."""
        keys = word_keys(text, True)
        if not len(keys):
            return 0.0
        at = _find(keys, self.words)
        ratio = self.word_ratio[at]
        new = at == len(self.words)
        if new.any():
            ratio[new] = self.stem_ratio[_find(word_keys(text, True, STEM_BYTES)[new], self.stems)]
        sums = np.concatenate([[0], np.cumsum(ratio)])
        size = min(PASSAGE_WORDS, len(ratio))
        return float((sums[size:] - sums[:-size]).max() / PASSAGE_WORDS)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve with a slight pull towards 0."""
    features, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (y - p) - 0.01 * weights
        step = np.linalg.solve((features.T * (p * (1 - p) + 1e-6)) @ features + 0.01 * np.eye(2), slope)
        weights += np.clip(step, -2, 2)
    return float(weights[0]), float(weights[1])


@dataclass
class ToxicityModel:
    """Evidence of a text, and the curve that makes it a score."""

    ratios: RatioModel
    slope: float
    intercept: float

    def score(self, text: str | None) -> float:
        """How likely the text is toxic, from 0 to 1."""
        x = self.slope * self.ratios.evidence(text) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def fit_toxicity(documents: DataFrame, labels: DataFrame, most_per_class: int = 4000) -> ToxicityModel:
    """A model of `documents` (doc_id, text) as `labels` (doc_id, toxic) marks them, toxic being
    1 or 0; rows with another label, or of no document, are left out. At most `most_per_class`
    documents of a class are used, chosen by a hash of doc_id before any text is read. Without
    any toxic or any ordinary ones the scores tell nothing apart."""
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.select("doc_id", "toxic").join(documents.select("doc_id"), "doc_id", "left_semi")
    sample = reduce(DataFrame.unionByName, (
        known.filter(F.col("toxic") == label).orderBy(order).limit(most_per_class) for label in (0, 1)))
    found = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy(order)
    texts = [], []
    for row in found.select("toxic", "text").toLocalIterator():
        texts[row["toxic"]].append(row["text"])
    ratios = RatioModel.fit(texts[1][::2], texts[0][::2])
    rest = [[ratios.evidence(x) for x in texts[label][1::2]] for label in (1, 0)]
    y = np.repeat([1.0, 0.0], [len(x) for x in rest])
    return ToxicityModel(ratios, *_logistic(np.array(rest[0] + rest[1]), y))


def toxicity_of(model: ToxicityModel, spark: SparkSession) -> Callable[[str], Column]:
    """A column function: the score of each text of a column. Texts without words, and null
    texts, get the score of no evidence."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(x) for x in texts], dtype=float)

    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """(doc_id, `column`) for every row of `documents` (doc_id, text)."""
    return documents.select("doc_id", toxicity_of(model, documents.sparkSession)("text").alias(column))
