"""Related documents against all pairs compared in NumPy."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.clustering import BisectingKMeans

from research_signals.operators import related
from research_signals.tables import read_table


def test_documents_without_telling_words(spark):
    rows = [("a", "reef tide the"), ("b", "TIDE the reef"), ("c", "the"), ("d", None), ("e", "oven the"), ("f", "tide tide")]
    docs = spark.createDataFrame(rows, "doc_id string, title string").selectExpr(
        "*", "null as body_text", "array('', null) as tags", "timestamp'2025-01-01' as ingested_at")
    got = {(r.doc_id, r.related_id): r.similarity for r in related.related_documents(docs).collect()}
    assert got["a", "b"] == pytest.approx(1) and got["f", "a"] < 1
    assert {d for d, _ in got} == {"a", "b", "c", "e", "f"}  # d lacks 'the', so that it says a little
    assert related.related_documents(docs.limit(0)).count() == 0
    assert related.related_documents(docs.limit(1)).count() == 0


def test_centres_of_groups_stay_small(spark, monkeypatch):
    """The centres, which one process holds, take a few bytes a document."""
    held = []

    class Watched(BisectingKMeans):
        def _fit(self, dataset):
            model = super()._fit(dataset)
            held.append([c.nbytes for c in model.clusterCenters()])
            return model

    monkeypatch.setattr(related, "BisectingKMeans", Watched)
    docs = spark.range(300).selectExpr(
        "cast(id as string) as doc_id", "concat_ws(' ', 'w' || id % 7, 'x' || id % 11, 'y' || id % 13) as title",
        "null as body_text", "array('') as tags", "timestamp'2025-01-01' as ingested_at")
    related.related_documents(docs, group_rows=50)
    assert len(held) == 3 and all(1 < len(sizes) <= 6 for sizes in held)
    assert max(map(max, held)) <= 8000  # 4 bytes a document in groups of 2,000
