"""Themes, topic likeness and the standing of authors."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from research_signals import jobs
from research_signals.functions.text import without_whole_words
from research_signals.operators import authors
from research_signals.tables import read_table


def standing(papers):
    """{author: (co-authors, score)} by solving the equations, from (base_id, authors) pairs."""
    joint, everyone = defaultdict(set), set()
    for base, names in papers:
        names = {n.strip() for n in names if n and n.strip()}
        everyone |= names
        for a in names:
            for b in names - {a}:
                joint[a, b].add(base)
    order = {a: i for i, a in enumerate(sorted(everyone))}
    w = np.zeros((len(order), len(order)))
    for (a, b), shared in joint.items():
        w[order[a], order[b]] = len(shared)
    total = w.sum(0)
    score = np.linalg.solve(np.eye(len(order)) - 0.85 * w / np.maximum(total, 1), np.full(len(order), 0.15))
    return {a: (int((w[i] > 0).sum()), score[i] if total[i] else 1.0) for a, i in order.items()}


SUBJECTS = {"tide": "tide wave harbour current salt reef", "oven": "oven flour yeast crust dough butter",
            "comet": "comet orbit lens crater nebula dust"}


def _made_up_documents(spark, seed):
    """60 documents on three subjects, with common words in all of them, in an order drawn by `seed`."""
    draw = random.Random(1)
    rows = [(f"d{i}", " ".join(draw.choices(words.split(), k=8) + ["the", "of", "and"]), subject)
            for i, (subject, words) in enumerate(list(SUBJECTS.items()) * 20)]
    random.Random(seed).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id string, title string, subject string")
    return docs.select("*", F.lit(None).cast("string").alias("body_text"), F.array().cast("array<string>").alias("tags"),
                       F.lit("arxiv").alias("source"), F.lit("2025-01-01").cast("timestamp").alias("ingested_at"))


def test_likeness_ranks_and_is_calibrated(spark, sf001):
    rows = jobs.topic_likeness(spark, sf001).toPandas()
    for _, own in rows.groupby("topic"):
        flags, ranks = own["has_topic"].to_numpy(), own["score"].rank().to_numpy()
        n = flags.sum()
        if min(n, len(own) - n) >= 100:
            assert (ranks[flags].sum() - n * (n + 1) / 2) / (n * (len(own) - n)) >= 0.9
            assert abs(own["score"].mean() - flags.mean()) <= 0.05


def test_keywords_are_removed_as_whole_words(spark):
    texts = ["agent", "an agent, agents agentic", "multi-agent tool use", "éagent agent_x", "tool agent use"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(
        without_whole_words(F.col("t"), ["agent", "Agents", "multi-agent", "tool use"]).alias("t")).collect()
    assert [r.t for r in rows] == [" ", "an  ,   agentic", "   ", "éagent agent_x", "tool   use"]
