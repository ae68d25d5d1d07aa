"""The documents that read most like each document."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from research_signals.operators.search import current_documents, words
from research_signals.workspace import shared_dir

# Words are hashed into this many features to group documents, not to compare them. The session's own
# process holds the centres of all groups, so few features keep it small for many documents.
WORD_SLOTS = 512
BLOCK_ROWS = 1000


def _word_weights(texts: DataFrame, n_docs: int) -> DataFrame:
    """(doc_id, words, weights): the hashed words of each document and their weights, as a vector of
    length 1. Words that all documents have weigh nothing and are left out."""
    counts = texts.select("doc_id", F.explode("words").alias("word")).groupBy(
        "doc_id", F.xxhash64("word").alias("word")).agg(F.count("*").alias("f"))
    holders = counts.groupBy("word").agg(F.count("*").alias("m")).filter(F.col("m") < n_docs)
    weighed = counts.join(holders, "word").select(
        "doc_id", "word", (F.col("f") * F.log(F.lit(float(n_docs)) / F.col("m"))).alias("weight"))
    found = weighed.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("word", "weight"))).alias("w"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return found.select("doc_id", F.col("w.word").alias("words"), F.transform(
        "w.weight", lambda w: w / F.col("norm")).alias("weights"))


def _groups(texts: DataFrame, n_groups: int, groupings: int) -> DataFrame:
    """(doc_id, grouping, cell): the group of alike documents that each is in, in every grouping."""
    if n_groups == 1:
        return texts.select("doc_id", F.lit(0).alias("grouping"), F.lit(0).alias("cell"))
    hashed = HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_SLOTS).transform(texts)
    weighed = IDF(inputCol="counts", outputCol="weights").fit(hashed).transform(hashed)
    features = Normalizer(inputCol="weights", outputCol="features").transform(weighed).select("doc_id", "features").checkpoint()
    found = None
    for seed in range(groupings):
        model = BisectingKMeans(k=n_groups, seed=seed, maxIter=8).fit(features)
        part = model.transform(features).select("doc_id", F.lit(seed).alias("grouping"), F.col("prediction").alias("cell"))
        found = part if found is None else found.unionByName(part)
    return found


def _nearest(n: int):
    def compare(asking: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        """The `n` of `others` most similar to each document of `asking`, by cosine."""
        columns = ["doc_id", "related_id", "similarity"]
        if asking.empty or others.empty:
            return pd.DataFrame(columns=columns)
        known, at = np.unique(np.concatenate(others["words"].to_list()), return_inverse=True)
        weights = np.concatenate(others["weights"].to_list())
        starts = np.concatenate([[0], np.cumsum(others["words"].map(len))[:-1]])
        ids, found, own = others["doc_id"].to_numpy(), [], np.zeros(len(known))
        for doc, words_, weights_ in zip(asking["doc_id"], asking["words"], asking["weights"], strict=True):
            place = np.minimum(np.searchsorted(known, words_), len(known) - 1)
            place, value = place[known[place] == words_], weights_[known[place] == words_]
            own[place] = value
            similarity = np.add.reduceat(own[at] * weights, starts)
            own[place] = 0
            similarity[ids == doc] = 0
            best = np.argpartition(-similarity, n)[:n] if len(ids) > n else np.arange(len(ids))
            found += [(doc, ids[i], float(similarity[i])) for i in best if similarity[i] > 0]
        return pd.DataFrame(found, columns=columns)
    return compare


def related_documents(snapshots: DataFrame, n: int = 5, group_rows: int = 2000, groupings: int = 3) -> DataFrame:
    """(doc_id, rank, related_id, similarity): for each document the `n` others most like it.

    Similarity is the cosine of the word counts, rare words weighing more. Documents are compared
    within groups of alike ones, of about `group_rows` documents; further groupings, drawn anew,
    catch what the borders of one would cut off. Up to `group_rows` documents form one group, which
    gives the exact choice. A group is compared in blocks, so that a large one is spread over many
    tasks, and only the best of each block are kept. Documents that share no telling word with any
    other have no rows.
    """
    shared_dir(snapshots.sparkSession)
    texts = current_documents(snapshots).select("doc_id", words(F.col("text")).alias("words")).checkpoint()
    n_docs = texts.count()
    groups = _groups(texts, max(1, math.ceil(n_docs / group_rows)), groupings).checkpoint()
    sizes = groups.groupBy("grouping", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = groups.join(sizes, ["grouping", "cell"]).join(_word_weights(texts, n_docs), "doc_id").withColumns({
        "block": F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"),
        "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))})
    own = ["doc_id", "words", "weights"]
    asking = placed.select("grouping", "cell", F.col("block").alias("a"), F.col("other").alias("b"), *own)
    others = placed.select("grouping", "cell", F.col("other").alias("a"), F.col("block").alias("b"), *own).toDF(*asking.columns)
    keys = ["grouping", "cell", "a", "b"]
    found = asking.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(
        _nearest(n), "doc_id string, related_id string, similarity double")
    best = found.groupBy("doc_id", "related_id").agg(F.max("similarity").alias("similarity"))
    order = Window.partitionBy("doc_id").orderBy(F.desc("similarity"), "related_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n).select(
        "doc_id", "rank", "related_id", "similarity")
