"""A pipeline from raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before kept, and the folder
with the tables; its result is written as Parquet and read again as the next one's
documents. All stages but the last return the columns of `documents`. Null texts count as
texts without words: no stage drops them, and they are packed as empty ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from research_signals.llm import ngram_jaccard, packing, source_mix, substring_dedup, toxicity
from research_signals.tables import scan_parquet, table_path
from research_signals.workspace import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5; the model learns from the table `labels`."""
    model = toxicity.fit_toxicity(docs, scan_parquet(spark, table_path(sf_dir, "labels")))
    return docs.filter(toxicity.toxicity_of(model, spark)("text") < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones: five-word shingle
    sets that are at least 80% alike."""
    groups = ngram_jaccard.group_similar_documents(docs, shingle_words=5, percent=80)
    # As a stored table the ids have a known size: Spark broadcasts them if they are few enough,
    # and shuffles the texts only otherwise
    copies = f"{run_dir(spark, 'near-duplicates')}/copies"
    groups.filter("component_id <> doc_id").select("doc_id").write.parquet(copies)
    return docs.join(spark.read.parquet(copies), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 50 words or more that an earlier one has."""
    cut = substring_dedup.remove_repeated_passages(docs, window=50)
    changed = {"text": cut["text"], "n_chars": F.length(cut["text"]).cast("long")}
    return docs.select(F.struct("*").alias("row")).join(cut, F.col("row.doc_id") == cut["doc_id"]).select(
        *(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, and a part of it where a quota ends."""
    return source_mix.mixed_texts(docs, source_mix.mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = scan_parquet(spark, table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
