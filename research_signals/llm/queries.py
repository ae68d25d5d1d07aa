"""The operators of this package applied to whole tables; each takes the session and the
folder that holds the tables."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from research_signals.llm import (
    benchmark_matches,
    domain_scoring,
    ngram_jaccard,
    packing,
    piece_counts,
    record_files,
    source_mix,
    substring_dedup,
    toxicity,
    vector_dedup,
    vector_search,
    whitening,
)
from research_signals.tables import scan_parquet, table_path
from research_signals.workspace import run_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(sf_dir, name))


def substring_dedup_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words each document keeps once passages of 13 words that an earlier document has are
    cut: counts, and a hash of the kept words joined by single spaces."""
    out = substring_dedup.remove_repeated_passages(_table(spark, sf_dir, "documents"), window=13)
    space = r"[\x20\x09-\x0D]+"
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), space, " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def source_mix_quotas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 3, 1, 2 takes."""
    return source_mix.mix_sources(_table(spark, sf_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2)


def shingle_jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingle sets are at least 90% alike."""
    return ngram_jaccard.group_similar_documents(_table(spark, sf_dir, "documents"), shingle_words=3, percent=90)


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = _table(spark, sf_dir, "embeddings")
    return vector_search.nearest_by_inner_product(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def near_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of 0.98 or more."""
    return vector_dedup.group_near_vectors(_table(spark, sf_dir, "embeddings"), least_cosine=0.98)


def domain_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much likelier each document is under a model of the good documents than under one
    of all documents."""
    good = _table(spark, sf_dir, "labels").filter("quality = 1")
    return domain_scoring.score_domain(_table(spark, sf_dir, "documents"), good)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from three of four labelled ones."""
    documents = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = _table(spark, sf_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(documents, labels)
    return toxicity.score_toxicity(documents, model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def unigram_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document under a unigram vocabulary of 32,000 pieces."""
    vocabulary = piece_counts.sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return piece_counts.count_pieces(_table(spark, sf_dir, "documents"), vocabulary)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer, end_id=0, window=1024)


def token_record_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token records, read the files back, and tell where each
    document's ids begin among all ids, how many there are, and their checksum."""
    folder = run_dir(spark, "token-records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    record_files.write_records(_table(spark, sf_dir, "documents"), folder, tokenizer, keeps_spaces=False, end_id=1)
    found = record_files.read_files(
        spark, folder, lambda _, ids: (len(ids), zlib.crc32(ids.tobytes())), "n_tokens long, ids_crc32 long").checkpoint()
    files = found.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(own), F.lit(0))
    return found.join(files, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of the benchmark, and a hash of
    the ids of the items found."""
    found = benchmark_matches.find_matches(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector along the 32 strongest components, with its squared distance from the mean,
    in whole numbers. Entries become whole numbers, 64 to a unit, so that the sums are exact."""
    vectors = whitening.finite_vectors(_table(spark, sf_dir, "embeddings")).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(64 * x.cast("double")) + 1_000_000).alias("embedding"))
    model = whitening.fit_whitening(vectors, most=32)
    n, sums, explained, error = (0, [], [], None) if model is None else (
        model.count, model.sums.astype(int).tolist(), model.explained.tolist(), model.identity_error)
    apart = F.zip_with("embedding", F.array(*map(F.lit, sums)).cast("array<long>"),
                       lambda x, total: F.lit(n).cast("long") * x - total)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda done, x: F.try_add(done, F.try_multiply(x, x)))
    return whitening.whiten(vectors, model).select(
        "vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), "at").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
