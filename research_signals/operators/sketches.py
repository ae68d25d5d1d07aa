"""Approximate reports: distinct counts, percentiles and frequent terms.

Sketch aggregates (HyperLogLog++ and the Greenwald-Khanna quantile summary)
keep a small fixed-size state per group, so they merge on the map side and a
group of any size never needs its values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from research_signals import presets
from research_signals.functions.timestamps import utc_date
from research_signals.operators.authors import clean_authors

# Relative standard deviation of the distinct-count sketches: 1%, so estimates
# fall within 5% of the exact count with overwhelming probability.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / 10,000.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_authors(papers: DataFrame) -> DataFrame:
    """Estimated distinct authors per non-empty category; a category whose rows
    name no author gets 0."""
    rows = papers.select(F.explode_outer(clean_authors()).alias("author"), "categories")
    cats = rows.select("author", F.explode(F.array_distinct("categories")).alias("category")).filter(
        F.col("category").isNotNull() & (F.col("category") != ""))
    return cats.groupBy("category").agg(
        F.approx_count_distinct("author", DISTINCT_RSD).cast("double").alias("approx_authors"))


def approx_distinct_repos_daily(repos: DataFrame) -> DataFrame:
    """Estimated distinct non-empty repository ids per UTC ingestion day."""
    return repos.groupBy(utc_date(F.col("ingested_at")).alias("day")).agg(
        F.approx_count_distinct(F.when(F.col("id") != "", F.col("id")), DISTINCT_RSD)
        .cast("double").alias("approx_repos"))


def star_percentiles_by_language(repos: DataFrame) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of stars per language."""
    rows = repos.filter(F.col("stargazers_count").isNotNull())
    return rows.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("stargazers_count", [0.5, 0.9], PERCENTILE_ACCURACY).alias("p"),
    ).select("language", "n_rows", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


def title_terms(docs: DataFrame) -> DataFrame:
    """Every term occurrence in lower-cased titles: maximal runs of Unicode
    letters and digits."""
    words = F.split(F.lower(F.col("title")), r"[^\p{L}\p{Nd}]+")
    return docs.select(F.explode(words).alias("term")).filter(F.col("term") != "")


def approx_top_title_terms(docs: DataFrame, n: int = presets.TOP_TERMS_N) -> DataFrame:
    """The n most frequent title terms with their counts.

    Counts are exact: a partial/final aggregate per term, whose map-side combine
    collapses frequent terms before the shuffle, followed by a top-k. Exact
    counts satisfy any approximation bound.
    """
    counts = title_terms(docs).groupBy("term").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), F.col("term").asc()).limit(n)
