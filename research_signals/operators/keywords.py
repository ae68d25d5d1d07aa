"""Keyword selection: substring filters over the searchable text, and the
selections the paper feed and the repository search were fetched with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from research_signals import presets
from research_signals.functions.text import (
    balanced_or,
    contains_any,
    contains_each,
    searchable_text,
)


def keyword_predicate(keywords: list[str]):
    """Predicate: the searchable text contains any keyword (lower-cased) as a
    literal substring. Raises ValueError for an empty list."""
    return contains_any(searchable_text(), keywords)


def keyword_filter(docs: DataFrame, keywords: list[str]) -> DataFrame:
    """Keep documents whose searchable text contains any keyword; schema unchanged.

    Matching is by substring on purpose: 'ai' matches 'training', 'eval'
    matches 'retrieval', and a phrase can span title and body. The predicate
    cannot reach the Parquet scan (it is computed text), but it runs inside the
    scan's stage with no shuffle.
    """
    return docs.filter(keyword_predicate(keywords))


def ai_filter(docs: DataFrame) -> DataFrame:
    """keyword_filter with the general-AI keywords."""
    return keyword_filter(docs, presets.AI_KEYWORDS)


def focus_filter(docs: DataFrame) -> DataFrame:
    """keyword_filter with the evaluation, safety and agents keywords."""
    return keyword_filter(docs, presets.FOCUS_KEYWORDS)


def keyword_hit_counts(docs: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Rows each keyword matches, and rows that keyword alone matches.

    One pass over the documents: a boolean per keyword is computed over one
    evaluation of the text and summed in a single aggregate, so the cost does
    not grow with a shuffle per keyword.
    """
    keywords = list(keywords or presets.FOCUS_KEYWORDS)
    hits = docs.select(contains_each(searchable_text(), keywords).alias("hits"))
    n_hits = F.aggregate("hits", F.lit(0), lambda acc, h: acc + h.cast("int"))
    aggs = []
    for i, _ in enumerate(keywords):
        h = F.col("hits")[i]
        aggs.append(F.count_if(h).alias(f"n{i}"))
        aggs.append(F.count_if(h & (n_hits == 1)).alias(f"o{i}"))
    totals = hits.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(k).alias("keyword"), F.col(f"n{i}").alias("n_rows"), F.col(f"o{i}").alias("only_hit"))
        for i, k in enumerate(keywords)
    ])).alias("r")
    return totals.select(stacked).select("r.keyword", "r.n_rows", "r.only_hit")


def search_papers(papers: DataFrame, categories: list[str] | None = None,
                  terms: list[str] | None = None) -> DataFrame:
    """Raw papers in any watched category (exact) or whose lower-cased title,
    abstract, author names and categories contain a watched term."""
    categories = list(presets.WATCHED_CATEGORIES if categories is None else categories)
    terms = list(presets.WATCHED_PAPER_TERMS if terms is None else terms)
    text = F.lower(F.concat_ws(
        " ",
        F.coalesce(F.col("title"), F.lit("")),
        F.coalesce(F.col("abstract"), F.lit("")),
        F.coalesce(F.concat_ws(" ", F.col("authors")), F.lit("")),
        F.coalesce(F.concat_ws(" ", F.col("categories")), F.lit("")),
    ))
    conds = []
    if categories:
        wanted = F.array(*[F.lit(c) for c in categories])
        conds.append(F.coalesce(F.arrays_overlap(F.col("categories"), wanted), F.lit(False)))
    if terms:
        conds.append(contains_any(text, terms))
    if not conds:
        raise ValueError("give at least one category or term")
    return papers.filter(balanced_or(conds))


def repo_search_text():
    return F.lower(F.concat_ws(
        " ",
        F.coalesce(F.col("repo_name"), F.lit("")),
        F.coalesce(F.col("description"), F.lit("")),
        F.coalesce(F.concat_ws(" ", F.col("topics")), F.lit("")),
    ))


def search_repos(repos: DataFrame, groups: list[list[str]] | None = None) -> DataFrame:
    """Raw repositories matching every term of at least one group, with
    `matched_groups`, the number of groups fully matched."""
    groups = [list(g) for g in (presets.WATCHED_REPO_GROUPS if groups is None else groups)]
    if not groups or any(not g for g in groups):
        raise ValueError("every term group needs at least one term")
    terms = sorted({t.lower() for g in groups for t in g})
    index = {t: i for i, t in enumerate(terms)}
    hits = contains_each(repo_search_text(), terms)
    with_hits = repos.withColumn("_hits", hits)
    group_hit = [
        F.aggregate(F.array(*[F.col("_hits")[index[t.lower()]] for t in g]), F.lit(True),
                    lambda acc, x: acc & x)
        for g in groups
    ]
    matched = sum((F.when(g, 1).otherwise(0) for g in group_hit), F.lit(0)).cast("int")
    return (with_hits.withColumn("matched_groups", matched)
            .filter(F.col("matched_groups") > 0).drop("_hits"))
