"""Conforming raw papers and repositories to one document table, and cleaning it.

All steps are narrow projections and filters (no shuffle), so they pipeline
into the scan of the raw tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from research_signals.functions.ids import paper_doc_id, paper_source_id, repo_doc_id
from research_signals.functions.text import blank_to_null
from research_signals.schemas import DOCUMENT_COLUMNS


def papers_to_documents(papers: DataFrame) -> DataFrame:
    """Raw paper rows in the 13-column document shape, values copied unchanged."""
    sid = paper_source_id(F.col("id"))
    return papers.select(
        F.col("source"),
        sid.alias("source_id"),
        paper_doc_id(sid).alias("doc_id"),
        F.col("title"),
        F.col("abstract").alias("body_text"),
        F.col("authors"),
        F.col("categories").alias("tags"),
        F.col("id").alias("url"),
        F.col("published_ts").alias("published_at"),
        F.col("updated_ts").alias("updated_at"),
        F.lit(None).cast("string").alias("language"),
        F.lit(None).cast("long").alias("stars"),
        F.col("ingested_at"),
    )


def repos_to_documents(repos: DataFrame) -> DataFrame:
    """Raw repository rows in the 13-column document shape; full name, forks and
    open issues are not carried."""
    return repos.select(
        F.col("source"),
        F.col("id").alias("source_id"),
        repo_doc_id(F.col("id")).alias("doc_id"),
        F.col("repo_name").alias("title"),
        F.col("description").alias("body_text"),
        F.lit(None).cast("array<string>").alias("authors"),
        F.col("topics").alias("tags"),
        F.col("html_url").alias("url"),
        F.col("created_at_ts").alias("published_at"),
        F.col("updated_at_ts").alias("updated_at"),
        F.col("language"),
        F.col("stargazers_count").alias("stars"),
        F.col("ingested_at"),
    )


def union_sources(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name over any number of conformed sources; repeats stay."""
    if not frames:
        raise ValueError("no sources to union")
    return reduce(lambda a, b: a.unionByName(b), frames)


def normalize_text(docs: DataFrame) -> DataFrame:
    """Trim spaces (U+0020 only) from title and body, then turn '' into NULL."""
    return docs.withColumns({
        "title": blank_to_null(F.col("title")),
        "body_text": blank_to_null(F.col("body_text")),
    })


def drop_empty_documents(docs: DataFrame) -> DataFrame:
    """Drop a row only when both title and body are NULL."""
    return docs.filter(F.coalesce(F.col("title"), F.col("body_text")).isNotNull())


def clean_documents(docs: DataFrame) -> DataFrame:
    """The cleaning step: normalize_text then drop_empty_documents. Idempotent."""
    return drop_empty_documents(normalize_text(docs))


def conform(papers: DataFrame, repos: DataFrame) -> DataFrame:
    """Both raw tables conformed and unioned, before cleaning."""
    return union_sources(papers_to_documents(papers), repos_to_documents(repos))


def build_documents(papers: DataFrame, repos: DataFrame) -> DataFrame:
    """The document table: conform, union and clean."""
    return clean_documents(conform(papers, repos)).select(*DOCUMENT_COLUMNS)
