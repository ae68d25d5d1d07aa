"""Top-k lists over the raw tables: newest papers and recently updated repositories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from research_signals import presets


def ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first n rows under `order`, with `rank` 1..n.

    The limit is planned as a top-k (each task keeps n rows); the rank is then
    numbered over those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def newest_papers(papers: DataFrame, n: int = presets.NEWEST_PAPERS_N) -> DataFrame:
    """The n most recently submitted distinct paper ids (versions are distinct ids).

    A paper's published_ts is its latest non-NULL one; its title comes from its
    most recently ingested row (the greatest title among rows ingested at the
    same time, so the result is repeatable). Ties break on id.
    """
    per_paper = papers.filter(F.col("id") != "").groupBy("id").agg(
        F.max("published_ts").alias("published_ts"),
        F.max(F.struct("ingested_at", "title"))["title"].alias("title"),
    )
    order = [F.col("published_ts").desc_nulls_last(), F.col("id").asc()]
    return ranked_top(per_paper, order, n).select("rank", "id", "title", "published_ts")


def recently_updated_repos(repos: DataFrame, n: int = presets.RECENT_REPOS_N) -> DataFrame:
    """The n most recently updated distinct repositories; ties break on id.
    full_name comes from the most recently ingested row (the greatest name
    among rows ingested at the same time)."""
    per_repo = repos.filter(F.col("id") != "").groupBy("id").agg(
        F.max("updated_at_ts").alias("updated_at_ts"),
        F.max(F.struct("ingested_at", "full_name"))["full_name"].alias("full_name"),
    )
    order = [F.col("updated_at_ts").desc_nulls_last(), F.col("id").asc()]
    return ranked_top(per_repo, order, n).select("rank", "id", "full_name", "updated_at_ts")
