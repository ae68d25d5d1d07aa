"""Repository reports over repeated snapshots of each repository.

A repository is identified by its numeric id, which is stable across renames.
One repository can hold a large share of all snapshots; every per-repository
aggregate here is decomposable (max, min, count, max over structs), so Spark
combines it on the map side and the hot repository never lands in one task as
raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from research_signals import presets
from research_signals.functions.timestamps import utc_date
from research_signals.operators.ranking import ranked_top


def _with_id(repos: DataFrame) -> DataFrame:
    return repos.filter(F.col("id").isNotNull() & (F.col("id") != ""))


def repo_latest_snapshot(repos: DataFrame) -> DataFrame:
    """Latest ingested snapshot per id (ties: most stars, then the remaining
    columns in order, so the result is repeatable), with the snapshot count."""
    latest = F.max(F.struct("ingested_at", "stargazers_count", "full_name", "forks_count",
                            "open_issues_count", "language"))
    return _with_id(repos).groupBy("id").agg(
        latest.alias("s"), F.count(F.lit(1)).alias("n_snapshots")
    ).select("id", "s.full_name", "s.stargazers_count", "s.forks_count", "s.open_issues_count",
             "s.language", "s.ingested_at", "n_snapshots")


def repo_renames(repos: DataFrame) -> DataFrame:
    """Ids seen under two or more distinct full names (compared exactly)."""
    names = _with_id(repos).filter(F.col("full_name").isNotNull()).select("id", "full_name").distinct()
    return names.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("full_name")).alias("names")
    ).filter(F.col("n_names") >= 2)


def _stars_at(ts_key, stars="stargazers_count"):
    return F.max(F.struct(ts_key.alias("t"), F.col(stars).alias("s")))


def repo_star_momentum(repos: DataFrame) -> DataFrame:
    """Star gain between each repository's first and last ingested snapshot.

    first_stars and last_stars are the highest counts among the snapshots at
    the first and last ingestion time.
    """
    rows = _with_id(repos).filter(F.col("stargazers_count").isNotNull())
    t = F.unix_micros("ingested_at")
    agg = rows.groupBy("id").agg(
        _stars_at(-t).alias("first"), _stars_at(t).alias("last"),
        F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at"),
        F.count(F.lit(1)).alias("n_snapshots"))
    return agg.select(
        "id", "first_at", "last_at", F.col("first.s").alias("first_stars"), F.col("last.s").alias("last_stars"),
        (F.col("last.s") - F.col("first.s")).alias("star_gain"), "n_snapshots")


def star_gains(repos: DataFrame, window_days: int = presets.TRENDING_WINDOW_DAYS) -> DataFrame:
    """Per repository: star gain over the final window of the table.

    ref is the latest ingested_at of the table (a scalar subquery). now_stars is
    the highest count at a repository's latest snapshot time; then_stars the
    highest at its latest snapshot time not after ref - window. Repositories
    without such a snapshot are left out. full_name and language come from a
    row at the latest snapshot time.
    """
    ref = repos.agg(F.max("ingested_at")).scalar()
    cutoff = ref - F.expr(f"INTERVAL {int(window_days)} DAYS")
    rows = _with_id(repos).filter(F.col("stargazers_count").isNotNull())
    t = F.unix_micros("ingested_at")
    now = F.struct(t.alias("t"), F.col("stargazers_count").alias("s"), F.col("full_name").alias("name"),
                   F.col("language").alias("language"))
    agg = rows.groupBy("id").agg(
        F.max(now).alias("now"),
        F.max(F.when(F.col("ingested_at") <= cutoff,
                     F.struct(t.alias("t"), F.col("stargazers_count").alias("s")))).alias("then"),
    ).filter(F.col("then").isNotNull())
    return agg.select("id", F.col("now.name").alias("full_name"), F.col("now.language").alias("language"),
                      (F.col("now.s") - F.col("then.s")).alias("star_gain"), F.col("now.s").alias("now_stars"))


def trending_repos(repos: DataFrame, n: int = presets.TRENDING_REPOS_N,
                   window_days: int = presets.TRENDING_WINDOW_DAYS) -> DataFrame:
    """The n repositories with the largest star gain over the final window;
    ties by id."""
    order = [F.col("star_gain").desc(), F.col("id").asc()]
    return ranked_top(star_gains(repos, window_days), order, n).select(
        "rank", "id", "full_name", "star_gain", "now_stars")


def language_momentum(repos: DataFrame, window_days: int = presets.MOMENTUM_WINDOW_DAYS) -> DataFrame:
    """Star gain over the final window summed per programming language (the
    language of each repository's latest snapshot; NULL and '' are groups)."""
    return star_gains(repos, window_days).groupBy("language").agg(
        F.count(F.lit(1)).alias("n_repos"), F.sum("star_gain").alias("star_gain"),
        F.avg("star_gain").alias("avg_gain"))


def daily_repo_stars(repos: DataFrame) -> DataFrame:
    """Per id and UTC day with snapshots: highest star count and snapshot count."""
    return _with_id(repos).groupBy("id", utc_date(F.col("ingested_at")).alias("day")).agg(
        F.max("stargazers_count").alias("max_stars"), F.count(F.lit(1)).alias("n_snapshots"))


def language_counts(repos: DataFrame) -> DataFrame:
    """Distinct repositories and snapshot rows per language (NULL and '' are groups)."""
    nonempty = F.when(F.col("id") != "", F.col("id"))
    return repos.groupBy("language").agg(
        F.count_distinct(nonempty).alias("n_repos"), F.count(F.lit(1)).alias("n_rows"))


def repo_topic_counts(repos: DataFrame) -> DataFrame:
    """Distinct repositories per lower-cased topic label."""
    topics = repos.select("id", F.explode("topics").alias("topic")).withColumn("topic", F.lower("topic")).filter(
        F.col("topic").isNotNull() & (F.col("topic") != ""))
    return topics.groupBy("topic").agg(
        F.count_distinct(F.when(F.col("id") != "", F.col("id"))).alias("n_repos"))
