"""Multi-label topic tagging and the topic reports built on it.

A document carries a topic when any of the topic's keywords occurs in its
analysis text as a whole word or phrase. Flags are plain `rlike` predicates, so
tagging is a projection in the scan's stage with no shuffle.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from research_signals import presets
from research_signals.functions.text import analysis_text, matches_whole_word
from research_signals.functions.timestamps import utc_week_monday


def flag_name(topic: str) -> str:
    return f"is_{topic}"


def add_analysis_text(docs: DataFrame) -> DataFrame:
    return docs.withColumn("analysis_text", analysis_text())


def topic_flag_columns(text: Column, taxonomy: dict[str, list[str]] | None = None) -> dict[str, Column]:
    taxonomy = taxonomy or presets.TOPIC_KEYWORDS
    return {flag_name(t): F.coalesce(matches_whole_word(text, kws), F.lit(False))
            for t, kws in taxonomy.items()}


def add_topic_flags(docs: DataFrame, taxonomy: dict[str, list[str]] | None = None) -> DataFrame:
    """Add one boolean `is_<topic>` per topic over `analysis_text`; never NULL."""
    return docs.withColumns(topic_flag_columns(F.col("analysis_text"), taxonomy))


def topic_tags_column(taxonomy: dict[str, list[str]] | None = None) -> Column:
    taxonomy = taxonomy or presets.TOPIC_KEYWORDS
    return F.array_compact(F.array(*[F.when(F.col(flag_name(t)), F.lit(t)) for t in taxonomy]))


def add_topic_tags(docs: DataFrame, taxonomy: dict[str, list[str]] | None = None) -> DataFrame:
    """Add `topic_tags`: names of the true flags in taxonomy order, [] for none."""
    return docs.withColumn("topic_tags", topic_tags_column(taxonomy))


def tag_documents(docs: DataFrame, taxonomy: dict[str, list[str]] | None = None) -> DataFrame:
    """Every row kept, plus analysis_text, one flag per topic and topic_tags."""
    return add_topic_tags(add_topic_flags(add_analysis_text(docs), taxonomy), taxonomy)


def topic_long(docs: DataFrame, keep: list[str], taxonomy: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per (document row, topic it carries), with the `keep` columns."""
    taxonomy = taxonomy or presets.TOPIC_KEYWORDS
    needed = list(dict.fromkeys([*keep, "title", "body_text", "source"]))
    tagged = tag_documents(docs.select(*needed), taxonomy)
    return tagged.select(*keep, F.explode("topic_tags").alias("topic"))


def all_topics_long(docs: DataFrame, keep: list[str], taxonomy: dict[str, list[str]]) -> DataFrame:
    """One row per (document row, topic) for every topic, with the flag value."""
    needed = list(dict.fromkeys([*keep, "title", "body_text", "source"]))
    flagged = add_topic_flags(add_analysis_text(docs.select(*needed)), taxonomy)
    pairs = F.array(*[F.struct(F.lit(t).alias("topic"), F.col(flag_name(t)).alias("flag")) for t in taxonomy])
    return flagged.select(*keep, F.explode(pairs).alias("p")).select(*keep, "p.topic", "p.flag")


def topic_counts_by_source(docs: DataFrame, taxonomy: dict[str, list[str]] | None = None) -> DataFrame:
    """Rows and distinct doc_ids per (source, topic), zeros included.

    Every row contributes one (source, topic, flag) row per topic, so each
    source present gets all topics without a join. One aggregate: the
    conditional count combines map-side, and the distinct count is planned as
    an aggregate on (source, topic, doc_id) first, so no task holds a whole
    topic.
    """
    taxonomy = taxonomy or presets.TOPIC_KEYWORDS
    long = all_topics_long(docs, ["source", "doc_id"], taxonomy)
    return long.groupBy("source", "topic").agg(
        F.count_if("flag").alias("n_rows"),
        F.count_distinct(F.when(F.col("flag"), F.col("doc_id"))).alias("n_docs"))


def topic_cooccurrence(docs: DataFrame, taxonomy: dict[str, list[str]] | None = None) -> DataFrame:
    """Rows carrying both topics of each topic pair, and rows carrying all topics."""
    taxonomy = taxonomy or presets.TOPIC_KEYWORDS
    topics = list(taxonomy)
    flags = tag_documents(docs.select("title", "body_text", "source"), taxonomy)
    pairs = list(combinations(topics, 2))
    all_flags = F.lit(True)
    for t in topics:
        all_flags = all_flags & F.col(flag_name(t))
    aggs = [F.count_if(F.col(flag_name(a)) & F.col(flag_name(b))).alias(f"p{i}")
            for i, (a, b) in enumerate(pairs)]
    aggs.append(F.count_if(all_flags).alias("all"))
    totals = flags.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(a).alias("topic_a"), F.lit(b).alias("topic_b"), F.col(f"p{i}").alias("n_rows"))
        for i, (a, b) in enumerate(pairs)
    ])).alias("r")
    return totals.select(rows, F.col("all").alias("n_all_three")).select(
        "r.topic_a", "r.topic_b", "r.n_rows", "n_all_three")


def weekly_topic_trend(docs: DataFrame, taxonomy: dict[str, list[str]] | None = None) -> DataFrame:
    """Distinct doc_ids per (Monday of the publication week, topic), n_docs > 0."""
    dated = docs.filter(F.col("published_at").isNotNull())
    long = topic_long(dated, ["doc_id", "published_at"], taxonomy)
    return (long.select(utc_week_monday(F.col("published_at")).alias("week_start"), "topic", "doc_id")
            .groupBy("week_start", "topic").agg(F.count_distinct("doc_id").alias("n_docs")))


def topic_momentum(docs: DataFrame, window_days: int = presets.MOMENTUM_WINDOW_DAYS,
                   taxonomy: dict[str, list[str]] | None = None) -> DataFrame:
    """Distinct flagged doc_ids in the latest window against the window before.

    ref is the latest published_at; recent is (ref - w, ref], prior is
    (ref - 2w, ref - w]. growth = (recent - prior) / prior, NULL when prior is 0.
    The reference time is a scalar subquery, computed once and inlined into
    the filter. One global aggregate of conditional distinct counts gives one
    row, which is unpacked into one row per topic, so every topic appears.
    """
    taxonomy = taxonomy or presets.TOPIC_KEYWORDS
    ref = docs.agg(F.max("published_at")).scalar()
    w = F.expr(f"INTERVAL {int(window_days)} DAYS")
    ts = F.col("published_at")
    recent = (ts > ref - w) & (ts <= ref)
    prior = (ts > ref - w - w) & (ts <= ref - w)
    dated = docs.filter(ts.isNotNull())
    flagged = add_topic_flags(add_analysis_text(dated.select("doc_id", "published_at", "title", "body_text",
                                                               "source")), taxonomy)
    windowed = flagged.filter(recent | prior).select("doc_id", recent.alias("recent"), prior.alias("prior"),
                                                     *[flag_name(t) for t in taxonomy])
    aggs = []
    for i, t in enumerate(taxonomy):
        f = F.col(flag_name(t))
        aggs.append(F.count_distinct(F.when(f & F.col("recent"), F.col("doc_id"))).alias(f"r{i}"))
        aggs.append(F.count_distinct(F.when(f & F.col("prior"), F.col("doc_id"))).alias(f"p{i}"))
    totals = windowed.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(t).alias("topic"), F.col(f"r{i}").alias("recent_docs"), F.col(f"p{i}").alias("prior_docs"))
        for i, t in enumerate(taxonomy)])).alias("x")
    out = totals.select(rows).select("x.topic", "x.recent_docs", "x.prior_docs")
    growth = F.when(F.col("prior_docs") == 0, F.lit(None).cast("double")).otherwise(
        (F.col("recent_docs") - F.col("prior_docs")).cast("double") / F.col("prior_docs"))
    return out.withColumn("growth", growth)
