"""Trend insights: emerging terms and the research brief.

Both compare a recent window of documents with the window before it and keep
only bounded outputs (top-k lists), computed with partial top-k aggregation so
that no topic or term is gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from research_signals import presets
from research_signals.functions.ids import paper_base_id, paper_source_id
from research_signals.functions.timestamps import utc_month
from research_signals.workspace import shared_dir
from research_signals.operators.authors import clean_authors
from research_signals.operators.graph import connected_components
from research_signals.operators.papers import with_paper_keys
from research_signals.operators.topics import (
    all_topics_long,
    add_analysis_text,
    add_topic_flags,
    add_topic_tags,
    flag_name,
    tag_documents,
    topic_momentum,
)

# Log-likelihood ratio from which a term's growth counts; chance exceeds it once in a hundred terms.
LEAST_EVIDENCE = 6.63
# Emerging terms compare half-years: publication is sparse at the recent end,
# so shorter windows hold too few documents per term to rank.
EMERGING_WINDOW_DAYS = 182


def _window_flags(ts, ref, days: int):
    w = F.expr(f"INTERVAL {int(days)} DAYS")
    return ((ts > ref - w) & (ts <= ref)), ((ts > ref - w - w) & (ts <= ref - w))


def _rising(terms: DataFrame, item: str) -> DataFrame:
    """(term, recent_count, prior_count, lift, evidence) for the terms that rise: distinct items
    in both windows of rows (`item`, recent, term), how many times its share of the items grew,
    and the log-likelihood ratio of that growth.

    The ratio weighs growth by support, so a few chance mentions and the steady words of any text
    stay below LEAST_EVIDENCE, and a term that only keeps up with the number of items has none.
    """
    count = lambda kept: F.count_distinct(F.when(kept, F.col(item))).cast("double")
    recent, prior = F.col("recent"), ~F.col("recent")
    n_recent, n_prior = terms.agg(count(recent)).scalar(), terms.agg(count(prior)).scalar()
    counted = terms.groupBy("term").agg(count(recent).alias("r"), count(prior).alias("p")).withColumns(
        {"n_recent": n_recent, "n_prior": n_prior})
    expected = (F.col("r") + F.col("p")) / (F.col("n_recent") + F.col("n_prior"))
    part = lambda n, of: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (expected * F.col(of)))).otherwise(0.0)
    return counted.select(
        "term", F.col("r").cast("long").alias("recent_count"), F.col("p").cast("long").alias("prior_count"),
        (((F.col("r") + 1) / (F.col("n_recent") + 1)) / ((F.col("p") + 1) / (F.col("n_prior") + 1))).alias("lift"),
        (2 * (part("r", "n_recent") + part("p", "n_prior"))).alias("evidence"),
    ).filter((F.col("lift") > 1) & (F.col("evidence") >= LEAST_EVIDENCE))


def emerging_terms(docs: DataFrame, repos: DataFrame, n: int = presets.TOP_TERMS_N,
                   window_days: int = EMERGING_WINDOW_DAYS) -> DataFrame:
    """Terms gaining momentum across papers and repositories.

    Terms are title words of documents (runs of letters and digits of any
    length) dated by published_at, and repository topics dated by the
    repository's creation time. For each term: distinct items mentioning it
    in the latest window and in the window before, the growth of its share of
    all items (lift), and the evidence for that growth. Returns the n terms with
    the most evidence, ties by term; steady and falling terms are left out.
    """
    ref_docs = docs.agg(F.max("published_at")).scalar()
    recent, prior = _window_flags(F.col("published_at"), ref_docs, window_days)
    words = F.split(F.lower(F.col("title")), r"[^\p{L}\p{Nd}]+")
    doc_terms = docs.filter(recent | prior).select(
        F.col("doc_id").alias("item"), recent.alias("recent"),
        F.explode(F.array_distinct(words)).alias("term")).filter(F.col("term") != "")
    ref_repos = repos.agg(F.max("created_at_ts")).scalar()
    r_recent, r_prior = _window_flags(F.col("created_at_ts"), ref_repos, window_days)
    repo_terms = repos.filter((F.col("id") != "") & (r_recent | r_prior)).select(
        F.concat(F.lit("github:"), F.col("id")).alias("item"), r_recent.alias("recent"),
        F.explode(F.array_distinct(F.transform("topics", lambda t: F.lower(t)))).alias("term")
    ).filter(F.col("term").isNotNull() & (F.col("term") != ""))
    both = doc_terms.unionByName(repo_terms)
    return _rising(both, "item").orderBy(F.col("evidence").desc(), F.col("term")).limit(n)


def research_brief(docs: DataFrame, window_days: int = presets.MOMENTUM_WINDOW_DAYS,
                   n_terms: int = 5, n_citations: int = 5) -> DataFrame:
    """A grounded brief per topic (evaluation, safety, agents).

    For each topic: recent and prior distinct documents and growth (as in
    topic_momentum), the title terms that rise among the flagged documents
    (strongest evidence first; none if all are steady),
    and the documents cited: the most recent flagged documents of the window.
    `brief` is a sentence assembled from these figures; every claim in it is
    backed by the cited doc_ids.
    """
    taxonomy = presets.TOPIC_KEYWORDS
    momentum = topic_momentum(docs, window_days, taxonomy)
    ref = docs.agg(F.max("published_at")).scalar()
    recent, prior = _window_flags(F.col("published_at"), ref, window_days)
    # The tagged documents of both windows  feed six small top-k jobs; they are computed
    # once and kept in the checkpoint folder (a reliable lineage cut).
    shared_dir(docs.sparkSession)
    tagged = tag_documents(docs.filter(recent | prior).select("doc_id", "title", "body_text", "source", "published_at"))
    tagged = tagged.select("doc_id", "title", "published_at", recent.alias("recent"), *[flag_name(t) for t in taxonomy]).checkpoint()
    words = F.split(F.lower(F.col("title")), r"[^\p{L}\p{Nd}]+")
    parts = []
    for t in taxonomy:
        flagged = tagged.filter(F.col(flag_name(t)))
        cites = flagged.filter("recent").select("doc_id", "published_at").dropDuplicates(["doc_id"]).orderBy(
            F.col("published_at").desc(), F.col("doc_id")).limit(n_citations)
        terms = flagged.select("doc_id", "recent", F.explode(F.array_distinct(words)).alias("term")).filter("term <> ''")
        terms = _rising(terms, "doc_id").orderBy(F.col("evidence").desc(), F.col("term")).limit(n_terms)
        cited = cites.agg(F.collect_list(F.struct(F.unix_micros("published_at").alias("t"), "doc_id")).alias("c"))
        cited = cited.select(F.lit(t).alias("topic"),
                             F.transform(F.sort_array("c", asc=False), lambda x: x["doc_id"]).alias("cited_doc_ids"))
        leading = terms.agg(F.collect_list(F.struct("evidence", "term")).alias("c"))
        leading = leading.select(F.lit(t).alias("topic"),
                                 F.transform(F.sort_array("c", asc=False), lambda x: x["term"]).alias("leading_terms"))
        parts.append(cited.join(leading, "topic"))
    briefs = parts[0]
    for p in parts[1:]:
        briefs = briefs.unionByName(p)
    out = momentum.join(briefs, "topic", "left")
    growth_text = F.when(F.col("growth").isNull(), F.lit("no earlier documents to compare")).otherwise(
        F.format_string("%+.0f%% against the previous %d days", F.col("growth") * 100, F.lit(window_days)))
    brief = F.format_string(
        "%s: %d documents in the last %d days (%s); leading terms: %s; see %s.",
        F.col("topic"), F.col("recent_docs"), F.lit(window_days), growth_text,
        F.when(F.size("leading_terms") > 0, F.array_join("leading_terms", ", ")).otherwise("none stands out"),
        F.array_join(F.coalesce("cited_doc_ids", F.array().cast("array<string>")), ", "))
    return out.select("topic", "recent_docs", "prior_docs", "growth", "leading_terms", "cited_doc_ids",
                      brief.alias("brief"))


def topic_share_monthly(docs: DataFrame, taxonomy: dict[str, list[str]] | None = None) -> DataFrame:
    """Per publication month and topic: distinct documents carrying the topic,
    distinct documents of the month, and the share, to show when a topic took
    off. Months with documents appear for every topic, zeros included."""
    taxonomy = taxonomy or presets.TOPIC_KEYWORDS
    dated = docs.filter(F.col("published_at").isNotNull()).withColumn(
        "month", utc_month(F.col("published_at")))
    long = all_topics_long(dated, ["month", "doc_id"], taxonomy)
    out = long.groupBy("month", "topic").agg(
        F.count_distinct(F.when(F.col("flag"), F.col("doc_id"))).alias("n_docs"),
        F.count_distinct("doc_id").alias("n_all_docs"))
    return out.withColumn("share", F.col("n_docs").cast("double") / F.col("n_all_docs"))


def author_topic_profile(papers: DataFrame, taxonomy: dict[str, list[str]] | None = None) -> DataFrame:
    """Per author and topic: distinct papers (base ids) of the author carrying
    the topic and their share of the author's distinct papers, to find
    specialists. Topics are tagged from each paper row's title, abstract and
    source; only pairs with at least one paper appear."""
    taxonomy = taxonomy or presets.TOPIC_KEYWORDS
    keyed = with_paper_keys(papers).select(
        "base_id", "authors", "title", F.col("abstract").alias("body_text"), "source")
    tagged = add_topic_tags(add_topic_flags(add_analysis_text(keyed), taxonomy), taxonomy)
    rows = tagged.select("base_id", "topic_tags", F.explode(clean_authors()).alias("author"))
    totals = rows.groupBy("author").agg(F.count_distinct("base_id").alias("n_total"))
    per_topic = rows.select("author", "base_id", F.explode("topic_tags").alias("topic")).groupBy(
        "author", "topic").agg(F.count_distinct("base_id").alias("n_papers"))
    return per_topic.join(totals, "author").select(
        "author", "topic", "n_papers", (F.col("n_papers").cast("double") / F.col("n_total")).alias("share"))


def _tagged_papers(papers: DataFrame, keep: dict, taxonomy: dict[str, list[str]]) -> DataFrame:
    """Paper rows with the `keep` columns, base_id (NULL without a paper id) and their topics,
    tagged from title, abstract and source."""
    base_id = F.nullif(paper_base_id(paper_source_id(F.col("id"))), F.lit(""))
    rows = papers.select(*[c.alias(name) for name, c in keep.items()], base_id.alias("base_id"),
                         "title", F.col("abstract").alias("body_text"), "source")
    return add_topic_tags(add_topic_flags(add_analysis_text(rows), taxonomy), taxonomy)


def category_topic_matrix(papers: DataFrame, taxonomy: dict[str, list[str]] | None = None) -> DataFrame:
    """Per category and topic: distinct papers (base ids) with a row that has both, the
    category's distinct papers, and the share. Zeros are included; papers without an id,
    and NULL and '' categories, are left out.

    Flags are combined per (category, paper) before papers are counted, so a large category
    is spread over its papers.
    """
    taxonomy = taxonomy or presets.TOPIC_KEYWORDS
    flags = [flag_name(t) for t in taxonomy]
    rows = _tagged_papers(papers, {"categories": F.col("categories")}, taxonomy).filter("base_id is not null")
    per_paper = rows.select("base_id", *flags, F.explode("categories").alias("category")).filter(
        "category <> ''").groupBy("category", "base_id").agg(*[F.max(f).alias(f) for f in flags])
    totals = per_paper.groupBy("category").agg(
        F.count("*").alias("category_papers"), *[F.count_if(f).alias(f) for f in flags])
    topics = F.array(*[F.struct(F.lit(t).alias("topic"), F.col(flag_name(t)).alias("n")) for t in taxonomy])
    return totals.select("category", "category_papers", F.explode(topics).alias("t")).select(
        "category", "t.topic", F.col("t.n").alias("n_papers"), "category_papers",
        (F.col("t.n") / F.col("category_papers")).alias("share"))


def topic_author_network(papers: DataFrame, taxonomy: dict[str, list[str]] | None = None) -> DataFrame:
    """Per topic, the collaboration clusters among authors of paper rows that carry it.

    cluster is the smallest author name of the component, cluster_size its authors and
    cluster_papers its distinct papers; rows without a paper id link authors too. Each row
    links its authors to the smallest of them, and all topics are solved in one graph whose
    nodes are (topic, author).
    """
    taxonomy = taxonomy or presets.TOPIC_KEYWORDS
    shared_dir(papers.sparkSession)
    tagged = _tagged_papers(papers, {"a": clean_authors()}, taxonomy).filter(F.size("a") > 0)
    rows = tagged.select("base_id", "a", F.array_min("a").alias("first"), F.explode("topic_tags").alias("topic"))
    links = rows.select("topic", "first", F.explode("a").alias("author")).distinct()
    links = links.select(F.struct("topic", "author").alias("a"), F.struct("topic", F.col("first").alias("author")).alias("b"))
    members = connected_components(links.select(F.col("a").alias("node")), links).select(
        "node.topic", "node.author", F.col("component.author").alias("cluster")).checkpoint()
    sizes = members.groupBy("topic", "cluster").agg(F.count("*").alias("cluster_size"))
    # All authors of a row are in one cluster, so the first one stands for the row.
    papers_of = rows.select("topic", F.col("first").alias("author"), "base_id").distinct().join(
        members, ["topic", "author"]).groupBy("topic", "cluster").agg(
        F.count_distinct("base_id").alias("cluster_papers"))
    return members.join(sizes, ["topic", "cluster"]).join(papers_of, ["topic", "cluster"]).select(
        "topic", "author", "cluster", "cluster_size", "cluster_papers")
