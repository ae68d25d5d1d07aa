"""Author reports: paper counts, rankings, co-authorship and newcomers.

An author is an element of a paper row's author list with outer Unicode white
space removed; '' and NULL are not authors. Case and accents matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from research_signals import presets
from research_signals.functions.text import strip_unicode
from research_signals.functions.timestamps import utc_month
from research_signals.operators.graph import connected_components
from research_signals.operators.papers import with_paper_keys
from research_signals.operators.ranking import ranked_top
from research_signals.workspace import shared_dir

STEP_SHARE = 0.85  # of an author's standing, what passes to co-authors


def clean_authors(authors_col="authors"):
    """The row's distinct authors: stripped, without '' and NULL."""
    stripped = F.transform(F.col(authors_col), lambda a: strip_unicode(a))
    return F.array_distinct(F.filter(stripped, lambda a: a.isNotNull() & (a != "")))


def author_rows(papers: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (paper row, author) with the `keep` columns."""
    return papers.select(*keep, F.explode(clean_authors()).alias("author"))


def author_paper_counts(papers: DataFrame) -> DataFrame:
    """Distinct papers (base ids) per author and the author's first ingestion time."""
    rows = author_rows(with_paper_keys(papers), ["base_id", "ingested_at"])
    return rows.groupBy("author").agg(
        F.count_distinct("base_id").alias("n_papers"), F.min("ingested_at").alias("first_seen"))


def top_authors(papers: DataFrame, n: int = presets.TOP_AUTHORS_N) -> DataFrame:
    """The n authors with the most distinct papers; ties by author name."""
    counts = author_paper_counts(papers)
    order = [F.col("n_papers").desc(), F.col("author").asc()]
    return ranked_top(counts, order, n).select("rank", "author", "n_papers")


def coauthor_pairs(papers: DataFrame, min_papers: int = 2) -> DataFrame:
    """Author pairs with the number of distinct papers they share, kept from
    `min_papers` shared papers.

    Rows are first reduced to distinct (paper, author list), so a paper that
    recurs in many runs yields its pairs once. An author on fewer than
    `min_papers` distinct papers cannot be in any kept pair, so such authors
    are removed from the lists before pairs are formed (an exact pruning: the
    result is unchanged, the pair volume shrinks). Pairs come from each
    paper's own author list; there is no join between papers.
    """
    lists = with_paper_keys(papers).select("base_id", F.array_sort(clean_authors()).alias("a"))
    lists = lists.filter(F.size("a") >= 2).dropDuplicates(["base_id", "a"])
    member = lists.select("base_id", "a", F.explode("a").alias("author"))
    prolific = member.select("author", "base_id").distinct().groupBy("author").agg(
        F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_papers).select("author")
    kept = member.join(prolific, "author", "left_semi").groupBy("base_id", "a").agg(
        F.array_sort(F.collect_list("author")).alias("k")).filter(F.size("k") >= 2)
    firsts = kept.select("base_id", "k", F.explode("k").alias("author_a"))
    pairs = firsts.select("base_id", "author_a", F.explode("k").alias("author_b"))
    per_pair = pairs.filter("author_a < author_b").distinct()
    return per_pair.groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("n_papers")).filter(
        F.col("n_papers") >= min_papers)


def new_authors_by_month(papers: DataFrame) -> DataFrame:
    """Authors seen for the first time, per month of their first ingestion."""
    first = author_rows(papers, ["ingested_at"]).groupBy("author").agg(
        F.min("ingested_at").alias("first_at"))
    return first.groupBy(utc_month(F.col("first_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_new_authors"))


def author_clusters(papers: DataFrame) -> DataFrame:
    """Collaboration clusters: connected components of the co-authorship graph.

    Every paper row links its authors. Instead of linking every pair, each
    author is linked to the row's smallest author name, which connects the
    same authors with one edge per author. cluster is the smallest author name
    of the component; cluster_size the number of authors in it.
    """
    lists = papers.select(clean_authors().alias("a")).filter(F.size("a") >= 1)
    nodes = lists.select(F.explode("a").alias("node"))
    edges = lists.filter(F.size("a") >= 2).select(
        F.explode("a").alias("a"), F.array_min("a").alias("b"))
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("author"), F.col("component").alias("cluster"), "cluster_size")


def _joint_papers(papers: DataFrame) -> DataFrame:
    """(author, coauthor, n_papers): the distinct papers of every two authors, in both directions."""
    lists = with_paper_keys(papers).select("base_id", F.array_sort(clean_authors()).alias("a"))
    lists = lists.filter(F.size("a") >= 2).distinct()
    firsts = lists.select("base_id", "a", F.explode("a").alias("author"))
    pairs = firsts.select("base_id", "author", F.explode("a").alias("coauthor")).filter("author <> coauthor")
    return pairs.distinct().groupBy("author", "coauthor").agg(F.count("*").alias("n_papers"))


def influential_authors(papers: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """(author, n_coauthors, score): authors by their standing in the co-authorship network.

    score = 0.15 + 0.85 * what co-authors pass on; each passes on its own score, shared out by the
    number of joint papers. Scores average 1 in every group of connected authors, and an author
    without co-authors has 1. Every score is within `tolerance` of the exact one, relatively.

    The equations are solved by Chebyshev's semi-iterative method, which needs about a third of the
    steps of plain repetition. If one more step would change no score by more than 0.15 * tolerance,
    all are within the tolerance: the same sum that turns 0.15 per author into the scores turns
    these changes into the errors.
    """
    shared_dir(papers.sparkSession)
    everyone = author_rows(with_paper_keys(papers), []).distinct()
    joint = _joint_papers(papers).checkpoint()
    totals = joint.groupBy("author").agg(F.sum("n_papers").alias("total"), F.count("*").alias("n_coauthors")).checkpoint()
    shares = joint.join(totals.select(F.col("author").alias("coauthor"), "total"), "coauthor").select(
        "author", "coauthor", (STEP_SHARE * F.col("n_papers") / F.col("total")).alias("share")).checkpoint()

    scores = totals.select("author", F.lit(1.0).alias("score"), F.lit(1.0).alias("last"))
    weight, ahead = 1.0, STEP_SHARE ** 2 / 2
    while True:
        passed = shares.join(scores.select(F.col("author").alias("coauthor"), "score"), "coauthor").groupBy(
            "author").agg((F.sum(F.col("share") * F.col("score")) + (1 - STEP_SHARE)).alias("next"))
        stepped = scores.join(passed, "author").select(
            "author", (F.col("last") + weight * (F.col("next") - F.col("last"))).alias("score"),
            F.col("score").alias("last"), F.abs(F.col("next") - F.col("score")).alias("change")).checkpoint()
        change = stepped.agg(F.max("change")).first()[0]
        if change is None or change <= (1 - STEP_SHARE) * tolerance:
            break
        scores = stepped.drop("change")
        weight = 1 / (1 - ahead)
        ahead = STEP_SHARE ** 2 * weight / 4
    found = stepped.select("author", F.col("last").alias("score")).join(totals.select("author", "n_coauthors"), "author")
    return everyone.join(found, "author", "left").select(
        "author", F.coalesce("n_coauthors", F.lit(0).cast("long")).alias("n_coauthors"),
        F.coalesce("score", F.lit(1.0)).alias("score"))
