"""Trend insights checked against a brute-force recomputation in Python."""

import collections
import datetime as dt
import math

import pytest
import regex

from research_signals import jobs
from research_signals.operators import insights

WORDS = regex.compile(r"[^\p{L}\p{Nd}]+")


def _windows(ts, ref, days):
    w = dt.timedelta(days=days)
    return ref - w < ts <= ref, ref - 2 * w < ts <= ref - w


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_emerging_terms_brute_force(spark, request, where):
    base = request.getfixturevalue(where)
    days = insights.EMERGING_WINDOW_DAYS
    docs = spark.read.parquet(f"{base}/doc_snapshots.parquet").collect()
    repos = spark.read.parquet(f"{base}/repo_records.parquet").collect()
    recent, prior = collections.defaultdict(set), collections.defaultdict(set)
    ref = max(d.published_at for d in docs if d.published_at)
    for d in docs:
        if d.published_at is None:
            continue
        r, p = _windows(d.published_at, ref, days)
        if not (r or p) or d.title is None:
            continue
        for term in {t for t in WORDS.split(d.title.lower()) if t}:
            (recent if r else prior)[term].add(d.doc_id)
    ref_r = max(x.created_at_ts for x in repos if x.created_at_ts)
    for x in repos:
        if not x.id or x.created_at_ts is None:
            continue
        r, p = _windows(x.created_at_ts, ref_r, days)
        if not (r or p):
            continue
        for term in {t.lower() for t in (x.topics or []) if t}:
            (recent if r else prior)[term].add("github:" + x.id)
    n_recent, n_prior = (len(set().union(*x.values())) for x in (recent, prior))
    want = {}
    for term in set(recent) | set(prior):
        r, p = len(recent[term]), len(prior[term])
        share = (r + p) / (n_recent + n_prior)
        evidence = 2 * sum(n * math.log(n / (share * of)) for n, of in ((r, n_recent), (p, n_prior)) if n)
        lift = (r + 1) / (n_recent + 1) * (n_prior + 1) / (p + 1)
        if lift > 1 and evidence >= insights.LEAST_EVIDENCE:
            want[term] = (r, p, pytest.approx(lift), pytest.approx(evidence))
    got = {r.term: tuple(r)[1:] for r in jobs.emerging_terms(spark, base).collect()}
    assert len(got) == min(50, len(want)) and all(want[t] == row for t, row in got.items())


def _titles_with_a_rising_word(spark):
    """Documents made up for the test: "sparse" rises, "of" and "the" are steady, "old" falls, and
    every title has a word of its own."""
    rows = []
    for i in range(600):
        recent = i % 3 > 0  # there are twice as many recent documents
        words = ["the evaluation benchmark of", f"word{i}"] + ["sparse"] * (i % 9 in (1, 2, 4) or i == 0)
        rows.append((f"d{i}", " ".join(words + ["old"] * (not recent)), dt.datetime(2025, 6, 20 if recent else 1)))
    return spark.createDataFrame(rows, "doc_id string, title string, published_at timestamp").selectExpr(
        "*", "'' as body_text", "'arxiv' as source")


def test_only_rising_terms_are_told(spark):
    docs = _titles_with_a_rising_word(spark)
    repos = spark.createDataFrame([], "id string, topics array<string>, created_at_ts timestamp")
    assert [r.term for r in insights.emerging_terms(docs, repos, window_days=14).collect()] == ["sparse"]
    brief = {r.topic: r for r in insights.research_brief(docs, window_days=14).collect()}
    assert brief["llm_eval"].leading_terms == ["sparse"]
    assert "none stands out" in brief["agents"].brief


def test_research_brief_is_grounded(spark, sf001):
    brief = {r.topic: r for r in jobs.research_brief(spark, sf001).collect()}
    momentum = {r.topic: r for r in jobs.topic_momentum(spark, sf001).collect()}
    assert set(brief) == set(momentum) == {"llm_eval", "ai_safety", "agents"}
    flags = {(r.doc_id, t) for r in jobs.topic_flags(spark, sf001).collect()
             for t in ("llm_eval", "ai_safety", "agents") if r[f"is_{t}"]}
    docs = spark.read.parquet(f"{sf001}/doc_snapshots.parquet").collect()
    ref = max(d.published_at for d in docs if d.published_at)
    recent_ids = {d.doc_id for d in docs if d.published_at and _windows(d.published_at, ref, 28)[0]}
    for topic, b in brief.items():
        m = momentum[topic]
        assert (b.recent_docs, b.prior_docs, b.growth) == (m.recent_docs, m.prior_docs, m.growth)
        cited = b.cited_doc_ids or []
        assert len(cited) == min(5, b.recent_docs)
        for doc_id in cited:
            assert doc_id in recent_ids and (doc_id, topic) in flags
            assert doc_id in b.brief
        assert len(b.leading_terms or []) <= 5
        assert b.brief.startswith(f"{topic}: {b.recent_docs} documents")


def _made_up_papers(spark):
    """Paper rows made up for the test; "benchmark" marks the evaluation topic."""
    rows = [
        ("http://x/abs/1v1", "A benchmark", None, ["Ann", " Bob "], ["c1", "c1", "", None]),
        ("http://x/abs/1v2", "Plain", "", ["Ann", "Zoe"], ["c1", "c2"]),
        ("http://x/abs/2v1", "Plain", "a benchmark", ["Bob", "Cid"], ["c1"]),
        ("http://x/abs/2v1", "Plain", "a benchmark", ["Bob", "Cid"], ["c1"]),
        ("", "benchmark", None, ["Dan", "Eve", ""], ["c3"]),
        ("http://x/abs/3", "benchmark", None, None, None),
        ("http://x/abs/4", "benchmark", None, ["Flo"], []),
    ]
    return spark.createDataFrame([(*r, "arxiv") for r in rows], "id string, title string, abstract string, "
                                 "authors array<string>, categories array<string>, source string")


def test_category_topic_matrix(spark):
    rows = insights.category_topic_matrix(_made_up_papers(spark)).collect()
    got = {(r.category, r.topic): (r.n_papers, r.category_papers, r.share) for r in rows}
    assert len(rows) == len(got) == 6
    assert got["c1", "llm_eval"] == (2, 2, 1.0)
    assert got["c2", "llm_eval"] == (0, 1, 0.0)
    assert got["c1", "agents"] == (0, 2, 0.0)


def test_topic_author_network(spark):
    papers = _made_up_papers(spark)
    rows = {tuple(r) for r in insights.topic_author_network(papers).collect()}
    assert rows == {
        ("llm_eval", "Ann", "Ann", 3, 2), ("llm_eval", "Bob", "Ann", 3, 2), ("llm_eval", "Cid", "Ann", 3, 2),
        ("llm_eval", "Dan", "Dan", 2, 0), ("llm_eval", "Eve", "Dan", 2, 0), ("llm_eval", "Flo", "Flo", 1, 1)}
    assert insights.topic_author_network(papers.limit(0)).count() == 0
