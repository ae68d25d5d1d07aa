"""Mentions of papers, full-text search and document history against plain-Python versions, on
made-up rows and on the sample tables."""

import datetime as dt
import itertools
import math
import re
from collections import defaultdict

from research_signals import jobs
from research_signals.operators import history
from research_signals.tables import read_table

AT = dt.datetime(2025, 1, 1)


def plain(text):
    return re.sub(r"\s+", " ", text.lower()).strip()


def python_mentions(repos, readmes, papers):
    texts = [(r["id"], x, r["ingested_at"]) for r in repos for x in [r["description"], *(r["topics"] or [])]]
    texts += [(r["repo_id"], r["readme"], r["fetched_at"]) for r in readmes]
    names = {(re.sub(r"v\d+$", "", r["id"].split("abs/", 1)[1]), plain(r["title"])) for r in papers if "abs/" in r["id"]}
    found = {}
    for repo, text, at in {(r, plain(x), t) for r, x, t in texts if r and x is not None}:
        for base, title in names:
            by_id = base.lower() in text and bool(re.search(rf"(?<!\w){re.escape(base.lower())}(v\d+)?(?!\w)", text))
            by_title = title != "" and title in text and bool(re.search(rf"(?<!\w){re.escape(title)}(?!\w)", text))
            if by_id or by_title:
                old = found.get((repo, base), (False, False, at))
                found[repo, base] = (old[0] or by_id, old[1] or by_title, min(old[2], at))
    return found


def test_adoption_counts_each_repository_once(spark, odd_dir, sf0001):
    for folder in (sf0001, odd_dir):
        tables = [read_table(spark, folder, t).collect() for t in ("repo_records", "repo_readmes", "paper_records")]
        expected, papers = python_mentions(*tables), defaultdict(list)
        links = jobs.repo_paper_links(spark, folder).collect()
        assert {(r["repo_id"], r["base_id"]): (r["by_id"], r["by_title"]) for r in links} == {
            k: v[:2] for k, v in expected.items()}
        stars = {r["id"]: r["stargazers_count"] for r in jobs.repo_latest_snapshot(spark, folder).collect()}
        for (repo, base), (_, _, at) in expected.items():
            papers[base].append((at, stars.get(repo) or 0))
        got = {r["base_id"]: tuple(r)[1:] for r in jobs.paper_adoption(spark, folder).collect()}
        assert got == {b: (len(x), min(x)[0], sum(s for _, s in x)) for b, x in papers.items()}


def test_history_has_one_period_per_run_of_equal_states(spark, odd_dir, sf001):
    made_up = [("d", "A", 1), ("d", "A", 2), ("d", None, 3), ("d", "A", 4), ("d", "A", 4), ("d", "0", 4), ("e", None, 1),
               ("arxiv:", "A", 1)]
    rows = spark.createDataFrame([(d, t, None, ["x", None], "", AT + dt.timedelta(n)) for d, t, n in reversed(made_up)],
                                 "doc_id string, title string, body_text string, tags array<string>, language string, "
                                 "ingested_at timestamp")
    got = [(r["doc_id"], r["title"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["n_builds"])
           for r in history.document_history(rows).orderBy("doc_id", "valid_from").collect()]
    assert got == [("d", "A", 2, 4, 2), ("d", None, 4, 5, 1), ("d", "A", 5, None, 1), ("e", None, 2, None, 1)]
    assert {(r["doc_id"], r["title"]) for r in history.documents_at(
        history.document_history(rows), AT + dt.timedelta(3.5)).collect()} == {("d", None), ("e", None)}
    low = lambda x: (x is not None, x.encode() if isinstance(x, str) else [low(y) for y in x or []])
    for folder in (odd_dir, sf001):
        docs, expected = defaultdict(lambda: defaultdict(list)), []
        for r in read_table(spark, folder, "doc_snapshots").collect():
            docs[r["doc_id"]][r["ingested_at"]].append(tuple(r[c] for c in history.STATE))
        for doc, builds in docs.items():
            states = [(at, max(found, key=lambda s: [low(x) for x in s])) for at, found in sorted(builds.items())]
            runs = [(s, [at for at, _ in g]) for s, g in itertools.groupby(states, lambda x: x[1])] if doc != "arxiv:" else []
            ends = [times[0] for _, times in runs[1:]] + [None]
            expected += [(doc, times[0], end, *s, len(times)) for (s, times), end in zip(runs, ends, strict=True)]
        assert sorted(map(repr, map(tuple, jobs.document_history(spark, folder).collect()))) == sorted(map(repr, expected))
