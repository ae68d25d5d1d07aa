"""Jobs whose results leave some freedom (ties, sketches, graph labels) checked
against brute-force Python over the same rows."""

import collections
import datetime as dt
import re

import pytest

from research_signals import jobs
from tests.compare import norm

WHITESPACE = re.compile(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$")


def _rows(spark, base, table):
    return spark.read.parquet(f"{base}/{table}.parquet").collect()


def _authors(row):
    out = []
    for a in row.authors or []:
        if a is None:
            continue
        s = a.strip()
        if s:
            out.append(s)
    return out


def _source_id(pid):
    m = re.search(r"abs/(.+)", pid or "", re.S)
    return m.group(1) if m else ""


def _base_version(sid):
    m = re.search(r"v([0-9]+)$", sid)
    return (sid[: m.start()], int(m.group(1))) if m else (sid, 0)


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_author_clusters_are_components(spark, request, where):
    base = request.getfixturevalue(where)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in _rows(spark, base, "paper_records"):
        names = _authors(r)
        for a in names:
            parent.setdefault(a, a)
        for a in names[1:]:
            ra, rb = find(a), find(names[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for a in parent:
        groups[find(a)].append(a)
    want = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = {r.author: (r.cluster, r.cluster_size) for r in jobs.author_clusters(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_paper_latest_version(spark, request, where):
    base = request.getfixturevalue(where)
    per = collections.defaultdict(list)
    for r in _rows(spark, base, "paper_records"):
        sid = _source_id(r.id)
        if sid:
            b, v = _base_version(sid)
            per[b].append((v, r.ingested_at, r.id, r.title))
    got = {r.base_id: r for r in jobs.paper_latest_version(spark, base).collect()}
    assert set(got) == set(per)
    for b, rows in per.items():
        top = max((v, t) for v, t, _, _ in rows)
        allowed = {(i, ti) for v, t, i, ti in rows if (v, t) == top}
        g = got[b]
        assert (g.version, g.ingested_at.replace(tzinfo=None)) == (top[0], top[1].replace(tzinfo=None))
        assert (g.id, g.title) in allowed
        assert g.n_versions == len({v for v, *_ in rows})


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_newest_papers(spark, request, where):
    base = request.getfixturevalue(where)
    per = collections.defaultdict(list)
    for r in _rows(spark, base, "paper_records"):
        if r.id:
            per[r.id].append(r)
    ranked = []
    for pid, rows in per.items():
        pubs = [x.published_ts for x in rows if x.published_ts is not None]
        ranked.append((max(pubs) if pubs else None, pid, rows))
    ranked.sort(key=lambda x: (x[0] is None, -(x[0].timestamp()) if x[0] else 0, x[1].encode()))
    got = jobs.newest_papers(spark, base).orderBy("rank").collect()
    assert [g.rank for g in got] == list(range(1, len(got) + 1))
    assert len(got) == min(25, len(ranked))
    for g, (pub, pid, rows) in zip(got, ranked):
        assert g.id == pid
        last = max(x.ingested_at for x in rows)
        assert g.title in {x.title for x in rows if x.ingested_at == last}


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_repo_latest_snapshot(spark, request, where):
    base = request.getfixturevalue(where)
    per = collections.defaultdict(list)
    for r in _rows(spark, base, "repo_records"):
        if r.id:
            per[r.id].append(r)
    got = {r.id: r for r in jobs.repo_latest_snapshot(spark, base).collect()}
    assert set(got) == set(per)
    for rid, rows in per.items():
        t = max(x.ingested_at for x in rows)
        at = [x for x in rows if x.ingested_at == t]
        stars = [x.stargazers_count for x in at if x.stargazers_count is not None]
        best = max(stars) if stars else None
        cands = {(x.full_name, x.forks_count, x.language) for x in at if x.stargazers_count == best}
        g = got[rid]
        assert g.stargazers_count == best and g.n_snapshots == len(rows)
        assert (g.full_name, g.forks_count, g.language) in cands


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_recently_updated_and_trending(spark, request, where):
    base = request.getfixturevalue(where)
    rows = _rows(spark, base, "repo_records")
    per = collections.defaultdict(list)
    for r in rows:
        if r.id:
            per[r.id].append(r)
    order = []
    for rid, rs in per.items():
        ups = [x.updated_at_ts for x in rs if x.updated_at_ts is not None]
        order.append((max(ups) if ups else None, rid))
    order.sort(key=lambda x: (x[0] is None, -(x[0].timestamp()) if x[0] else 0, x[1].encode()))
    got = jobs.recently_updated_repos(spark, base).orderBy("rank").collect()
    assert [g.id for g in got] == [rid for _, rid in order[:30]]

    ref = max(r.ingested_at for r in rows)
    cutoff = ref - dt.timedelta(days=7)
    gains = []
    for rid, rs in per.items():
        rs = [x for x in rs if x.stargazers_count is not None]
        if not rs:
            continue
        tn = max(x.ingested_at for x in rs)
        then = [x for x in rs if x.ingested_at <= cutoff]
        if not then:
            continue
        tt = max(x.ingested_at for x in then)
        now_s = max(x.stargazers_count for x in rs if x.ingested_at == tn)
        then_s = max(x.stargazers_count for x in rs if x.ingested_at == tt)
        gains.append((-(now_s - then_s), rid.encode(), rid, now_s - then_s, now_s))
    gains.sort()
    got = jobs.trending_repos(spark, base).orderBy("rank").collect()
    assert [(g.id, g.star_gain, g.now_stars) for g in got] == [(x[2], x[3], x[4]) for x in gains[:20]]


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_sketches_within_bounds(spark, request, where):
    base = request.getfixturevalue(where)
    papers = _rows(spark, base, "paper_records")
    exact = collections.defaultdict(set)
    for r in papers:
        for c in r.categories or []:
            if c:
                exact[c].update(_authors(r))
    got = {r.category: r.approx_authors for r in jobs.approx_distinct_authors(spark, base).collect()}
    assert set(got) == set(exact)
    for c, est in got.items():
        assert abs(est - len(exact[c])) <= 0.05 * len(exact[c])

    repos = _rows(spark, base, "repo_records")
    daily = collections.defaultdict(set)
    for r in repos:
        ids = daily[r.ingested_at.astimezone(dt.timezone.utc).date()]
        if r.id:
            ids.add(r.id)
    got = {r.day: r.approx_repos for r in jobs.approx_distinct_repos_daily(spark, base).collect()}
    assert set(got) == set(daily)
    for d, est in got.items():
        assert abs(est - len(daily[d])) <= 0.05 * max(len(daily[d]), 1)

    by_lang = collections.defaultdict(list)
    for r in repos:
        if r.stargazers_count is not None:
            by_lang[r.language].append(r.stargazers_count)
    got = {r.language: r for r in jobs.star_percentiles_by_language(spark, base).collect()}
    assert set(got) == set(by_lang)
    for lang, vals in by_lang.items():
        vals.sort()
        n = len(vals)
        g = got[lang]
        assert g.n_rows == n
        for p, v in ((0.5, g.p50), (0.9, g.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(0.01 * n, 1)


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_top_title_terms(spark, request, where):
    base = request.getfixturevalue(where)
    counts = collections.Counter()
    for r in _rows(spark, base, "doc_snapshots"):
        if r.title is not None:
            counts.update(t for t in re.split(r"[^\w]|_", r.title.lower()) if t)
    got = {r.term: r.approx_count for r in jobs.approx_top_title_terms(spark, base).collect()}
    n = sum(counts.values())
    assert len(got) == min(50, len(counts))
    for term, c in got.items():
        assert abs(c - counts[term]) <= 0.001 * n
    fiftieth = sorted(counts.values(), reverse=True)[min(50, len(counts)) - 1]
    for term, c in counts.items():
        if c > fiftieth + 0.002 * n:
            assert term in got


def test_upsert_documents_job(spark, sf001):
    """Each doc_id once, with its latest ingestion time over the stored
    documents and the documents built from the raw tables, and a row that is
    one of those candidates."""
    from research_signals.operators import documents
    from research_signals.tables import read_table

    stored = read_table(spark, sf001, "doc_snapshots")
    built = documents.build_documents(read_table(spark, sf001, "paper_records"),
                                      read_table(spark, sf001, "repo_records"))
    cands = collections.defaultdict(list)
    for r in stored.unionByName(built).collect():
        if r.doc_id != "arxiv:":
            cands[r.doc_id].append(tuple(norm(x) for x in r))
    got = jobs.upsert_documents(spark, sf001).collect()
    assert len(got) == len(cands)
    cols = stored.columns
    for g in got:
        rows = cands[g.doc_id]
        latest = max(r[cols.index("ingested_at")] for r in rows)
        assert norm(g.ingested_at) == latest
        assert tuple(norm(g[c]) for c in cols) in {r for r in rows if r[cols.index("ingested_at")] == latest}
