"""Feed and search parsing, checked against a plain-Python parse of the same
payloads (ElementTree with namespaces, json.loads) and against hand-written
edge cases."""

import json
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from research_signals import jobs
from tests.compare import canon, first_diff

ATOM = "http://www.w3.org/2005/Atom"
NS = {"a": ATOM}


def _py_feed(payload):
    """(status, entries) for one feed payload, by ElementTree."""
    try:
        root = ET.fromstring(payload)
    except ET.ParseError:
        return "malformed", []
    out = []
    for e in root.findall("a:entry", NS):
        out.append((
            e.findtext("a:id", "", NS),
            e.findtext("a:title", "", NS).strip(),
            e.findtext("a:summary", "", NS).strip(),
            e.findtext("a:published", "", NS),
            e.findtext("a:updated", "", NS),
            tuple(a.findtext("a:name", "", NS) for a in e.findall("a:author", NS)),
            tuple(c.attrib.get("term", "") for c in e.findall("a:category", NS)),
        ))
    return ("ok" if out else "empty"), out


def _py_search(payload):
    try:
        doc = json.loads(payload)
    except ValueError:
        return "malformed", []
    if not isinstance(doc, dict):
        return "malformed", []
    items = doc.get("items")
    if items is None:
        return "empty", []
    if not isinstance(items, list):
        return "malformed", []
    out = []
    for it in items:
        def s(k):
            return it[k] if k in it else ""

        def n(k):
            return it[k] if k in it else 0
        rid = it.get("id")
        out.append((
            "" if rid is None else str(rid), s("name"), s("full_name"), s("description"), s("html_url"),
            s("language"), n("stargazers_count"), n("forks_count"), n("open_issues_count"),
            s("created_at"), s("updated_at"), tuple(it["topics"]) if it.get("topics") is not None
            else (() if "topics" not in it else None),
        ))
    return ("ok" if out else "empty"), out


def _distinct_pages(spark, base, source):
    rows = (spark.read.parquet(f"{base}/feed_pages.parquet").filter(F.col("source") == source)
            .select("payload_id", "payload").distinct().collect())
    return {r.payload_id: r.payload for r in rows}


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_paper_feed_matches_elementtree(spark, request, where):
    base = request.getfixturevalue(where)
    want = []
    for pid, payload in _distinct_pages(spark, base, "arxiv").items():
        want += [(pid, "arxiv", *e) for e in _py_feed(payload)[1]]
    got = canon(jobs.parse_paper_feed(spark, base).collect())
    want = canon(want)
    assert got == want, first_diff(got, want)


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_repo_search_matches_json(spark, request, where):
    base = request.getfixturevalue(where)
    want = []
    for pid, payload in _distinct_pages(spark, base, "github").items():
        want += [(pid, "github", *e) for e in _py_search(payload)[1]]
    got = canon(jobs.parse_repo_search(spark, base).collect())
    want = canon(want)
    assert got == want, first_diff(got, want)


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_ingest_all_statuses(spark, request, where):
    base = request.getfixturevalue(where)
    want = []
    for source, fn in [("arxiv", _py_feed), ("github", _py_search)]:
        for pid, payload in _distinct_pages(spark, base, source).items():
            status, recs = fn(payload)
            want.append((source, pid, status, len(recs)))
    got = canon(jobs.ingest_all(spark, base).collect())
    assert got == canon(want), first_diff(got, canon(want))


def _pages(spark, rows):
    return spark.createDataFrame(
        [(s, f"p{i}", p) for i, (s, p) in enumerate(rows)], "source string, payload_id string, payload string"
    ).withColumn("fetched_at", F.lit("2024-01-01 00:00:00").cast("timestamp"))


FEED_HEAD = f'<?xml version="1.0"?>\n<feed xmlns="{ATOM}" xmlns:px="urn:x"><title>feed title</title><id>feed-id</id>'


def test_iso_timestamps(spark):
    from research_signals.functions.timestamps import parse_iso_timestamp

    df = spark.createDataFrame([(v,) for v in [
        "2024-01-02T03:04:05-05:00", "2024-01-02T03:04:05Z", "2024-01-02T03:04:05.250Z", "", None, "junk",
        "unknown", "2024-01-02", "2024-01-02T03:04:05"]], "s string")
    got = [r.t for r in df.select(parse_iso_timestamp(F.col("s")).alias("t")).collect()]
    import datetime as dt
    assert got[:3] == [dt.datetime(2024, 1, 2, 8, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5),
                       dt.datetime(2024, 1, 2, 3, 4, 5, 250000)]
    assert got[3:] == [None] * 6


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_status_reports_match_python_parse(spark, request, where):
    """payload_status_daily and quarantine_bad_payloads against the plain-Python statuses."""
    import collections
    import datetime as dt

    base = request.getfixturevalue(where)
    rows = (spark.read.parquet(f"{base}/feed_pages.parquet")
            .select("source", "payload_id", "payload", "fetched_at").distinct().collect())
    daily = collections.Counter()
    records = collections.Counter()
    bad = {}
    for r in rows:
        status, recs = (_py_feed if r.source == "arxiv" else _py_search)(r.payload)
        day = r.fetched_at.astimezone(dt.timezone.utc).date() if r.fetched_at.tzinfo else r.fetched_at.date()
        daily[(day, r.source, status)] += 1
        records[(day, r.source, status)] += len(recs)
        if status != "ok":
            bad[r.payload_id] = (r.source, status, len(r.payload))
    got = {(g.fetch_date, g.source, g.status): (g.n_payloads, g.n_records)
           for g in jobs.payload_status_daily(spark, base).collect()}
    assert got == {k: (daily[k], records[k]) for k in daily}
    quarantined = {q.payload_id: (q.source, q.reason, q.payload_chars)
                   for q in jobs.quarantine_bad_payloads(spark, base).collect()}
    assert quarantined == bad
