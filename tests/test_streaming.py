"""Streaming jobs: files land in several steps, the job is stopped and
restarted from its checkpoint, and the final tables equal the batch results."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from research_signals import jobs
from research_signals.operators import topics
from research_signals.streaming import jobs as streams
from research_signals.tables import read_table
from tests.compare import canon


def _split(src: str, dest: str, parts: int) -> list[str]:
    """Cut a table into `parts` files in row order (the order rows landed)."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    names = []
    for i in range(parts):
        piece = table.slice(i * size, size)
        name = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(piece, name)
        names.append(name)
    return names


def _staged(base: str, table: str, parts: int = 6):
    """Files of `table` split in row order, and an empty landing folder."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pieces = _split(f"{base}/{table}.parquet", f"{work}/pieces", parts)
    landing = f"{work}/landing"
    os.makedirs(landing)
    return work, pieces, landing


def _land(pieces, landing):
    for p in pieces:
        os.link(p, os.path.join(landing, os.path.basename(p)))


def _two_runs(run, base, table):
    """Land half of the files, run, land the rest (the first half again too),
    restart from the same checkpoint, run again."""
    work, pieces, landing = _staged(base, table)
    half = len(pieces) // 2
    _land(pieces[:half], landing)
    run(landing, f"{work}/out", f"{work}/ck", 1)
    _land(pieces[half:], landing)
    return run(landing, f"{work}/out", f"{work}/ck", 2)


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_daily_repo_stars_stream(spark, request, where):
    base = request.getfixturevalue(where)
    out = _two_runs(lambda s, o, c, m: streams.daily_repo_stars(spark, s, o, c, m), base, "repo_records")
    assert canon(out.collect()) == canon(jobs.daily_repo_stars(spark, base).collect())


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_repo_latest_stream(spark, request, where):
    base = request.getfixturevalue(where)
    out = _two_runs(lambda s, o, c, m: streams.repo_latest(spark, s, o, c, m), base, "repo_records")
    want = jobs.repo_star_momentum(spark, base)
    got = {r.id: (r.last_at, r.stars, r.n_snapshots) for r in out.collect()}
    latest = {r.id: (r.ingested_at, r.n_snapshots) for r in jobs.repo_latest_snapshot(spark, base).collect()}
    assert set(got) == set(latest)
    for rid, (t, n) in latest.items():
        assert got[rid][0] == t and got[rid][2] == n
    stars = {r.id: r.last_stars for r in want.collect()}
    for rid, s in stars.items():
        assert got[rid][1] == s


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_topic_counts_hourly_stream(spark, request, where):
    base = request.getfixturevalue(where)
    out = _two_runs(lambda s, o, c, m: streams.topic_counts_hourly(spark, s, o, c, m), base, "doc_snapshots")
    from pyspark.sql import functions as F
    from research_signals.functions.timestamps import utc_hour
    from research_signals.operators.topics import topic_long
    from research_signals.tables import read_table
    long = topic_long(read_table(spark, base, "doc_snapshots"), ["ingested_at"])
    want = long.groupBy(utc_hour(F.col("ingested_at")).alias("w"), "topic").count()
    assert canon(out.collect()) == canon(want.collect())


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_focus_alerts_stream(spark, request, where):
    base = request.getfixturevalue(where)
    out = _two_runs(lambda s, o, c, m: streams.focus_alerts(spark, s, o, c, m), base, "doc_snapshots")
    from research_signals.operators import keywords
    from research_signals.tables import read_table
    kept = keywords.focus_filter(read_table(spark, base, "doc_snapshots")).collect()
    first = {}
    for r in kept:
        if r.doc_id not in first or r.ingested_at < first[r.doc_id]:
            first[r.doc_id] = r.ingested_at
    got = {r.doc_id: r.first_at for r in out.collect()}
    assert got == first
    assert out.count() == len(first)


def test_focus_alert_log_raises_each_alert_once(spark, odd_dir):
    work, pieces, landing = _staged(odd_dir, "doc_snapshots")
    _land(pieces[:3], landing)
    streams.focus_alerts(spark, landing, f"{work}/out", f"{work}/ck", 1)
    first_log = {r.doc_id for r in streams.read_alert_log(spark, f"{work}/out").collect()}
    _land(pieces[3:], landing)
    streams.focus_alerts(spark, landing, f"{work}/out", f"{work}/ck", 2)
    log = streams.read_alert_log(spark, f"{work}/out").collect()
    ids = [r.doc_id for r in log]
    assert len(ids) == len(set(ids))
    assert first_log <= set(ids)
    table = {r.doc_id for r in streams.read_keyed(spark, f"{work}/out", ["doc_id"]).collect()}
    assert set(ids) == table


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_dedupe_and_ingest_streams(spark, request, where):
    base = request.getfixturevalue(where)
    work, pieces, landing = _staged(base, "feed_pages", parts=4)
    _land(pieces[:2], landing)
    streams.dedupe_payloads(spark, landing, f"{work}/dedupe", f"{work}/ck1", 1)
    streams.ingest_payloads(spark, landing, f"{work}/ingest", f"{work}/ck2", 1)
    _land(pieces[2:], landing)
    dedup = streams.dedupe_payloads(spark, landing, f"{work}/dedupe", f"{work}/ck1", 1)
    outcomes = streams.ingest_payloads(spark, landing, f"{work}/ingest", f"{work}/ck2", 1)
    pages = spark.read.parquet(f"{base}/feed_pages.parquet")
    assert canon(dedup.collect()) == canon(pages.select("payload_id", "source", "fetched_at").distinct().collect())
    assert canon(outcomes.collect()) == canon(jobs.ingest_all(spark, base).collect())
    papers = spark.read.parquet(f"{work}/ingest/raw/arxiv")
    assert papers.count() == jobs.parse_paper_feed(spark, base).count()
    repos = spark.read.parquet(f"{work}/ingest/raw/github")
    assert repos.count() == jobs.parse_repo_search(spark, base).count()
