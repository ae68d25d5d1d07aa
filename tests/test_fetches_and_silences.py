"""What fetches bring in, and sources that fall silent, against plain-Python versions."""

import datetime as dt
import json
import random
import re
import tempfile
from collections import defaultdict

import pytest

from research_signals import jobs, schemas
from research_signals.operators import fetches
from research_signals.streaming import jobs as streams
from research_signals.tables import read_table

START, LIMIT = dt.datetime(2025, 1, 1), dt.timedelta(hours=72)


def expected_yield(payloads):
    """{payload_id: (n_items, n_new, n_shared)} from {payload_id: (source, fetched_at, items)}."""
    known, before, found = defaultdict(set), {}, {}
    for pid, (source, _, items) in sorted(payloads.items(), key=lambda p: (p[1][1], p[0])):
        shared = len(items & before[source]) if items and source in before else None
        found[pid] = (len(items), len(items - known[source]), shared)
        known[source] |= items
        if items:
            before[source] = items
    return found


def test_fetch_yield_of_made_up_searches(spark):
    """Fetches within an hour, at the same time and days apart; empty and broken ones; a repeated row."""
    found = [("e", 0, [1, 2]), ("d", 1, [2, 3]), ("c", 1, []), ("b", 1, [3, 3, 4]), ("a", 90, [1, 9]), ("f", 3000, [5]),
             ("g", 3001, None)]
    rows = [("github", p, "{" if ids is None else json.dumps({"items": [{"id": i} for i in ids]}),
             START + dt.timedelta(minutes=m)) for p, m, ids in found]
    pages = spark.createDataFrame(rows + rows[:1], "source string, payload_id string, payload string, fetched_at timestamp")
    got = {r.payload_id: (r.n_items, r.n_new, r.n_shared) for r in fetches.fetch_yield(pages).collect()}
    assert got == expected_yield({p: ("github", m, {str(i) for i in ids or []}) for p, m, ids in found})
    assert got["f"] == (1, 1, 0) and got["g"] == (0, 0, None)
    assert fetches.fetch_yield(pages.limit(0)).count() == 0


def expected_silences(pages):
    """{(source, silent_since, resumed_at)} from (source, time) pairs."""
    times, found = defaultdict(set), set()
    for source, at in pages:
        times[source].add(at)
    for source, own in times.items():
        own = sorted(own)
        for at, following in zip(own, own[1:] + [None]):
            if (following or max(t for _, t in pages)) - at > LIMIT:
                found.add((source, at, following))
    return found


def _pages(spark, pages):
    return spark.createDataFrame([(s, f"{s}-{t}", "", t) for s, t in pages],
                                 "source string, payload_id string, payload string, fetched_at timestamp").select(
        *[f.name for f in schemas.FEED_PAGES])


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_silences_on_tables(spark, request, where):
    base = request.getfixturevalue(where)
    pages = [(r.source, r.fetched_at) for r in read_table(spark, base, "feed_pages").collect()]
    got = [tuple(r) for r in jobs.source_silence_alerts(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_silences(pages)


def test_silences_in_any_order_and_after_restarts(spark):
    draw = random.Random(5)
    pages = [(draw.choice("ab"), START + dt.timedelta(hours=draw.randrange(1500))) for _ in range(40)]
    pages += [("a", START), ("a", START + LIMIT), ("b", START + dt.timedelta(hours=1600))]  # exactly 72 hours is no silence
    for _ in range(2):
        draw.shuffle(pages)
        work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for i in range(0, len(pages), 15):
            _pages(spark, pages[i:i + 15]).coalesce(1).write.mode("append").parquet(f"{work}/in")
            got = streams.source_silence_alerts(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
            assert {tuple(r) for r in got.collect()} == expected_silences(pages[:i + 15])


def test_silences_are_reported_once_and_corrected(spark):
    """One source lands no page for ten days; then pages of those days arrive late."""
    work, day = tempfile.mkdtemp(prefix="run-", dir="/tmp"), lambda n: START + dt.timedelta(days=n)
    steps = [[("a", day(0)), ("b", day(0)), ("b", day(2))], [("b", day(4))], [("b", day(6))], [("a", day(10)), ("b", day(8))],
             [("a", day(3)), ("a", day(6))]]
    for step in steps:
        _pages(spark, step).coalesce(1).write.mode("append").parquet(f"{work}/in")
        streams.source_silence_alerts(spark, f"{work}/in", f"{work}/out", f"{work}/ck")
    log = sorted((r.batch, r.event, r.silent_since, r.resumed_at) for r in streams.read_silence_log(spark, f"{work}/out").collect())
    events = [x[1:] for x in log]
    assert events == [("raised", day(0), None), ("corrected", day(0), day(10)), ("raised", day(6), day(10)),
                      ("withdrawn", day(0), None)]
    assert len({x[0] for x in log}) == 3
