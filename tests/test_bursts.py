"""Bursts against all possible explanations of a few weeks, and on made-up documents."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from research_signals import jobs
from research_signals.operators import bursts


def cheapest(r, d, around):
    """The weeks in bursts of the cheapest explanation, by trying all of them."""
    n = len(d)
    term = lambda k, q: -k * math.log(q) if k else 0.0
    cost = []
    for t in range(n):
        near = range(max(0, t - around), min(n, t + around + 1))
        p = sum(r[i] for i in near) / max(1, sum(d[i] for i in near))
        cost.append([term(r[t], q) + term(d[t] - r[t], 1 - q) for q in (p, 2 * p / (1 + p))])
    total = lambda s: sum(c[x] for c, x in zip(cost, s)) + math.log(n) * sum(x and not y for x, y in zip(s, (0, *s)))
    return min(itertools.product((0, 1), repeat=n), key=lambda s: (round(total(s), 9), sum(s)))


@pytest.mark.parametrize("around", [2, 26])
def test_bursts_are_the_cheapest_explanation(monkeypatch, around):
    monkeypatch.setattr(bursts, "WEEKS_AROUND", around)
    rng, found = np.random.default_rng(3), 0
    for _ in range(60):
        d = rng.integers(0, 40, 9) * rng.integers(0, 4, 9).clip(0, 1)
        r = np.minimum(d, rng.integers(0, 5, 9) * rng.choice([1, 1, 8], 9))
        runs, _ = bursts.burst_weeks(r, d)
        weeks = {w for a, b in runs for w in range(a, b + 1)}
        assert weeks == {t for t, x in enumerate(cheapest(r.tolist(), d.tolist(), around)) if x}
        found += len(runs)
    assert found > 5


def test_a_planted_burst_is_found_and_a_steady_rise_is_not(spark):
    rows = []
    for week in range(60):  # made-up documents: "Sudden" surges in weeks 30 to 32, "slow" rises steadily
        for i in range(40):
            tags = ["Sudden"] * (i < (25 if 30 <= week <= 32 else 2)) + ["slow"] * (i < 4 + week // 6) + [None, " "]
            rows.append((f"{week}-{i}", "agents" if i == 0 else None, tags, dt.datetime(2024, 1, 1) + dt.timedelta(weeks=week, days=i % 7)))
    rows += rows[:50] + [("undated", "agents", ["Sudden"], None)]
    docs = spark.createDataFrame(rows, "doc_id string, title string, tags array<string>, published_at timestamp").selectExpr(
        "*", "'' as body_text", "'arxiv' as source")
    (found,) = bursts.topic_bursts(docs).collect()
    start = dt.date(2024, 1, 1) + dt.timedelta(weeks=30)
    assert tuple(found)[:5] == ("tag", "sudden", start, start + dt.timedelta(weeks=2), 75) and found.strength > math.log(60)
    assert bursts.topic_bursts(docs.filter("published_at is null")).count() == 0


def test_bursts_of_the_odd_tables(spark, odd_dir):
    for r in jobs.topic_bursts(spark, odd_dir).collect():
        assert r.start_week <= r.end_week and r.start_week.weekday() == 0 and r.strength > 0 and r.n_docs > 0
