"""Bursts of attention: when a topic, paper category or repository label suddenly surged.

A two-state model per topic: in a week of a burst its share of the documents is higher than the
share that the year around that week leads to expect. Staying with what is expected or assuming a
burst costs as much as the week's counts are unlikely under either, and every burst costs extra, so
that chance peaks don't count. The bursts are those of the cheapest explanation of all weeks.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from research_signals.functions.text import strip_unicode
from research_signals.functions.timestamps import utc_week_monday
from research_signals.operators.topics import topic_long

WEEKS_AROUND = 26


def _cost(with_topic: np.ndarray, all_docs: np.ndarray, share: np.ndarray) -> np.ndarray:
    """How unlikely the counts are under `share`, as a negative log-likelihood."""
    def part(n: np.ndarray, p: np.ndarray) -> np.ndarray:
        return np.where(n > 0, -n * np.log(np.where(n > 0, p, 1.0)), 0.0)

    return part(with_topic, share) + part(all_docs - with_topic, 1 - share)


def burst_weeks(with_topic: np.ndarray, all_docs: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """First and last week of each burst, and what each week would save as part of one, given the
    documents of every week with the topic and in all. Of equally cheap explanations the one with
    the fewest weeks counts."""
    weeks = len(all_docs)
    low = np.maximum(np.arange(weeks) - WEEKS_AROUND, 0)
    high = np.minimum(np.arange(weeks) + WEEKS_AROUND + 1, weeks)
    sums = [np.concatenate([[0], np.cumsum(x)]) for x in (with_topic, all_docs)]
    near = [x[high] - x[low] for x in sums]
    share = near[0] / np.maximum(near[1], 1)
    saved = _cost(with_topic, all_docs, share) - _cost(with_topic, all_docs, 2 * share / (1 + share))
    price = float(np.log(weeks))
    # (saved in all, less weeks in bursts) if this week is outside or inside a burst
    outside, inside, came_from = (0.0, 0), (-np.inf, 0), []
    for gain in saved.tolist():
        begun = (outside[0] - price, outside[1])
        came_from.append((inside > outside, inside > begun))
        best = max(inside, begun)
        outside, inside = max(outside, inside), (best[0] + gain, best[1] - 1)
    state, found = inside > outside, []
    for week in range(weeks - 1, -1, -1):
        if state:
            found.append(week)
        state = came_from[week][state]
    found = np.array(found[::-1], int)
    runs = np.split(found, np.flatnonzero(np.diff(found) > 1) + 1) if len(found) else []
    return [(int(run[0]), int(run[-1])) for run in runs], saved


def topic_bursts(docs: DataFrame) -> DataFrame:
    """(kind, topic, start_week, end_week, n_docs, strength): one row per burst of a research topic
    (kind 'taxonomy') or a lower-cased tag (kind 'tag'). n_docs sums the weekly distinct documents
    with the topic, strength what the burst's weeks save. Documents without a date are left out.

    Documents are counted per topic and week before the model sees them, so a task holds one
    number per week of a topic, however many documents it has.
    """
    dated = docs.filter("published_at is not null").withColumn("week", utc_week_monday(F.col("published_at")))
    weekly = {r["week"]: r["n"] for r in dated.groupBy("week").agg(F.count_distinct("doc_id").alias("n")).collect()}
    kinds = "kind string, topic string, start_week date, end_week date, n_docs long, strength double"
    if not weekly:
        return docs.sparkSession.createDataFrame([], kinds)
    first = min(weekly)
    all_docs = np.zeros((max(weekly) - first).days // 7 + 1, np.int64)
    for week, n in weekly.items():
        all_docs[(week - first).days // 7] = n

    tags = dated.select("week", "doc_id", F.explode("tags").alias("tag")).filter(strip_unicode(F.col("tag")) != "")
    rows = topic_long(dated, ["week", "doc_id"]).select(F.lit("taxonomy").alias("kind"), "topic", "week", "doc_id").unionByName(
        tags.select(F.lit("tag").alias("kind"), F.lower("tag").alias("topic"), "week", "doc_id"))
    at = F.floor(F.date_diff("week", F.lit(first)) / 7).cast("int")
    counts = rows.groupBy("kind", "topic", at.alias("at")).agg(F.count_distinct("doc_id").alias("n"))

    def find(series: pd.DataFrame) -> pd.DataFrame:
        with_topic = np.zeros(len(all_docs), np.int64)
        with_topic[series["at"]] = series["n"]
        runs, saved = burst_weeks(with_topic, all_docs)
        day = lambda week: first + dt.timedelta(weeks=week)
        return pd.DataFrame([
            (series["kind"].iloc[0], series["topic"].iloc[0], day(a), day(b), with_topic[a:b + 1].sum(), saved[a:b + 1].sum())
            for a, b in runs], columns=[part.split()[0] for part in kinds.split(", ")])

    return counts.groupBy("kind", "topic").applyInPandas(find, kinds)
