"""What each fetch of a source brought in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from research_signals.operators.papers import with_paper_keys
from research_signals.sources import feeds
from research_signals.workspace import shared_dir


def _earlier_fetch(fetches: DataFrame) -> DataFrame:
    """Each fetch with the id of the one before it of the same source, as `earlier_id`.

    Fetches are ordered within their hour. The first of an hour follows the last of the nearest
    earlier hour with any, so only one row per hour of a source is ever ordered as a whole.
    """
    hourly = fetches.withColumn("hour", F.date_trunc("hour", "fetched_at"))
    in_hour = Window.partitionBy("source", "hour").orderBy("fetched_at", "payload_id")
    last = F.max(F.struct("fetched_at", "payload_id")).getField("payload_id")
    hours = hourly.groupBy("source", "hour").agg(last.alias("last_id"))
    before = F.lag("last_id").over(Window.partitionBy("source").orderBy("hour"))
    return hourly.withColumn("earlier_id", F.lag("payload_id").over(in_hour)).join(
        hours.select("source", "hour", before.alias("hour_before_id")), ["source", "hour"]).select(
        "payload_id", F.coalesce("earlier_id", "hour_before_id").alias("earlier_id"))


def fetch_yield(pages: DataFrame) -> DataFrame:
    """One row per landed payload: payload_id, source, fetched_at, and how many distinct papers or
    repositories it has (n_items), how many no earlier fetch of the source had (n_new), and how many
    the nearest earlier fetch with items also had (n_shared).

    n_shared of 0 means that successive fetches don't overlap, so items between them were probably
    missed. It is NULL for payloads without items and for the first one with any. Versions of a
    paper are one item; records without an id are ignored. The payloads are parsed once, into
    stored (payload, item) pairs.
    """
    shared_dir(pages.sparkSession)
    keys = ("source", "payload_id", "fetched_at")
    payloads = feeds.distinct_payloads(pages).select(*keys, "payload")
    papers = feeds.parse_paper_feed(payloads.filter(F.col("source") == feeds.PAPER_SOURCE), ("payload_id", "fetched_at"))
    repos = feeds.parse_repo_search(payloads.filter(F.col("source") == feeds.REPO_SOURCE), ("payload_id", "fetched_at"))
    items = with_paper_keys(papers).select(*keys, F.col("base_id").alias("item")).unionByName(
        repos.select(*keys, F.col("id").alias("item"))).filter("item <> ''").distinct().checkpoint()

    counts = items.groupBy(*keys).agg(F.count("*").alias("n_items"))
    first = F.min(F.struct("fetched_at", "payload_id")).getField("payload_id")
    new = items.groupBy("source", "item").agg(first.alias("payload_id")).groupBy("payload_id").agg(
        F.count("*").alias("n_new"))
    earlier = _earlier_fetch(counts).filter("earlier_id is not null")
    seen = items.select(F.col("payload_id").alias("earlier_id"), "item")
    shared = items.join(earlier, "payload_id").join(seen, ["earlier_id", "item"], "left_semi").groupBy(
        "payload_id").agg(F.count("*").alias("n_shared"))
    follows = earlier.select("payload_id", F.lit(0).cast("long").alias("none_shared"))
    none = F.lit(0).cast("long")
    return (payloads.select(*keys).join(counts.select("payload_id", "n_items"), "payload_id", "left")
            .join(new, "payload_id", "left").join(shared, "payload_id", "left").join(follows, "payload_id", "left")
            .select("payload_id", "source", "fetched_at", F.coalesce("n_items", none).alias("n_items"),
                    F.coalesce("n_new", none).alias("n_new"), F.coalesce("n_shared", "none_shared").alias("n_shared")))
