"""The history of each document across builds, as periods of equal state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ["title", "body_text", "tags", "language"]


def document_history(snapshots: DataFrame) -> DataFrame:
    """One row per document and period: the longest run of successive builds with the same
    title, body, tags and language. `valid_to` is when the next period begins, NULL for the last.

    Of rows from one build the one with the greatest state counts, NULL being lowest. Only a hash
    of each state is sorted and compared; what the state holds follows the first build of a
    period. Documents without a paper id are left out.
    """
    rows = snapshots.filter("doc_id <> 'arxiv:'")
    builds = rows.groupBy("doc_id", "ingested_at").agg(F.max(F.struct(*STATE)).alias("state"))
    builds = builds.withColumn("digest", F.sha2(F.to_json("state", {"ignoreNullFields": "false"}), 256))
    in_time = Window.partitionBy("doc_id").orderBy("ingested_at")
    changed = ~F.col("digest").eqNullSafe(F.lag("digest").over(in_time))
    numbered = builds.withColumns({"changed": changed, "build": F.row_number().over(in_time)})
    last = F.max("build").over(Window.partitionBy("doc_id"))
    periods = numbered.withColumn("builds", last).filter("changed")
    following = {"valid_to": F.lead("ingested_at").over(in_time), "next": F.lead("build").over(in_time)}
    return periods.withColumns(following).select(
        "doc_id", F.col("ingested_at").alias("valid_from"), "valid_to", "state.*",
        (F.coalesce("next", F.col("builds") + 1) - F.col("build")).cast("long").alias("n_builds"))


def documents_at(history: DataFrame, time) -> DataFrame:
    """The documents as they stood at `time`, from the result of `document_history`."""
    at = F.lit(time).cast("timestamp")
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
