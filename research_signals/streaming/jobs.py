"""The streaming jobs.

Each job reads landed Parquet files as a stream, runs until the files
available now are processed (or continuously, with a processing-time
trigger), and returns its result table as stored. Progress and operator state
live in `checkpoint`; restarting with the same checkpoint resumes exactly
where the job stopped.

No job uses a watermark to drop late rows: late rows must still land in their
own hour, day or key. State therefore grows with the number of keys (hours,
repository-days, repositories, payload ids), which is the size of the result
itself; for large key counts set
`spark.sql.streaming.stateStore.providerClass` to the RocksDB provider so
state lives on local disk rather than on the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from research_signals import presets, schemas
from research_signals.functions.text import searchable_text, contains_any
from research_signals.functions.timestamps import utc_date, utc_hour
from research_signals.operators.documents import build_documents
from research_signals.operators.topics import tag_documents, topic_long
from research_signals.plans.build import read_documents, upsert_documents
from research_signals.plans.ingest import papers_from_parsed, repos_from_parsed, type_papers, type_repos
from research_signals.sources import feeds
from research_signals.streaming.sinks import read_keyed, read_stream, upsert_by_key


def _run(stream_df: DataFrame, checkpoint: str, process, output_mode: str = "update",
         trigger: dict | None = None):
    writer = (stream_df.writeStream.outputMode(output_mode).foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if (trigger or {"availableNow": True}).get("availableNow"):
        query.awaitTermination()
    return query


def _upserting(sink: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, batch_id, sink)
    return process


def daily_repo_stars(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Each repository's daily star maximum and snapshot count, kept up to date
    as snapshots stream in; a late snapshot updates its own day."""
    rows = read_stream(spark, source, schemas.RAW_REPOS, max_files_per_trigger)
    agg = rows.filter(F.col("id") != "").groupBy("id", utc_date(F.col("ingested_at")).alias("day")).agg(
        F.max("stargazers_count").alias("max_stars"), F.count(F.lit(1)).alias("n_snapshots"))
    _run(agg, checkpoint, _upserting(sink), trigger=trigger)
    return read_keyed(spark, sink, ["id", "day"], ["max_stars", "n_snapshots"])


def repo_latest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Latest snapshot per repository, upserted as records stream in.

    The state per repository is the maximum of (ingested_at, stars), so a row
    that arrives later but was ingested earlier never replaces a newer one.
    """
    rows = read_stream(spark, source, schemas.RAW_REPOS, max_files_per_trigger)
    latest = F.max(F.struct(F.col("ingested_at").alias("t"), F.col("stargazers_count").alias("s")))
    agg = rows.filter(F.col("id") != "").groupBy("id").agg(
        latest.alias("l"), F.count(F.lit(1)).alias("n_snapshots")).select(
        "id", F.col("l.t").alias("last_at"), F.col("l.s").alias("stars"), "n_snapshots")
    _run(agg, checkpoint, _upserting(sink), trigger=trigger)
    return read_keyed(spark, sink, ["id"], ["last_at", "stars", "n_snapshots"])


def topic_counts_hourly(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Rows per (UTC hour of ingestion, topic), counted as documents stream in;
    late documents are counted in their own hour."""
    docs = read_stream(spark, source, schemas.DOCUMENTS, max_files_per_trigger)
    long = topic_long(docs, ["ingested_at"])
    agg = long.groupBy(utc_hour(F.col("ingested_at")).alias("window_start"), "topic").agg(
        F.count(F.lit(1)).alias("n_rows"))
    _run(agg, checkpoint, _upserting(sink), trigger=trigger)
    return read_keyed(spark, sink, ["window_start", "topic"], ["n_rows"])


def focus_alerts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """One alert per doc_id the first time it matches the focus keywords.

    Two streams over the same matching rows, each with its own checkpoint:
    - the alert log at `<sink>_alerts`: streaming deduplication on doc_id keeps
      the set of alerted ids as state, so each document is appended exactly
      once, in arrival order, across restarts;
    - the alert table at `sink`, keyed by doc_id: first_at is the earliest
      ingestion time among the document's matching rows, corrected in place if
      an earlier row arrives late.
    Returns the alert table.
    """
    docs = read_stream(spark, source, schemas.DOCUMENTS, max_files_per_trigger)
    kept = docs.filter(contains_any(searchable_text(), presets.FOCUS_KEYWORDS))
    alerts = kept.dropDuplicates(["doc_id"]).select("doc_id", "source", F.col("ingested_at").alias("seen_at"))
    log = (alerts.writeStream.outputMode("append").format("parquet").option("path", f"{sink}_alerts")
           .option("checkpointLocation", f"{checkpoint}/alerts").trigger(**(trigger or {"availableNow": True})))
    log_query = log.start()
    first = F.min(F.struct(F.col("ingested_at").alias("t"), F.col("source").alias("s")))
    agg = kept.groupBy("doc_id").agg(first.alias("f")).select(
        "doc_id", F.col("f.s").alias("source"), F.col("f.t").alias("first_at"))
    _run(agg, f"{checkpoint}/table", _upserting(sink), trigger=trigger)
    if (trigger or {"availableNow": True}).get("availableNow"):
        log_query.awaitTermination()
    return read_keyed(spark, sink, ["doc_id"], ["source", "first_at"])


def read_alert_log(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts raised by `focus_alerts`, one row per alerted document."""
    return spark.read.parquet(f"{sink}_alerts").select("doc_id", "source", "seen_at")


def dedupe_payloads(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Pass each landed payload downstream once, however far apart its copies
    arrive. The set of seen payload ids is operator state in the checkpoint;
    the Parquet file sink commits each micro-batch exactly once."""
    pages = read_stream(spark, source, schemas.FEED_PAGES, max_files_per_trigger)
    once = pages.dropDuplicates(["payload_id"]).select("payload_id", "source", "fetched_at")
    writer = (once.writeStream.outputMode("append").format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    query = writer.start()
    if (trigger or {"availableNow": True}).get("availableNow"):
        query.awaitTermination()
    return spark.read.parquet(sink).select("payload_id", "source", "fetched_at")


def ingest_payloads(spark: SparkSession, source: str, root: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Ingest landed pages continuously.

    Payload copies are dropped with stateful deduplication on payload_id. Each
    micro-batch writes its parsed paper and repository records and the
    payloads' outcomes under folders named after the batch id, replacing that
    batch's folder if it is replayed, so after any number of stops and
    restarts every record is written exactly once. Returns the outcome table:
    source, payload_id, status, n_records.
    """
    pages = read_stream(spark, source, schemas.FEED_PAGES, max_files_per_trigger)
    once = pages.dropDuplicates(["payload_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id}"
        keep = ("source", "payload_id", "fetched_at", "fetch_date")
        dated = batch.withColumn("fetch_date", utc_date(F.col("fetched_at")))
        # Each payload is parsed once; outcomes and both record tables come from it.
        parsed = feeds.with_parsed(dated, keep).persist()
        try:
            (feeds.outcomes_from_parsed(parsed, keep).select("source", "payload_id", "status", "n_records")
             .write.mode("overwrite").parquet(f"{root}/payload_outcomes/{part}"))
            papers_from_parsed(parsed).write.mode("overwrite").parquet(f"{root}/raw/arxiv/{part}")
            repos_from_parsed(parsed).write.mode("overwrite").parquet(f"{root}/raw/github/{part}")
        finally:
            parsed.unpersist()

    _run(once, checkpoint, process, output_mode="append", trigger=trigger)
    return spark.read.parquet(f"{root}/payload_outcomes").select("source", "payload_id", "status", "n_records")


def current_documents(spark: SparkSession, source: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """The cleaned, topic-tagged document table, kept current from landed pages.

    Each micro-batch parses its payloads, builds documents as of the time their
    page was fetched, and merges them into `table` as a delta. The row fetched
    last wins whatever the order of arrival, so late pages never replace newer
    content, and neither repeated pages nor a replayed micro-batch change
    anything: the job needs no state of its own. Records without an id are left
    out. Returns the table, one row per doc_id.
    """
    pages = read_stream(spark, source, schemas.FEED_PAGES, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        payloads = feeds.distinct_payloads(batch)
        papers = feeds.parse_paper_feed(payloads.filter(F.col("source") == feeds.PAPER_SOURCE), keep=("fetched_at",))
        repos = feeds.parse_repo_search(payloads.filter(F.col("source") == feeds.REPO_SOURCE), keep=("fetched_at",))
        docs = build_documents(type_papers(papers, False).withColumnRenamed("fetched_at", "ingested_at"),
                               type_repos(repos, False).withColumnRenamed("fetched_at", "ingested_at"))
        tagged = tag_documents(docs.filter(~F.col("doc_id").isin("arxiv:", "github:")))
        upsert_documents(batch.sparkSession, table, tagged.select(*schemas.DOCUMENT_COLUMNS, "topic_tags"))

    _run(pages, checkpoint, process, output_mode="append", trigger=trigger)
    return read_documents(spark, table)


def _silences(spark: SparkSession, table: str, hours: int) -> DataFrame:
    """(source, silent_since, resumed_at) from the first and last page of each stretch of time."""
    pages = read_keyed(spark, table, ["source", "stretch"], ["first_at", "last_at"])
    in_time = Window.partitionBy("source").orderBy("stretch")
    present = F.lit(pages.agg(F.max("last_at")).first()[0]).cast("timestamp")
    following = pages.withColumn("resumed_at", F.lead("first_at").over(in_time))
    silent = F.coalesce("resumed_at", present) > F.col("last_at") + F.expr(f"interval {hours} hours")
    return following.filter(silent).select("source", F.col("last_at").alias("silent_since"), "resumed_at")


def source_silence_alerts(spark: SparkSession, source: str, sink: str, checkpoint: str, hours: int = 72,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """(source, silent_since, resumed_at): when a source landed no page for more than `hours`.

    Time is that of the pages: a silence shows as soon as another source's page is late enough, and
    resumed_at is NULL while it lasts. Of each stretch of `hours` only a source's first and last
    page matter, as no silence fits between them. These are the stream's state, so the result is the
    same in whatever order pages arrive.

    After each micro-batch, what changed goes to the alert log at `<sink>_alerts` (`read_silence_log`):
    every silence is 'raised' once, 'corrected' when it ended, and 'withdrawn' when a late page
    shows that there was none. A micro-batch that is replayed logs the same again.
    """
    pages = read_stream(spark, source, schemas.FEED_PAGES, max_files_per_trigger)
    stretch = F.window("fetched_at", f"{hours} hours")["start"].alias("stretch")
    ends = pages.groupBy("source", stretch).agg(F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, batch_id, sink)
        now = _silences(spark, sink, hours).withColumn("lasting", F.lit(True))
        log = f"{sink}_alerts"
        if batch_id == 0:
            changes = now.withColumn("event", F.lit("raised"))
        else:
            earlier = read_keyed(spark, log, ["source", "silent_since"], ["resumed_at", "event"], before=batch_id).select(
                "source", "silent_since", F.col("resumed_at").alias("old_resumed_at"), F.col("event").alias("old_event"))
            event = (F.when(F.col("old_event").isNull(), "raised")
                     .when(F.col("lasting").isNull(), F.when(F.col("old_event") != "withdrawn", "withdrawn"))
                     .when((F.col("old_event") == "withdrawn") | ~F.col("resumed_at").eqNullSafe(F.col("old_resumed_at")),
                           "corrected"))
            changes = now.join(earlier, ["source", "silent_since"], "full").withColumn("event", event).filter(
                "event is not null")
        upsert_by_key(changes.select("source", "silent_since", "resumed_at", "event"), batch_id, log)

    _run(ends, checkpoint, process, trigger=trigger)
    return _silences(spark, sink, hours)


def read_silence_log(spark: SparkSession, sink: str) -> DataFrame:
    """What `source_silence_alerts` reported, by micro-batch: source, silent_since, resumed_at, event."""
    return spark.read.parquet(f"{sink}_alerts").select(
        F.col("batch").cast("long").alias("batch"), "source", "silent_since", "resumed_at", "event").distinct()
