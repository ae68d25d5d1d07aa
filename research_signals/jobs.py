"""Ready-to-run jobs over a folder of tables.

Each function takes a SparkSession and the folder that holds the tables
(feed_pages, paper_records, repo_records, doc_snapshots, one Parquet file or
folder each) and returns the job's result as a DataFrame. Jobs that write
tables write them under a new folder inside the session's shared folder
(`spark.checkpoint.dir`) and return what they read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from research_signals import presets, schemas, workspace
from research_signals.functions.text import analysis_text as analysis_text_col
from research_signals.functions.text import searchable_text as searchable_text_col
from research_signals.functions.timestamps import utc_date
from research_signals.operators import (
    authors,
    bursts,
    counts,
    documents,
    fetches,
    history,
    insights,
    keywords,
    learned,
    mentions,
    papers,
    quality,
    ranking,
    related,
    repos,
    search,
    sketches,
    topics,
)
from research_signals.plans import build, ingest
from research_signals.sources import feeds
from research_signals.streaming import jobs as streams
from research_signals.tables import read_table, table_path
from research_signals.tables import sink_parquet as sink_parquet_table

SEARCH_EXAMPLE = "llm evaluation ai safety agents"
KEYWORD_FILTER_EXAMPLE = ["RAG", "judge model", "tool use", "Ａgent"]
REINGEST_START = dt.date(2025, 6, 1)
REINGEST_END = dt.date(2025, 7, 1)


def _docs(spark, base_dir):
    return read_table(spark, base_dir, "doc_snapshots")


def _papers(spark, base_dir):
    return read_table(spark, base_dir, "paper_records")


def _repos(spark, base_dir):
    return read_table(spark, base_dir, "repo_records")


def _readmes(spark, base_dir):
    return read_table(spark, base_dir, "repo_readmes")


def _pages(spark, base_dir):
    """Landed pages. Every job deduplicates them by payload_id first, and that
    shuffle already spreads the payloads over the cores for parsing."""
    return read_table(spark, base_dir, "feed_pages")


# ---------------------------------------------------------------- documents

def build_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conform, clean, write and re-read the document table from the raw tables."""
    out = workspace.run_dir(spark, "documents")
    return build.build_documents(_papers(spark, base_dir), _repos(spark, base_dir), out).documents


def papers_to_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw paper rows in the document shape, unchanged (the paper branch of the build)."""
    return documents.papers_to_documents(_papers(spark, base_dir))


def repos_to_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw repository rows in the document shape, unchanged; forks and issues dropped."""
    return documents.repos_to_documents(_repos(spark, base_dir))


def clean_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the stored document table again: trim spaces, blank to NULL, drop rows with neither text."""
    return documents.clean_documents(_docs(spark, base_dir))


def extract_paper_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct paper id with its source id (text after the first 'abs/') and doc_id."""
    return papers.extract_paper_ids(_papers(spark, base_dir))


def scan_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document table as stored, with its declared schema."""
    return _docs(spark, base_dir)


def sink_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the document table to a new table and read it back."""
    out = workspace.run_dir(spark, "documents_copy")
    docs = _docs(spark, base_dir)
    sink_parquet_table(docs, out)
    return spark.read.parquet(out)


def sink_raw_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace a raw paper snapshot with the paper records, counting the rows
    during the write; returns the snapshot as stored."""
    out = workspace.run_dir(spark, "raw_snapshot")
    written = ingest.replace_unless_empty(_papers(spark, base_dir), out)
    spark.createDataFrame([(written,)], "rows_written long").write.parquet(f"{out}_rows_written")
    stored = spark.read.parquet(out) if written else _papers(spark, base_dir).limit(0)
    return stored.select(*schemas.RAW_PAPERS.fieldNames())


def union_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both raw tables conformed and unioned, before cleaning."""
    return documents.conform(_papers(spark, base_dir), _repos(spark, base_dir))


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles and bodies of the document table trimmed of spaces, '' as NULL; no row dropped."""
    return documents.normalize_text(_docs(spark, base_dir))


def drop_empty_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose title or body is not NULL (as stored, without trimming)."""
    return documents.drop_empty_documents(_docs(spark, base_dir))


def cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed rows per source and in total, before and after cleaning."""
    return counts.cleaning_report(_papers(spark, base_dir), _repos(spark, base_dir))


def upsert_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge documents built from the raw tables into a stored copy of the
    document snapshots, keeping each doc_id's most recently ingested row."""
    path = workspace.run_dir(spark, "merged_documents")
    build.upsert_documents(spark, path, _docs(spark, base_dir))
    new_rows = documents.build_documents(_papers(spark, base_dir), _repos(spark, base_dir))
    return build.upsert_documents(spark, path, new_rows)


def document_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's periods of equal title, body, tags and language across builds."""
    return history.document_history(_docs(spark, base_dir))


def search_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30 documents that fit an example query best, most relevant first."""
    return search.search_documents(_docs(spark, base_dir), SEARCH_EXAMPLE, 30)


def related_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document the five others that read most like it."""
    return related.related_documents(_docs(spark, base_dir))


def doc_id_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_ids on more than one row, with their distinct urls and ingestion times."""
    return quality.doc_id_collisions(_docs(spark, base_dir))


# ---------------------------------------------------------------- counts

def count_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the document table, as one row (0 when empty)."""
    return counts.count_total(_docs(spark, base_dir))


def count_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the document table per source."""
    return counts.count_by_source(_docs(spark, base_dir))


def validate_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the document table back from storage; per-source and total counts."""
    stored = spark.read.parquet(table_path(base_dir, "doc_snapshots"))
    return counts.counts_with_total(stored)


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five repeatable rows (source, doc_id, title) of the document table."""
    return counts.preview(_docs(spark, base_dir))


# ---------------------------------------------------------------- keyword subsets

def searchable_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's lower-cased title, body and tags: the text keyword filters match."""
    return _docs(spark, base_dir).select("source", "doc_id", searchable_text_col().alias("searchable_text"))


def keyword_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents containing any of an example keyword list as a case-insensitive substring."""
    return keywords.keyword_filter(_docs(spark, base_dir), KEYWORD_FILTER_EXAMPLE).select(
        "source", "doc_id", "title")


def ai_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents matching the general-AI keywords (substring match on title, body and tags)."""
    return keywords.ai_filter(_docs(spark, base_dir)).select("source", "doc_id", "title")


def focus_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents matching the evaluation, safety and agents keywords (substring match)."""
    return keywords.focus_filter(_docs(spark, base_dir)).select("source", "doc_id", "title")


def publish_ai_subset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the general-AI subset as its own table and return it as stored."""
    out = workspace.run_dir(spark, "ai_subset")
    return build.publish_ai_subset(_docs(spark, base_dir), out).subset


def publish_focus_subset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the evaluation, safety and agents subset, with counts and a sample, and return it."""
    out = workspace.run_dir(spark, "focus_subset")
    return build.publish_focus_subset(_docs(spark, base_dir), out).subset


def keyword_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each focus keyword matches and rows only that keyword matches, to tune the list."""
    return keywords.keyword_hit_counts(_docs(spark, base_dir), presets.FOCUS_KEYWORDS)


def focus_counts_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluation, safety and agent documents per source, from the raw tables
    through conforming, cleaning and the focus filter."""
    docs = documents.build_documents(_papers(spark, base_dir), _repos(spark, base_dir))
    return counts.count_by_source(keywords.focus_filter(docs)).withColumnRenamed("n_rows", "n_docs")


def search_papers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw papers in the watched categories or mentioning a watched term."""
    return keywords.search_papers(_papers(spark, base_dir)).select("id", "title", "categories", "ingested_at")


def search_repos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw repositories matching all terms of at least one watched term group."""
    return keywords.search_repos(_repos(spark, base_dir)).select("id", "full_name", "ingested_at", "matched_groups")


# ---------------------------------------------------------------- topics

def analysis_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's lower-cased title, body and source: the text topic tagging reads."""
    return _docs(spark, base_dir).select("doc_id", analysis_text_col().alias("analysis_text"))


def topic_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document row, one whole-word topic flag per topic."""
    tagged = topics.tag_documents(_docs(spark, base_dir))
    return tagged.select("doc_id", *[topics.flag_name(t) for t in presets.TOPIC_KEYWORDS])


def topic_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document row, the names of its topics in taxonomy order ([] for none)."""
    return topics.tag_documents(_docs(spark, base_dir)).select("doc_id", "topic_tags")


def tag_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document with its analysis text, topic flags and topic tags."""
    out = workspace.run_dir(spark, "tagged_documents")
    return build.write_tagged_documents(_docs(spark, base_dir), out)


def topic_counts_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged rows and distinct documents per source and topic, zeros included."""
    return topics.topic_counts_by_source(_docs(spark, base_dir))


def topic_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows carrying both topics of each topic pair, and rows carrying all three."""
    return topics.topic_cooccurrence(_docs(spark, base_dir))


def matcher_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: rows caught by the substring focus filter, by whole-word
    topic tags, by both or by neither."""
    docs = _docs(spark, base_dir).select("source", "title", "body_text", "tags")
    tagged = topics.tag_documents(docs).withColumn(
        "f", keywords.keyword_predicate(presets.FOCUS_KEYWORDS)).withColumn(
        "t", F.size("topic_tags") > 0)
    return tagged.groupBy("source").agg(
        F.count_if(F.col("f") & F.col("t")).alias("n_both"),
        F.count_if(F.col("f") & ~F.col("t")).alias("n_filter_only"),
        F.count_if(~F.col("f") & F.col("t")).alias("n_tags_only"),
        F.count_if(~F.col("f") & ~F.col("t")).alias("n_neither"))


def weekly_topic_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct documents per publication week and topic."""
    return topics.weekly_topic_trend(_docs(spark, base_dir))


def topic_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct documents per topic in the latest 28 days against the 28 days before."""
    return topics.topic_momentum(_docs(spark, base_dir))


def topic_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks in which a research topic, paper category or repository label suddenly surged."""
    return bursts.topic_bursts(_docs(spark, base_dir))


def discover_themes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The theme of each document, found in the texts and named by its leading terms."""
    return learned.discover_themes(_docs(spark, base_dir))


def topic_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document has each research topic, judged by words other than the topic's keywords."""
    return learned.topic_likeness(_docs(spark, base_dir))


def emerging_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title words and repository topics gaining momentum in the latest half-year."""
    return insights.emerging_terms(_docs(spark, base_dir), _repos(spark, base_dir))


def research_brief(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: momentum, leading terms, cited documents and a one-sentence brief."""
    return insights.research_brief(_docs(spark, base_dir))


def topic_share_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per publication month and topic: tagged documents, all documents and the share."""
    return insights.topic_share_monthly(_docs(spark, base_dir))


def author_topic_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author and topic: distinct papers with the topic and their share of the author's papers."""
    return insights.author_topic_profile(_papers(spark, base_dir))


def category_topic_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct papers per category and topic, to see which categories carry each topic."""
    return insights.category_topic_matrix(_papers(spark, base_dir))


def topic_author_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic, the collaboration clusters among authors of papers on it."""
    return insights.topic_author_network(_papers(spark, base_dir))


def approx_top_title_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 most frequent title words with their counts."""
    return sketches.approx_top_title_terms(_docs(spark, base_dir))


# ---------------------------------------------------------------- papers and authors

def paper_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current record per paper: highest version, most recently ingested."""
    return papers.paper_latest_version(_papers(spark, base_dir))


def paper_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions seen for every revised paper, with first and latest-version sightings."""
    return papers.paper_version_history(_papers(spark, base_dir))


def papers_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct papers per month of first submission, and how many were revised."""
    return papers.papers_per_month(_papers(spark, base_dir))


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct papers per category label."""
    return papers.category_counts(_papers(spark, base_dir))


def category_trend_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct papers per submission month and category."""
    return papers.category_trend_monthly(_papers(spark, base_dir))


def ingest_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from submission to first ingestion, per month of first ingestion."""
    return papers.ingest_latency(_papers(spark, base_dir))


def newest_papers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 most recently submitted distinct papers."""
    return ranking.newest_papers(_papers(spark, base_dir))


def author_paper_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct papers and first sighting per author."""
    return authors.author_paper_counts(_papers(spark, base_dir))


def top_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten authors with the most distinct papers."""
    return authors.top_authors(_papers(spark, base_dir))


def coauthor_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Author pairs sharing at least two distinct papers."""
    return authors.coauthor_pairs(_papers(spark, base_dir))


def author_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collaboration clusters: connected components of the co-authorship graph."""
    return authors.author_clusters(_papers(spark, base_dir))


def influential_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors by their standing in the co-authorship network."""
    return authors.influential_authors(_papers(spark, base_dir))


def new_authors_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors seen for the first time, per month of ingestion."""
    return authors.new_authors_by_month(_papers(spark, base_dir))


def approx_distinct_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct authors per paper category."""
    return sketches.approx_distinct_authors(_papers(spark, base_dir))


# ---------------------------------------------------------------- repositories

def repo_paper_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories whose description, topics or READMEs mention a paper, by its id or a title."""
    return mentions.repo_mentions(_repos(spark, base_dir), _readmes(spark, base_dir), _papers(spark, base_dir)).drop(
        "first_at")


def paper_adoption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per paper that repositories mention: how many do, since when, and their stars."""
    return mentions.paper_adoption(_repos(spark, base_dir), _readmes(spark, base_dir), _papers(spark, base_dir))


def repo_latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest ingested snapshot of every repository, with its snapshot count."""
    return repos.repo_latest_snapshot(_repos(spark, base_dir))


def repo_renames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories seen under more than one full name."""
    return repos.repo_renames(_repos(spark, base_dir))


def repo_star_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star gain between each repository's first and last snapshot."""
    return repos.repo_star_momentum(_repos(spark, base_dir))


def trending_repos(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 repositories with the largest star gain in the final seven days."""
    return repos.trending_repos(_repos(spark, base_dir))


def repo_language_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star gain over the final 28 days summed per programming language."""
    return repos.language_momentum(_repos(spark, base_dir))


def daily_repo_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each repository's daily star maximum and snapshot count."""
    return repos.daily_repo_stars(_repos(spark, base_dir))


def language_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories and snapshot rows per programming language."""
    return repos.language_counts(_repos(spark, base_dir))


def repo_topic_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct repositories per lower-cased topic label."""
    return repos.repo_topic_counts(_repos(spark, base_dir))


def recently_updated_repos(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30 most recently updated distinct repositories."""
    return ranking.recently_updated_repos(_repos(spark, base_dir))


def approx_distinct_repos_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct repositories seen per ingestion day."""
    return sketches.approx_distinct_repos_daily(_repos(spark, base_dir))


def star_percentiles_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile stars per language."""
    return sketches.star_percentiles_by_language(_repos(spark, base_dir))


# ---------------------------------------------------------------- quality

def duplicate_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated rows in each landed and raw table."""
    tables = ("feed_pages", "paper_records", "repo_records", "doc_snapshots")
    return quality.duplicate_row_report({name: read_table(spark, base_dir, name) for name in tables})


def timestamp_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Empty, unreadable and NULL timestamp strings per raw table and column."""
    return quality.timestamp_parse_failures(_papers(spark, base_dir), _repos(spark, base_dir))


def validate_raw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the rules later stages rely on, per rule."""
    return quality.validate_raw_records(_papers(spark, base_dir), _repos(spark, base_dir))


def source_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: rows, ingestion runs, last run and newest item."""
    return quality.source_freshness(_papers(spark, base_dir), _repos(spark, base_dir))


def fetch_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each landed page brought in that was new, and what it shares with the fetch before it."""
    return fetches.fetch_yield(_pages(spark, base_dir))


def payload_status_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct payloads per fetch day, source and parse outcome. Copies are dropped after
    parsing, so that no payload text is shuffled."""
    outcomes = feeds.distinct_payloads(feeds.payload_outcomes(_pages(spark, base_dir)))
    return outcomes.groupBy(utc_date(F.col("fetched_at")).alias("fetch_date"), "source", "status").agg(
        F.count(F.lit(1)).alias("n_payloads"), F.sum("n_records").cast("long").alias("n_records"))


# ---------------------------------------------------------------- landed payloads

def _distinct_source_pages(spark, base_dir, source):
    return feeds.distinct_payloads(_pages(spark, base_dir).filter(F.col("source") == source))


def parse_paper_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Atom feed payloads parsed into one row per entry, strings untyped."""
    return feeds.parse_paper_feed(_distinct_source_pages(spark, base_dir, feeds.PAPER_SOURCE))


def parse_repo_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search payloads parsed into one row per item, defaults only for absent keys."""
    return feeds.parse_repo_search(_distinct_source_pages(spark, base_dir, feeds.REPO_SOURCE))


def type_papers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed feed entries with published and updated read as UTC timestamps."""
    parsed = parse_paper_feed(spark, base_dir)
    return ingest.type_papers(parsed, ingested_at=False).select(
        "payload_id", "id", "published", "updated", "published_ts", "updated_ts")


def type_repos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed search items with created_at and updated_at read as UTC timestamps."""
    parsed = parse_repo_search(spark, base_dir)
    return ingest.type_repos(parsed, ingested_at=False).select(
        "payload_id", "id", "created_at", "updated_at", "created_at_ts", "updated_at_ts")


def archive_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every landed payload once."""
    path = workspace.run_dir(spark, "archive")
    return ingest.archive_payloads(_pages(spark, base_dir), path)


def ingest_papers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the landed feeds and replace the raw paper table with their entries."""
    root = workspace.run_dir(spark, "ingest")
    table, written = ingest.ingest_papers(_pages(spark, base_dir), root)
    spark.createDataFrame([(written,)], "rows_written long").write.parquet(f"{root}/rows_written")
    return table


def ingest_repos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the landed searches and replace the raw repository table with their items."""
    root = workspace.run_dir(spark, "ingest")
    table, written = ingest.ingest_repos(_pages(spark, base_dir), root)
    spark.createDataFrame([(written,)], "rows_written long").write.parquet(f"{root}/rows_written")
    return table


def ingest_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest both sources in one run; one outcome row per payload."""
    return ingest.ingest_all(_pages(spark, base_dir), workspace.run_dir(spark, "ingest")).outcomes


def quarantine_bad_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest everything and return the payloads set aside as empty or malformed."""
    root = workspace.run_dir(spark, "ingest")
    ingest.ingest_all(_pages(spark, base_dir), root)
    return ingest.read_quarantine(spark, root)


def reingest_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest all pages, then re-parse the archived paper feeds of June 2025
    and replace only those days in the raw paper table."""
    root = workspace.run_dir(spark, "ingest")
    ingest.ingest_all(_pages(spark, base_dir), root)
    return ingest.reingest_window(spark, root, REINGEST_START, REINGEST_END)


def refresh_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every stage from landed pages to tagged documents; rows written per stage."""
    return build.refresh_all(_pages(spark, base_dir), workspace.run_dir(spark, "refresh"))


# ---------------------------------------------------------------- streams

def _stream_dirs(spark, name):
    root = workspace.run_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_daily_repo_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming: daily star maximum per repository, late snapshots included."""
    sink, ck = _stream_dirs(spark, "stream_daily_repo_stars")
    return streams.daily_repo_stars(spark, table_path(base_dir, "repo_records"), sink, ck)


def stream_repo_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming: latest snapshot per repository, upserted as records arrive."""
    sink, ck = _stream_dirs(spark, "stream_repo_latest")
    return streams.repo_latest(spark, table_path(base_dir, "repo_records"), sink, ck)


def stream_topic_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming: tagged rows per ingestion hour and topic, late rows included."""
    sink, ck = _stream_dirs(spark, "stream_topic_counts_hourly")
    return streams.topic_counts_hourly(spark, table_path(base_dir, "doc_snapshots"), sink, ck)


def stream_focus_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming: one alert per document the first time it matches the focus keywords."""
    sink, ck = _stream_dirs(spark, "stream_focus_alerts")
    return streams.focus_alerts(spark, table_path(base_dir, "doc_snapshots"), sink, ck)


def stream_dedupe_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming: each landed payload passed downstream once."""
    sink, ck = _stream_dirs(spark, "stream_dedupe_payloads")
    return streams.dedupe_payloads(spark, table_path(base_dir, "feed_pages"), sink, ck)


def stream_ingest_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming: continuous ingestion with exactly-once records and outcomes."""
    root, ck = _stream_dirs(spark, "stream_ingest_payloads")
    return streams.ingest_payloads(spark, table_path(base_dir, "feed_pages"), root, ck)


def stream_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming: the cleaned, tagged document table, kept current from landed pages."""
    table, ck = _stream_dirs(spark, "stream_documents")
    return streams.current_documents(spark, table_path(base_dir, "feed_pages"), table, ck)


def source_silence_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming: sources that landed no page for more than 72 hours, while it lasts and after."""
    sink, ck = _stream_dirs(spark, "source_silence_alerts")
    return streams.source_silence_alerts(spark, table_path(base_dir, "feed_pages"), sink, ck)
