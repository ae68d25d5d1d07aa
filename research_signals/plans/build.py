"""Document jobs: build the document table, publish keyword subsets, tag
topics, merge new rows into a stored table, and refresh everything in order."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from research_signals import presets
from research_signals.operators import counts, documents, keywords, topics
from research_signals.plans import ingest
from research_signals.tables import sink_parquet


@dataclass
class BuildResult:
    documents: DataFrame  # the document table read back from storage
    cleaning_report: DataFrame  # per source and total: rows before and after cleaning
    written_counts: DataFrame  # per source and total, from the stored table


def build_documents(papers: DataFrame, repos: DataFrame, out_path: str) -> BuildResult:
    """Conform, union and clean both raw tables; replace the document table at
    `out_path`; report counts before and after cleaning and re-read the stored
    table for its counts.

    Conforming and cleaning are narrow, so the write is one stage per input
    file split. The reports are small aggregates stored next to the table.
    """
    spark = papers.sparkSession
    report = counts.cleaning_report(papers, repos)
    sink_parquet(report, f"{out_path}_cleaning_report")
    sink_parquet(documents.build_documents(papers, repos), out_path)
    stored = spark.read.parquet(out_path)
    sink_parquet(counts.counts_with_total(stored), f"{out_path}_counts")
    return BuildResult(
        documents=stored,
        cleaning_report=spark.read.parquet(f"{out_path}_cleaning_report"),
        written_counts=spark.read.parquet(f"{out_path}_counts"),
    )


@dataclass
class SubsetResult:
    subset: DataFrame  # the subset read back from storage
    counts: DataFrame  # per source plus total, of the rows written
    sample: DataFrame  # five repeatable rows of the stored subset


def publish_subset(docs: DataFrame, keyword_list: list[str], out_path: str) -> SubsetResult:
    """Filter documents by keywords, replace the subset table at `out_path`,
    re-read it, and store its total and per-source counts and a five-row
    sample next to it (`<out_path>_counts`, `<out_path>_sample`).

    The counts come from the stored subset, so they report what was written.
    """
    spark = docs.sparkSession
    sink_parquet(keywords.keyword_filter(docs, keyword_list), out_path)
    stored = spark.read.parquet(out_path)
    sink_parquet(counts.counts_with_total(stored), f"{out_path}_counts")
    sink_parquet(counts.preview(stored), f"{out_path}_sample")
    return SubsetResult(subset=stored, counts=spark.read.parquet(f"{out_path}_counts"),
                        sample=spark.read.parquet(f"{out_path}_sample"))


def publish_ai_subset(docs: DataFrame, out_path: str) -> SubsetResult:
    return publish_subset(docs, presets.AI_KEYWORDS, out_path)


def publish_focus_subset(docs: DataFrame, out_path: str) -> SubsetResult:
    return publish_subset(docs, presets.FOCUS_KEYWORDS, out_path)


def write_tagged_documents(docs: DataFrame, out_path: str) -> DataFrame:
    """Tag every document and replace the tagged table at `out_path`."""
    sink_parquet(topics.tag_documents(docs), out_path)
    return docs.sparkSession.read.parquet(out_path)


def refresh_all(pages: DataFrame, root: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Run every stage in order, each reading what the previous one wrote:
    ingest both sources, build documents from the raw tables just written,
    publish both subsets and tag the documents.

    Returns one row per stage with the rows that stage wrote. A source that
    fails or yields nothing does not stop the run.
    """
    spark = pages.sparkSession
    ing = ingest.ingest_all(pages, root, ingested_at)
    built = build_documents(ing.raw_papers, ing.raw_repos, f"{root}/documents")
    docs = built.documents
    ai = publish_ai_subset(docs, f"{root}/ai_subset")
    focus = publish_focus_subset(docs, f"{root}/focus_subset")
    tagged = write_tagged_documents(docs, f"{root}/tagged_documents")
    stages = [
        ("raw_papers", ing.raw_papers),
        ("raw_repos", ing.raw_repos),
        ("documents", docs),
        ("ai_subset", ai.subset),
        ("focus_subset", focus.subset),
        ("tagged_documents", tagged),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")
             for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    sink_parquet(out, f"{root}/stage_counts")
    return spark.read.parquet(f"{root}/stage_counts")


def latest_per_doc(candidates: DataFrame) -> DataFrame:
    """One row per doc_id: a row with the latest ingested_at; among rows
    ingested at the same time, the greatest in column order, so merging is
    repeatable."""
    rest = [c for c in candidates.columns if c not in ("doc_id", "ingested_at")]
    pick = F.max(F.struct("ingested_at", *rest))
    return candidates.groupBy("doc_id").agg(pick.alias("r")).select(
        "doc_id", *[f"r.{c}" for c in candidates.columns if c != "doc_id"])


def read_documents(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged document table at `table_path`: for each doc_id the row ingested last."""
    return latest_per_doc(spark.read.parquet(table_path).drop("delta"))


def upsert_documents(spark: SparkSession, table_path: str, new_rows: DataFrame) -> DataFrame:
    """Merge new document rows into the table at `table_path` and return it.

    The rows are written beside what is stored, as a delta of their own, and
    reading keeps the latest row of each doc_id. A merge therefore costs what
    its new rows cost, and no stored file is read or changed. Applying the same
    rows again changes nothing but the number of deltas; `compact_documents`
    joins them. Rows with doc_id 'arxiv:' (no paper id) are not merged.
    """
    merged = latest_per_doc(new_rows.filter(F.col("doc_id") != "arxiv:"))
    merged.write.parquet(f"{table_path}/delta=d{uuid.uuid4().hex}")
    return read_documents(spark, table_path)


def compact_documents(spark: SparkSession, table_path: str) -> None:
    """Replace the table's deltas by one that holds the current rows only. Run it while nothing
    is merging into the table."""
    sink_parquet(read_documents(spark, table_path).withColumn("delta", F.lit("merged")), table_path, ["delta"])
