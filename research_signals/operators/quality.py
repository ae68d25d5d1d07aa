"""Data-quality reports over the landed and raw tables. Violations are reported
as data; nothing here fails a job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from research_signals.functions.ids import paper_source_id
from research_signals.functions.timestamps import parse_iso_timestamp


def _stack(totals: DataFrame, rows: list[tuple[list, str]]) -> DataFrame:
    """Turn one wide row of totals into several rows, one per struct spec."""
    return totals.select(F.explode(F.array(*[F.struct(*cols) for cols, _ in rows])).alias("r")).select("r.*")


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeated rows of each table.

    Rows are compared over all columns (NULL equal to NULL, arrays element by
    element). Long string columns are compared through a SHA-256 fingerprint
    plus their length, so the shuffle carries 40 bytes per string rather than
    the text itself.
    """
    parts = []
    for name, df in tables.items():
        key = []
        for f in df.schema.fields:
            c = F.col(f.name)
            if isinstance(f.dataType, T.StringType):
                key.append(F.struct(F.length(c).alias("n"), F.sha2(c, 256).alias("h")).alias(f.name))
            else:
                key.append(c.alias(f.name))
        grouped = df.select(*key).groupBy(*[f.name for f in df.schema.fields]).agg(
            F.count(F.lit(1)).alias("c"))
        parts.append(grouped.agg(
            F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_distinct",
                 (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated")))
    return reduce(DataFrame.unionByName, parts)


def _ts_failures(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    aggs = []
    for c in columns:
        v = F.col(c)
        aggs += [
            F.count_if(v == "").alias(f"{c}_empty"),
            F.count_if((v != "") & parse_iso_timestamp(v).isNull()).alias(f"{c}_bad"),
            F.count_if(v.isNull()).alias(f"{c}_null"),
        ]
    totals = df.agg(*aggs)
    return _stack(totals, [
        ([F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
          F.col(f"{c}_empty").alias("n_empty"), F.col(f"{c}_bad").alias("n_unreadable"),
          F.col(f"{c}_null").alias("n_null")], c)
        for c in columns
    ])


def timestamp_parse_failures(papers: DataFrame, repos: DataFrame) -> DataFrame:
    """Empty, unreadable and NULL timestamp strings per raw table and column."""
    return _ts_failures(papers, "paper_records", ["published", "updated"]).unionByName(
        _ts_failures(repos, "repo_records", ["created_at", "updated_at"]))


def _blank(c) -> F.Column:
    return F.coalesce(F.trim(c), F.lit("")) == ""


def validate_raw_records(papers: DataFrame, repos: DataFrame) -> DataFrame:
    """Violations per rule that later stages rely on, with the checked table's size."""
    p_rules = {
        "paper_no_source_id": F.coalesce(paper_source_id(F.col("id")), F.lit("")) == "",
        "paper_no_text": _blank(F.col("title")) & _blank(F.col("abstract")),
        "paper_bad_published": (F.col("published") != "") & F.col("published_ts").isNull(),
    }
    counts = ["stargazers_count", "forks_count", "open_issues_count"]
    r_rules = {
        "repo_no_id": F.coalesce(F.col("id"), F.lit("")) == "",
        "repo_no_text": _blank(F.col("repo_name")) & _blank(F.col("description")),
        "repo_bad_counts": reduce(lambda a, b: a | b,
                                  [F.col(c).isNull() | (F.col(c) < 0) for c in counts]),
        "repo_bad_created": (F.col("created_at") != "") & F.col("created_at_ts").isNull(),
    }

    def rules(df, spec):
        totals = df.agg(F.count(F.lit(1)).alias("n"),
                        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(k) for k, cond in spec.items()])
        return _stack(totals, [([F.lit(k).alias("rule"), F.col(k).alias("n_violations"),
                                 F.col("n").alias("n_rows")], k) for k in spec])

    return rules(papers, p_rules).unionByName(rules(repos, r_rules))


def doc_id_collisions(docs: DataFrame) -> DataFrame:
    """doc_ids on two or more rows, with distinct urls and ingestion times."""
    return docs.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("url").alias("n_urls"),
        F.count_distinct("ingested_at").alias("n_ingests"),
    ).filter(F.col("n_rows") >= 2)


def source_freshness(papers: DataFrame, repos: DataFrame) -> DataFrame:
    """Per source: rows, distinct ingestion runs, last run and newest item time."""
    def one(df, source, newest):
        return df.agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ingested_at").alias("n_runs"),
            F.max("ingested_at").alias("last_ingested_at"), F.max(newest).alias("newest_item_at"),
        ).select(F.lit(source).alias("source"), "*")
    return one(papers, "arxiv", "published_ts").unionByName(one(repos, "github", "updated_at_ts"))
