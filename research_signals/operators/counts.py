"""Row-count reports. Every report is a DataFrame, so it can be stored and
compared like any other result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from research_signals import presets
from research_signals.operators.documents import conform, normalize_text


def count_total(df: DataFrame) -> DataFrame:
    """Exactly one row, n_rows; 0 for an empty table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def count_by_source(df: DataFrame) -> DataFrame:
    """Rows per source value (partial and final hash aggregate)."""
    return df.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"))


def with_total_row(per_source: DataFrame, value_cols: list[str]) -> DataFrame:
    """Append a total row (source NULL) that is present even for empty input.

    The total is a global aggregate over the small per-source result, so the
    table is scanned once (the per-source exchange is reused).
    """
    total = per_source.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in value_cols])
    total = total.select(F.lit(None).cast("string").alias("source"), *value_cols)
    return per_source.select("source", *value_cols).unionByName(total)


def counts_with_total(df: DataFrame) -> DataFrame:
    """Per-source row counts plus a total row whose source is NULL."""
    return with_total_row(count_by_source(df), ["n_rows"])


def cleaning_report(papers: DataFrame, repos: DataFrame) -> DataFrame:
    """Conformed rows per source before cleaning and after it, plus a total row.

    One pass: the cleaning predicate is evaluated as a conditional count next
    to the plain count, instead of counting two separate plans.
    """
    conformed = normalize_text(conform(papers, repos))
    keep = F.coalesce(F.col("title"), F.col("body_text")).isNotNull()
    per_source = conformed.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(keep).alias("rows_after"))
    return with_total_row(per_source, ["rows_before", "rows_after"])


def preview(df: DataFrame, n: int = presets.PREVIEW_N,
            columns: tuple[str, ...] = ("source", "doc_id", "title")) -> DataFrame:
    """The first n rows of `columns`, ordered by each column ascending with NULL
    first, so the sample is the same on every run (a top-k, not a full sort)."""
    cols = list(columns)
    return df.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)
