"""Tables survive a failed replacement, and a re-read window loses days that yield nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from research_signals import tables
from research_signals.operators import insights
from research_signals.workspace import run_dir


def test_a_failed_write_leaves_the_old_table(spark):
    path = f"{run_dir(spark, 'safety')}/table"
    tables.sink_parquet(spark.range(10), path)
    with pytest.raises(Exception, match="made up failure"):
        tables.sink_parquet(spark.range(5).select(F.raise_error(F.lit("made up failure")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 10
    tables.sink_parquet(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_short_terms_are_found(spark):
    titles = [("LLM rag 模型", dt.datetime(2026, 1, 5))] * 4 + [("earlier words", dt.datetime(2025, 6, 5))] * 8
    docs = spark.createDataFrame([(f"d{i}", *t) for i, t in enumerate(titles)],
                                 "doc_id string, title string, published_at timestamp")
    repos = spark.createDataFrame([], "id string, topics array<string>, created_at_ts timestamp")
    assert {r.term for r in insights.emerging_terms(docs, repos).collect()} == {"llm", "rag", "模型"}
