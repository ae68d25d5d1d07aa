"""Jobs that write: replacement, idempotence, keeping the previous table,
windows, merges and the full refresh."""

import datetime as dt
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from research_signals import presets
from research_signals.operators import documents, keywords
from research_signals.plans import build
from research_signals.tables import read_table
from tests.compare import canon


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_build_documents_writes_and_validates(spark, sf001):
    papers, repos = read_table(spark, sf001, "paper_records"), read_table(spark, sf001, "repo_records")
    out = _fresh() + "/documents"
    res = build.build_documents(papers, repos, out)
    built = canon(documents.build_documents(papers, repos).collect())
    assert canon(res.documents.collect()) == built
    counts = {r.source: r.n_rows for r in res.written_counts.collect()}
    assert counts[None] == len(built) == sum(v for k, v in counts.items() if k is not None)
    report = {r.source: (r.rows_before, r.rows_after) for r in res.cleaning_report.collect()}
    assert report[None][1] == len(built)
    assert report[None][0] == papers.count() + repos.count()
    # a second build replaces the first
    res2 = build.build_documents(papers, repos, out)
    assert res2.documents.count() == len(built)


def test_cleaning_is_idempotent(spark, odd_dir):
    docs = read_table(spark, odd_dir, "doc_snapshots")
    once = documents.clean_documents(docs)
    assert canon(documents.clean_documents(once).collect()) == canon(once.collect())


def test_cleaning_edge_cases(spark):
    # Rows made up for the test.
    rows = [("arxiv", "t1", "   ", " x "), ("arxiv", "t2", "", None), ("arxiv", "t3", "", "\n"),
            ("arxiv", "t4", "same", "row"), ("arxiv", "t4", "same", "row")]
    df = spark.createDataFrame(rows, "source string, doc_id string, title string, body_text string")
    got = sorted(tuple(r) for r in documents.clean_documents(df).collect())
    assert got == [("arxiv", "t1", None, "x"), ("arxiv", "t3", None, "\n"),
                   ("arxiv", "t4", "same", "row"), ("arxiv", "t4", "same", "row")]


def test_keyword_filter_rules(spark, sf001):
    docs = read_table(spark, sf001, "doc_snapshots")
    with pytest.raises(ValueError):
        keywords.keyword_filter(docs, [])
    assert keywords.keyword_filter(docs, [""]).count() == docs.count()
    small = keywords.keyword_filter(docs, ["agent"]).count()
    more = keywords.keyword_filter(docs, ["agent", "benchmark"]).count()
    assert more >= small
    spread = keywords.focus_filter(docs.repartition(7)).count()
    assert spread == keywords.focus_filter(docs.coalesce(1)).count()


def test_matching_examples(spark):
    # Titles made up for the test; body and tags NULL unless given.
    cases = [
        ("training", None, None, True, False, []),
        ("information retrieval", None, None, False, True, []),
        ("reagent controller", None, None, False, True, []),
        ("benchmarking", None, None, False, True, []),
        ("tool-use", None, None, False, False, ["agents"]),
        ("tool\nuse", None, None, False, False, []),
        ("tool", "use", None, False, True, ["agents"]),
        ("Red Teaming", None, None, False, False, ["llm_eval", "ai_safety"]),
        ("agentic benchmark risk", None, None, False, True, ["llm_eval", "ai_safety", "agents"]),
        ("éagent", None, None, False, True, []),
        ("sorting", None, ["cs.AI", "agent"], True, True, []),
    ]
    df = spark.createDataFrame([(i, "x", t, b, g) for i, (t, b, g, *_) in enumerate(cases)],
                               "i int, source string, title string, body_text string, tags array<string>")
    from research_signals.operators import topics
    out = (topics.tag_documents(df)
           .withColumn("ai", keywords.keyword_predicate(presets.AI_KEYWORDS))
           .withColumn("focus", keywords.keyword_predicate(presets.FOCUS_KEYWORDS))
           .orderBy("i").collect())
    for r, (t, b, g, ai, focus, tags) in zip(out, cases):
        assert (r.ai, r.focus, r.topic_tags) == (ai, focus, tags), t


def test_upsert_is_idempotent_and_keeps_latest(spark, sf001):
    docs = read_table(spark, sf001, "doc_snapshots")
    path = _fresh() + "/merged"
    first = canon(build.upsert_documents(spark, path, docs).collect())
    again = canon(build.upsert_documents(spark, path, docs).collect())
    assert first == again
    ids = docs.filter(F.col("doc_id") != "arxiv:").select("doc_id").distinct().count()
    assert len(first) == ids
    latest = {r.doc_id: r.m for r in docs.groupBy("doc_id").agg(F.max("ingested_at").alias("m")).collect()}
    for r in build.upsert_documents(spark, path, docs.limit(0)).collect():
        assert r.ingested_at == latest[r.doc_id]


def test_a_merge_leaves_stored_files_alone(spark, sf001):
    docs = read_table(spark, sf001, "doc_snapshots")
    path = _fresh() + "/merged"
    build.upsert_documents(spark, path, docs)
    files = lambda: {(str(f), f.stat().st_mtime_ns) for f in pathlib.Path(path).rglob("*.parquet")}
    before = files()
    newer = docs.limit(30).withColumns({"ingested_at": F.lit(dt.datetime(2030, 1, 1)), "title": F.lit("new")})
    merged = canon(build.upsert_documents(spark, path, newer).collect())
    assert before < files()
    assert sum("new" in map(str, r) for r in merged) == newer.filter("doc_id <> 'arxiv:'").select("doc_id").distinct().count()
    build.compact_documents(spark, path)
    assert canon(build.read_documents(spark, path).collect()) == merged
    assert spark.read.parquet(path).count() == len(merged)


def test_refresh_all_stage_counts(spark, sf001):
    pages = read_table(spark, sf001, "feed_pages")
    root = _fresh()
    stages = {r.stage: r.n_rows for r in build.refresh_all(pages, root, dt.datetime(2026, 1, 1)).collect()}
    assert stages["tagged_documents"] == stages["documents"]
    assert stages["documents"] <= stages["raw_papers"] + stages["raw_repos"]
    assert stages["focus_subset"] <= stages["documents"] and stages["ai_subset"] <= stages["documents"]
    again = {r.stage: r.n_rows for r in build.refresh_all(pages, root, dt.datetime(2026, 1, 1)).collect()}
    assert again == stages
    from research_signals import jobs
    assert stages["raw_papers"] == jobs.parse_paper_feed(spark, sf001).count()
    assert stages["raw_repos"] == jobs.parse_repo_search(spark, sf001).count()
    docs = spark.read.parquet(f"{root}/documents")
    assert stages["documents"] == docs.count()
    assert stages["ai_subset"] == keywords.ai_filter(docs).count()
    assert stages["focus_subset"] == keywords.focus_filter(docs).count()
