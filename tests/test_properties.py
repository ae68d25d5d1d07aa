"""Properties that must hold for any input: cleaning is idempotent, unions
add up, more keywords never keep fewer rows, tags agree with flags, and
results do not depend on partitioning. Inputs are generated, including
blank, space-only, newline and non-ASCII values."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from research_signals import presets
from research_signals.functions.ids import paper_source_id
from research_signals.operators import counts, documents, keywords, topics
from research_signals.schemas import DOCUMENTS

WORDS = ["agent", "agents", "tool use", "tool-use", "Red Teaming", "eval", "retrieval", "éagent", "AI",
         "training", "benchmark", " ", "\n", "\t", "x", "é", "ü", "risk", "control", "ＡＩ", ""]
text = st.one_of(st.none(), st.lists(st.sampled_from(WORDS), max_size=6).map(" ".join),
                 st.lists(st.sampled_from(WORDS), max_size=4).map("".join))
tags = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(["cs.AI", "agent", "llm", ""])),
                                     max_size=3))
doc = st.tuples(st.sampled_from(["arxiv", "github"]), st.sampled_from(["d1", "d2", "d3"]), text, text, tags)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _docs(spark, rows):
    full = [(s, i, i, t, b, None, g, "u", None, None, None, None, dt.datetime(2026, 1, 1)) for s, i, t, b, g in rows]
    return spark.createDataFrame(full, DOCUMENTS)


def _rows(df):
    return sorted(map(repr, df.collect()))


@SETTINGS
@given(st.lists(doc, max_size=12))
def test_cleaning_idempotent_and_partition_free(spark, rows):
    df = _docs(spark, rows)
    once = documents.clean_documents(df)
    assert _rows(documents.clean_documents(once)) == _rows(once)
    assert _rows(documents.clean_documents(df.repartition(3))) == _rows(once)


@SETTINGS
@given(st.lists(doc, max_size=12), st.lists(st.sampled_from(WORDS[:-1]), min_size=1, max_size=3),
       st.sampled_from(WORDS[:-1]))
def test_more_keywords_never_keep_fewer(spark, rows, kws, extra):
    df = _docs(spark, rows)
    base = keywords.keyword_filter(df, kws).count()
    assert keywords.keyword_filter(df, kws + [extra]).count() >= base
    direct = [r for r in rows
              if any(k.lower() in " ".join([r[2] or "", r[3] or "", " ".join(t for t in (r[4] or []) if t is not None)]).lower()
                     for k in kws)]
    assert base == len(direct)


@SETTINGS
@given(st.lists(doc, max_size=12))
def test_tags_agree_with_flags(spark, rows):
    tagged = topics.tag_documents(_docs(spark, rows)).collect()
    for r in tagged:
        flagged = [t for t in presets.TOPIC_KEYWORDS if r[f"is_{t}"]]
        assert r.topic_tags == flagged
        assert all(r[f"is_{t}"] is not None for t in presets.TOPIC_KEYWORDS)


@SETTINGS
@given(st.lists(doc, max_size=8), st.lists(doc, max_size=8))
def test_union_counts_add_up(spark, a, b):
    u = documents.union_sources(_docs(spark, a), _docs(spark, b))
    assert counts.count_total(u).first().n_rows == len(a) + len(b)
    totals = {r.source: r.n_rows for r in counts.counts_with_total(u).collect()}
    assert totals[None] == len(a) + len(b)
    assert sum(v for k, v in totals.items() if k is not None) == totals[None]


def test_paper_id_examples(spark):
    ids = ["http://arxiv.org/abs/2401.00001v2", "http://arxiv.org/abs/cs/0000002v1", "urn:paper:1", "", "abs/",
           "x/abs/abs/y", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [r.s for r in df.select(paper_source_id(F.col("id")).alias("s")).collect()]
    assert got == ["2401.00001v2", "cs/0000002v1", "", "", "", "abs/y", None]
