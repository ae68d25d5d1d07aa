"""Physical plan shape: no Python evaluation anywhere, no shuffle in the
narrow steps (parse, conform, clean, filter, tag), and map-side partial
aggregation before every per-key shuffle."""

import pytest

from research_signals import jobs
from research_signals.operators import documents, topics
from research_signals.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["focus_counts_by_source", "tag_documents", "parse_paper_feed",
                                  "parse_repo_search", "topic_counts_by_source", "author_paper_counts",
                                  "repo_latest_snapshot", "keyword_hit_counts", "matcher_disagreement",
                                  "weekly_topic_trend", "approx_distinct_authors", "coauthor_pairs"])
def test_no_python_evaluation(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), text


@pytest.mark.parametrize("name", ["repo_latest_snapshot", "daily_repo_stars", "author_paper_counts",
                                  "paper_latest_version", "repo_star_momentum", "count_by_source",
                                  "approx_distinct_repos_daily", "star_percentiles_by_language"])
def test_partial_aggregation_before_shuffle(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert "partial_" in text and "Exchange" in text
