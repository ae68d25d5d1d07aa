"""Every job whose result SQL can state is checked against DuckDB on the
sample tables and on the small table copy with nulls, repeats and odd keys."""

import pytest

from research_signals import jobs, jobs_sql
from tests.compare import canon, duck_rows, first_diff

NAMES = sorted(jobs_sql.BY_JOB)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, name, where):
    base = request.getfixturevalue(where)
    got = canon(getattr(jobs, name)(spark, base).collect())
    want = canon(duck_rows(base, jobs_sql.BY_JOB[name]))
    assert len(got) == len(want), (name, len(got), len(want), first_diff(got, want))
    assert got == want, (name, first_diff(got, want))
