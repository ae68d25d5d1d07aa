"""Identifier expressions for papers: source id, base id and version."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def paper_source_id(paper_id: Column) -> Column:
    """Everything after the first 'abs/' in a paper id, version suffix included.

    '' when the id has no 'abs/' followed by at least one character; NULL stays
    NULL. Case is kept and nothing is trimmed.
    """
    return F.regexp_extract(paper_id, r"(?s)abs/(.+)", 1)


def paper_doc_id(source_id: Column) -> Column:
    return F.concat(F.lit("arxiv:"), source_id)


def repo_doc_id(repo_id: Column) -> Column:
    return F.concat(F.lit("github:"), repo_id)


def paper_base_id(source_id: Column) -> Column:
    """The source id without a trailing 'v' plus digits."""
    return F.regexp_replace(source_id, r"v[0-9]+\z", "")


def paper_version(source_id: Column) -> Column:
    """The digits of a trailing 'v<digits>' as an int; 0 when there is none."""
    digits = F.regexp_extract(source_id, r"v([0-9]+)\z", 1)
    return F.coalesce(digits.try_cast("int"), F.lit(0))
