"""Declared schemas of every table the engine reads or writes.

Schemas are declared rather than inferred so that an empty input, an all-NULL
column or an always-empty array still yields the same table shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampType()
_STRS = T.ArrayType(T.StringType())

FEED_PAGES = T.StructType([
    T.StructField("source", _S),
    T.StructField("payload_id", _S),
    T.StructField("payload", _S),
    T.StructField("fetched_at", _TS),
])

PARSED_PAPER_FIELDS = [
    T.StructField("id", _S),
    T.StructField("title", _S),
    T.StructField("abstract", _S),
    T.StructField("published", _S),
    T.StructField("updated", _S),
    T.StructField("authors", _STRS),
    T.StructField("categories", _STRS),
]

RAW_PAPERS = T.StructType(
    [T.StructField("source", _S)]
    + PARSED_PAPER_FIELDS
    + [
        T.StructField("published_ts", _TS),
        T.StructField("updated_ts", _TS),
        T.StructField("ingested_at", _TS),
    ]
)

PARSED_REPO_FIELDS = [
    T.StructField("id", _S),
    T.StructField("repo_name", _S),
    T.StructField("full_name", _S),
    T.StructField("description", _S),
    T.StructField("html_url", _S),
    T.StructField("language", _S),
    T.StructField("stargazers_count", _L),
    T.StructField("forks_count", _L),
    T.StructField("open_issues_count", _L),
    T.StructField("created_at", _S),
    T.StructField("updated_at", _S),
    T.StructField("topics", _STRS),
]

RAW_REPOS = T.StructType(
    [T.StructField("source", _S)]
    + PARSED_REPO_FIELDS
    + [
        T.StructField("created_at_ts", _TS),
        T.StructField("updated_at_ts", _TS),
        T.StructField("ingested_at", _TS),
    ]
)

DOCUMENTS = T.StructType([
    T.StructField("source", _S),
    T.StructField("source_id", _S),
    T.StructField("doc_id", _S),
    T.StructField("title", _S),
    T.StructField("body_text", _S),
    T.StructField("authors", _STRS),
    T.StructField("tags", _STRS),
    T.StructField("url", _S),
    T.StructField("published_at", _TS),
    T.StructField("updated_at", _TS),
    T.StructField("language", _S),
    T.StructField("stars", _L),
    T.StructField("ingested_at", _TS),
])

REPO_READMES = T.StructType([
    T.StructField("repo_id", _S),
    T.StructField("readme", _S),
    T.StructField("fetched_at", _TS),
])

DOCUMENT_COLUMNS = [f.name for f in DOCUMENTS.fields]

# Table name -> schema, for the tables the engine reads from a base folder.
TABLES = {
    "feed_pages": FEED_PAGES,
    "paper_records": RAW_PAPERS,
    "repo_records": RAW_REPOS,
    "doc_snapshots": DOCUMENTS,
    "repo_readmes": REPO_READMES,
}
