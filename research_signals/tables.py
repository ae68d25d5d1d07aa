"""Reading and writing the engine's Parquet tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from research_signals import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` inside `base_dir` (one Parquet file or folder per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet file or folder as a table, with a declared schema when given.

    Column selection and filters applied later reach the scan, so a report that
    needs two columns reads two columns.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the named tables (feed_pages, paper_records, repo_records,
    doc_snapshots) from `base_dir` with its declared schema."""
    return scan_parquet(spark, table_path(base_dir, name), schemas.TABLES.get(name))


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 num_files: int | None = None) -> None:
    """Replace the table at `path` with the rows of `df`.

    The new version is written beside the old one and takes its place by a
    rename when it is complete, so a failed write leaves the old table as it
    was. The replaced version stays at `<path>.replaced-<id>` until someone
    removes it. Files are written in parallel; pass `num_files` only when a
    fixed file count is wanted, which costs a shuffle.
    """
    if num_files is not None:
        df = df.repartition(num_files)
    run = uuid.uuid4().hex[:12]
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{path}.new-{run}")
    hadoop = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop(path).getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop(path)) and not fs.rename(hadoop(path), hadoop(f"{path}.replaced-{run}")):
        raise OSError(f"cannot set aside the old table at {path}")
    if not fs.rename(hadoop(f"{path}.new-{run}"), hadoop(path)):
        raise OSError(f"cannot move the new table to {path}")


def clustered_by(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    Without it every task writes one file into every partition folder it
    holds rows for (tasks x folders small files). The REBALANCE hint shuffles
    by the partition columns and lets adaptive execution split an oversized
    partition (a hot day or bucket) into advisory-size pieces and merge small
    ones, so each folder gets a few files of sensible size.
    """
    return df.hint("rebalance", *partition_cols)
