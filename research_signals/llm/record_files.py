"""Token sequences in files of length-delimited binary records, with an offset index.

A record is
    length of the data        8 bytes
    masked CRC-32 of those    4 bytes
    data                      doc_id (8 bytes), bytes per id (1 byte: 2 or 4), ids
    masked CRC-32 of the data 4 bytes
    line feed                 1 byte
with all numbers little-endian. Spark's own text writer puts the files in place and adds
the line feed, and its binary reader reads them, so any store that Spark reaches will do and
a lost task leaves no partial file. The index, a Parquet table, gives each record's file and
offset, for reads in shuffled order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from research_signals.llm.token_ids import word_tokenizer

_HEAD, _ID = struct.Struct("<QI"), struct.Struct("<qB")


def masked_crc(data: bytes) -> int:
    """A CRC-32, rotated and shifted, so that a checksum of checksums stays useful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int, ids: np.ndarray) -> bytes:
    """A record without its closing line feed."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    data = _ID.pack(doc_id, width) + ids.astype(f"<u{width}").tobytes()
    size = struct.pack("<Q", len(data))
    return size + struct.pack("<I", masked_crc(size)) + data + struct.pack("<I", masked_crc(data))


def read_record(content: bytes, offset: int = 0) -> tuple[int, np.ndarray, int]:
    """doc_id, ids and the offset of the next record; raises ValueError on a damaged one."""
    size, crc = _HEAD.unpack_from(content, offset)
    if crc != masked_crc(content[offset:offset + 8]):
        raise ValueError(f"damaged length at byte {offset}")
    at = offset + _HEAD.size
    data = content[at:at + size]
    if content[at + size:at + size + 5] != struct.pack("<I", masked_crc(data)) + b"\n":
        raise ValueError(f"damaged data at byte {offset}")
    doc_id, width = _ID.unpack_from(data)
    return doc_id, np.frombuffer(data, f"<u{width}", offset=_ID.size).astype("<u4"), at + size + 5


def write_records(documents: DataFrame, folder: str, tokenizer: str, keeps_spaces: bool, end_id: int) -> None:
    """Encode every text of `documents` (doc_id, text) with the tokenizer file, add
    `end_id`, and write the records in ascending doc_id order to `folder`/records, a new
    folder, and their index to `folder`/index. A null text is an empty one."""
    spark = documents.sparkSession

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = word_tokenizer(tokenizer, keeps_spaces), np.array([end_id], np.uint32)
        for batch in batches:
            yield pd.DataFrame({"record": [
                frame(doc_id, np.concatenate([ids, end]))
                for doc_id, ids in zip(batch["doc_id"], words.encode_each(batch["text"].tolist()), strict=True)]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(encode, "record binary").select(F.col("record").cast("string")).write.text(f"{folder}/records")
    index = read_files(spark, folder, lambda doc_id, ids: (), "")
    index.write.parquet(f"{folder}/index")


def read_files(spark: SparkSession, folder: str, describe, columns: str) -> DataFrame:
    """(file, offset, doc_id, ...) for every record, checksums verified; `describe` gives the
    values of `columns` from a record's doc_id and ids."""
    kind = "file string, offset long, doc_id long" + (columns and f", {columns}")
    names = [part.split()[0] for part in kind.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows, at = [], 0
                while at < len(content):
                    doc_id, ids, after = read_record(content, at)
                    rows.append((path, at, doc_id, *describe(doc_id, ids)))
                    at = after
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records")
    return files.select("path", "content").mapInPandas(parse, kind)
