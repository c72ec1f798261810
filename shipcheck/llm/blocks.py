"""Shuffling many small numeric records as blocks.

A record of a few integers costs far more as a Spark row than its own bytes.
Tasks therefore pack the records for each part of the key space into one binary
value.  Parts are several times as many as the session's shuffle partitions, so
their size follows ``spark.sql.shuffle.partitions`` like that of any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.session import scratch_path

BLOCK_SCHEMA = "part int, block binary"
PARTS_PER_PARTITION = 4
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Stands for a missing document id, which so comes after all others.
NO_ID = 2**63 - 1


def part_count(spark: SparkSession) -> int:
    return PARTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def to_blocks(key: np.ndarray, columns: Iterable[np.ndarray], parts: int) -> pa.RecordBatch:
    """Pack records, given as equally long 64-bit columns, by the part that ``key`` falls into."""
    part = (key.astype(np.uint64) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    records = np.stack([c.view(np.int64) for c in columns], axis=1)[order]
    names, first = np.unique(part[order], return_index=True)
    offsets = np.append(first, len(part)) * records.shape[1] * 8
    blocks = pa.Array.from_buffers(pa.binary(), len(names),
                                   [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(records.tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), blocks], ["part", "block"])


def gathered_blocks(records: Iterable[list[np.ndarray]], parts: int, at_once: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Pack many small sets of records together, by the part that their first column falls into."""
    waiting, count = [], 0
    for columns in records:
        waiting.append([c.view(np.int64) for c in columns])
        count += len(columns[0])
        if count >= at_once:
            joined = [np.concatenate(c) for c in zip(*waiting, strict=True)]
            yield to_blocks(joined[0], joined, parts)
            waiting, count = [], 0
    if count:
        joined = [np.concatenate(c) for c in zip(*waiting, strict=True)]
        yield to_blocks(joined[0], joined, parts)


def from_blocks(table: pa.Table, width: int) -> list[np.ndarray]:
    """The columns of all records in a part."""
    joined = b"".join(value.as_buffer() for value in table["block"])
    return list(np.frombuffer(joined, np.int64).reshape(-1, width).T.copy())


def keyed_texts(documents: DataFrame, id_column: str, text_column: str, whole_rows: bool = False) -> DataFrame:
    """Documents as ``doc``, ``digest`` and ``text``, none of them null, and the given ``row`` if wanted.

    ``digest`` tells apart rows that share an id but not the text.
    """
    text = F.coalesce(documents[text_column].cast("string"), F.lit(""))
    row = [F.struct(*(documents[c] for c in documents.columns if c != text_column)).alias("row")] if whole_rows else []
    return documents.select(document_key(documents[id_column]).alias("doc"),
                            F.xxhash64(text).alias("digest"), text.alias("text"), *row)


def document_key(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("bigint"), F.lit(NO_ID))


def document_id() -> Column:
    """The id that ``doc`` stands for."""
    return F.nullif(F.col("doc"), F.lit(NO_ID)).alias("doc_id")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared working folder and read again, so that nothing is computed twice.

    The shuffle files of the write are deleted at its end rather than when the driver next collects garbage.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)
