"""Removal of lines that many documents share.

Most lines occur once.  Every task marks its lines in two Bloom filters: one for
lines seen, one for lines seen again.  Merged over all tasks, the second filter
holds every repeated line and few others, so only suspected repeats are
shuffled, counted exactly and looked up again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.llm.blocks import document_id, keyed_texts
from shipcheck.llm.textarrays import WHITESPACE, byte_symbols, groups, mix, prefix_sums, slice_hashes, text_bytes
from shipcheck.sources.tables import table_path

#: Filters have this many bits for each document, between the two bounds.  Beyond
#: the upper one (64 MB a filter) more single lines are suspected, none is missed.
BITS_PER_DOCUMENT, LEAST_BITS, MOST_BITS = 256, 1 << 20, 1 << 29
SEGMENT = 1 << 15  # bytes of a filter that are merged as one row
_ANY_CASE = byte_symbols(b"", fold_case=True)
_OTHER = mix(_ANY_CASE)


def _line_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of every non-blank line without outer white space and case, and its text."""
    start, end = int(offsets[0]), int(offsets[-1])
    part, bounds = data[start:end], offsets - start
    breaks = np.flatnonzero(part == 10)
    edges = np.unique(np.concatenate([breaks + 1, bounds]))
    ink = np.flatnonzero(~np.isin(part, np.frombuffer(WHITESPACE, np.uint8)))
    at = np.searchsorted(ink, edges)
    filled = np.flatnonzero(at[1:] > at[:-1])
    first, last = ink[at[filled]], ink[at[filled + 1] - 1] + 1
    keys = [slice_hashes(prefix_sums(symbols[part]), first, last) for symbols in (_ANY_CASE, _OTHER)]
    return keys[0], keys[1], np.searchsorted(bounds, first, "right") - 1


def _keys_by_text(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(batch["text"])
    for first, last in groups(offsets):
        key, other, row = _line_keys(data, offsets[first:last + 1])
        order = np.lexsort((other, key, row))
        key, other, row = key[order], other[order], row[order] + first
        new = np.append(True, (key[1:] != key[:-1]) | (other[1:] != other[:-1]) | (row[1:] != row[:-1]))[:len(key)]
        yield key[new], other[new], row[new]


def _places(key: np.ndarray, bits: int) -> np.ndarray:
    """The two bits of a filter that stand for a key."""
    return np.stack([key & np.uint64(bits - 1), key >> np.uint64(32) & np.uint64(bits - 1)])


def _marked(bitmap: np.ndarray, key: np.ndarray, bits: int) -> np.ndarray:
    at = _places(key, bits)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(0)


def _mark(bitmap: np.ndarray, key: np.ndarray, bits: int) -> None:
    at = _places(key, bits).ravel()
    np.bitwise_or.at(bitmap, at >> np.uint64(3), np.left_shift(1, at & np.uint64(7)).astype(np.uint8))


def _fill_filters(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for key, _, _ in _keys_by_text(batch):
                key, count = np.unique(key, return_counts=True)
                _mark(twice, key[(count > 1) | _marked(once, key, bits)], bits)
                _mark(once, key, bits)
        for segment in range(0, bits // 8, SEGMENT):
            seen = once[segment:segment + SEGMENT]
            if seen.any():
                yield pa.RecordBatch.from_pydict({"segment": pa.array([segment // SEGMENT], pa.int32()), "once": [seen.tobytes()],
                                                  "twice": [twice[segment:segment + SEGMENT].tobytes()]})
    return fill


def _merge_filters(table: pa.Table) -> pa.Table:
    once, twice = np.zeros(SEGMENT, np.uint8), np.zeros(SEGMENT, np.uint8)
    for seen, again in zip(table["once"], table["twice"], strict=True):
        seen = np.frombuffer(seen.as_buffer(), np.uint8)
        twice |= np.frombuffer(again.as_buffer(), np.uint8) | (once & seen)
        once |= seen
    return pa.table({"segment": table["segment"][:1], "twice": [twice.tobytes()]})


def _suspects(repeats, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(repeats.value, np.uint8)
        for batch in batches:
            doc, digest = (batch[c].to_numpy() for c in ("doc", "digest"))
            for key, other, row in _keys_by_text(batch):
                keep = _marked(bitmap, key, bits)
                row = row[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (doc[row], digest[row], key[keep].view(np.int64), other[keep].view(np.int64))],
                    ["doc", "digest", "key", "other"])
    return find


def _cut(text: pa.Array, drop: pa.Array, keep_one: pa.Array) -> pa.Array:
    """Texts without the lines of the given keys; of those in ``keep_one`` the first line stays."""
    kept, totals, dropped = [], [], []
    for value, keys, ones in zip(text, drop, keep_one, strict=True):
        lines = value.as_buffer().to_pybytes().split(b"\n")
        totals.append(len(lines))
        if keys.is_valid:
            joined = np.frombuffer(value.as_buffer(), np.uint8)
            edges = np.cumsum([0] + [len(line) + 1 for line in lines])
            key, _, at = _line_keys(joined, np.minimum(edges, len(joined)))
            goes = np.isin(key, keys.values.to_numpy().view(np.uint64))
            stays = np.isin(key, ones.values.to_numpy().view(np.uint64))
            goes[np.flatnonzero(stays)[np.unique(key[stays], return_index=True)[1]]] = False
            gone = set(at[goes].tolist())
            lines = [line for i, line in enumerate(lines) if i not in gone]
        dropped.append(totals[-1] - len(lines))
        kept.append(b"\n".join(lines))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
        ["text", "n_lines", "n_dropped"])


def remove_repeated_lines(documents: DataFrame, min_documents: int = 10, keep_first: bool = False,
                          id_column: str = "doc_id", text_column: str = "text", whole_rows: bool = False) -> DataFrame:
    """Drop the lines that at least ``min_documents`` (two or more) documents have.

    Lines are compared without outer white space and without the case of A-Z;
    blank lines always stay.  With ``keep_first``, the first such line of the
    document with the smallest id stays too.  Returns ``doc_id``, ``text``,
    ``n_lines`` (before) and ``n_dropped`` for every row, or with ``whole_rows``
    the columns of ``documents``, with what is left as the text.

    A null text is one empty line.  Rows with the same id count as one document,
    and so do all rows without id, which come last.
    """
    spark = documents.sparkSession
    rows = keyed_texts(documents, id_column, text_column, whole_rows)
    texts = rows.select("doc", "digest", "text")
    wanted = BITS_PER_DOCUMENT * max(1, documents.count())
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (wanted - 1).bit_length()))
    merged = (texts.select("text").mapInArrow(_fill_filters(bits), "segment int, once binary, twice binary")
              .groupBy("segment").applyInArrow(_merge_filters, "segment int, twice binary"))
    bitmap = np.zeros((max(1, bits // 8 // SEGMENT), SEGMENT), np.uint8)
    for row in merged.toLocalIterator():
        bitmap[row.segment] = np.frombuffer(row.twice, np.uint8)
    suspects = texts.mapInArrow(_suspects(spark.sparkContext.broadcast(bitmap.tobytes()), bits),
                                "doc bigint, digest bigint, key bigint, other bigint")
    repeated = (suspects.groupBy("key", "other", "doc").agg(F.lit(1).alias("one"))
                .groupBy("key", "other").agg(F.count("*").alias("documents"), F.min("doc").alias("first"))
                .where(F.col("documents") >= min_documents).drop("documents"))
    one = F.when(F.lit(keep_first) & (F.col("doc") == F.col("first")), F.col("key"))
    drop = (suspects.join(repeated, ["key", "other"]).groupBy("doc", "digest")
            .agg(F.collect_set("key").alias("drop"), F.collect_set(one).alias("keep_one")))
    cut = F.arrow_udf(_cut, "text string, n_lines bigint, n_dropped bigint")
    result = rows.join(drop.hint("shuffle_hash"), ["doc", "digest"], "left").withColumn("cut", cut("text", "drop", "keep_one"))
    if whole_rows:
        return result.select(*(F.col("cut.text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in documents.columns))
    return result.select(document_id(), "cut.*")


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; the kept text as SHA-256."""
    result = remove_repeated_lines(spark.read.parquet(table_path(source_dir, "documents")))
    return result.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
