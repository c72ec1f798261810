"""Removal of byte strings that occurred before, by blockwise suffix sorting.

Sorting all suffixes at once would need many times the size of the corpus.  A
difference cover avoids that: positions at eight of every 57 places, chosen so
that any two suffixes have a pair of them at the same distance.  These sample
suffixes are sorted first, each with the string around it.  If that string
occurred before as a whole, so did every string in it.  What stays open are the
edges of repeated passages, and only their suffixes are sorted one by one.

Both sorts take one bucket of suffixes after another, so that no more than a
bucket lies on disk at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.llm.blocks import BLOCK_SCHEMA, document_id, from_blocks, gathered_blocks, keyed_texts, stored
from shipcheck.llm.textarrays import byte_symbols, groups, mix, prefix_sums, slice_hashes, text_bytes
from shipcheck.sources.tables import table_path

#: Every difference modulo the period is one between two members of the cover.
PERIOD, COVER = 57, np.array([0, 1, 3, 13, 32, 36, 43, 52])
#: Suffixes are sorted in so many turns.
BUCKETS = 4
#: So many suffixes of a bucket are sorted together, about.
PART_SUFFIXES = 1 << 18
_BYTES = byte_symbols(b"", fold_case=False)


def _in_bucket(hashes: np.ndarray, bucket: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) % np.uint64(BUCKETS) == bucket


def _sample(length: int, bucket: int):
    """Sample suffixes, by their first bytes, with the stretch that holds all strings around them."""
    short = length - PERIOD + 1

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            doc, digest = batch["doc"].to_numpy(), batch["digest"].to_numpy()
            for first, last in groups(offsets):
                sums = prefix_sums(_BYTES[data[offsets[first]:offsets[last]]])
                sizes = np.diff(offsets[first:last + 1])
                periods = -(-sizes // PERIOD)
                row = np.repeat(np.arange(last - first), periods)
                period = np.arange(len(row)) - np.repeat(np.cumsum(periods) - periods, periods)
                place, row = (period[:, None] * PERIOD + COVER).ravel(), np.repeat(row, len(COVER))
                fits = place + short <= sizes[row]
                place, row = place[fits], row[fits]
                at = offsets[first + row] - offsets[first]
                hashes = slice_hashes(sums, at + place, at + place + short)
                start, end = np.maximum(place - PERIOD + 1, 0), np.minimum(place + length, sizes[row])
                own = _in_bucket(hashes, bucket) & (end - start >= length)
                hashes, place, row, at, start, end = (x[own] for x in (hashes, place, row, at, start, end))
                around = mix(slice_hashes(sums, at + start, at + end) + (place - start).astype(np.uint64))
                yield [hashes, around, doc[first + row], digest[first + row], start << 32 | end]
    return sample


def _with_equals(hashes: np.ndarray) -> np.ndarray:
    """Where the hashes stand that occur more than once."""
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    return order[np.append(same, False)[:len(order)] | np.append(False, same)[:len(order)]]


def _spans(digest: np.ndarray, span: np.ndarray, **more: np.ndarray) -> pa.Table:
    return pa.table({"digest": digest, "start": (span >> 32).astype(np.int32), "end": span.astype(np.int32), **more})


def _compare_samples(table: pa.Table) -> pa.Table:
    """Stretches that occurred before, and ``open`` ones: alike at the sample suffix, but not around it."""
    columns = from_blocks(table, 5)
    some = _with_equals(columns[0])
    hashes, around, doc, digest, span = (x[some] for x in columns)
    order = np.lexsort((span, digest, doc, around, hashes))
    hashes, around, digest, span = (x[order] for x in (hashes, around, digest, span))
    alike = np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)]
    known = alike & np.append(False, around[1:] == around[:-1])[:len(hashes)]
    group = np.cumsum(~alike)
    is_open = ~known & (np.bincount(group[~known], minlength=1)[group] > 1)
    return _spans(digest[known | is_open], span[known | is_open], open=is_open[known | is_open])


def _covered(spans: pa.Array, starts: np.ndarray, size: int, shorter: int = 0) -> np.ndarray:
    """Which of ``size`` places lie in the spans of texts that begin at ``starts``; each span ends ``shorter`` earlier."""
    counts = spans.value_lengths().fill_null(0).to_numpy()
    values, at = spans.flatten(), np.repeat(starts, counts)
    change = np.bincount(at + values.field("start").to_numpy(), minlength=size + 1)
    change -= np.bincount(at + values.field("end").to_numpy() - shorter, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def _sort_open(length: int, bucket: int):
    """The strings of open stretches that are not known to have occurred before."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            doc, digest = batch["doc"].to_numpy(), batch["digest"].to_numpy()
            for first, last in groups(offsets):
                own_bytes, starts = data[offsets[first]:offsets[last]], offsets[first:last] - offsets[first]
                is_open, known = (_covered(batch[c].slice(first, last - first), starts, len(own_bytes), length - 1) for c in ("open", "known"))
                at = np.flatnonzero(is_open & ~known)
                hashes = slice_hashes(prefix_sums(_BYTES[own_bytes]), at, at + length)
                own = _in_bucket(hashes, bucket)
                hashes, at = hashes[own], at[own]
                row = np.searchsorted(starts, at, "right") - 1
                place = at - starts[row]
                yield [hashes, doc[first + row], digest[first + row], place << 32 | place + length]
    return sort


def _occurred_before(table: pa.Table) -> pa.Table:
    columns = from_blocks(table, 4)
    some = _with_equals(columns[0])
    hashes, doc, digest, span = (x[some] for x in columns)
    order = np.lexsort((span, digest, doc, hashes))
    before = order[1:][np.diff(hashes[order]) == 0]
    return _spans(digest[before], span[before])


def _by_bucket(texts: DataFrame, send: Callable, length: int, per_byte: float, compare: Callable, schema: str) -> DataFrame:
    """Compare suffixes bucket by bucket; texts have about ``per_byte`` of them for each byte."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + int(size * per_byte / BUCKETS / PART_SUFFIXES)

    def packed(bucket: int):
        return lambda batches: gathered_blocks(send(length, bucket)(batches), parts)

    return reduce(DataFrame.unionAll, [
        stored(texts.mapInArrow(packed(bucket), BLOCK_SCHEMA).groupBy("part").applyInArrow(compare, schema), "suffixes")
        for bucket in range(BUCKETS)])


def _cut(length: int):
    def cut(text: pa.Array, spans: pa.Array, copy: pa.Array) -> pa.Array:
        kept, sizes, removed, runs = [], [], [], []
        for i, (value, is_copy) in enumerate(zip(text, copy.to_pylist(), strict=True)):
            data = np.frombuffer(value.as_buffer(), np.uint8)
            goes = np.full(len(data), len(data) >= length) if is_copy else _covered(spans.slice(i, 1), np.zeros(1, np.int64), len(data))
            sizes.append(len(data))
            removed.append(int(goes.sum()))
            runs.append(int((goes & ~np.append(False, goes[:-1])[:len(goes)]).sum()))
            kept.append(data[~goes].tobytes())
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs))],
                                          ["kept", "n_bytes", "n_removed", "n_spans"])
    return F.arrow_udf(cut, "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def remove_repeated_bytes(documents: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte of a string of ``length`` bytes that also starts earlier.

    Earlier means in a document of smaller id, or before in the same one.
    Strings are judged on the given texts in UTF-8, not on what is left.  Returns
    ``doc_id``, ``kept`` (the bytes left, which may begin inside a character),
    ``n_bytes``, ``n_removed`` and ``n_spans`` for every row.

    A null text is empty.  Rows without id come last.  Equal rows count as one
    and get equal results; of rows that share only the id, one counts as earlier.
    ``length`` is at least 64.
    """
    rows = keyed_texts(documents, id_column, text_column)
    texts = stored(rows.groupBy("digest").agg(F.min("doc").alias("doc"), F.any_value("text").alias("text")), "texts")
    span = F.struct("start", "end")
    samples = _by_bucket(texts, _sample, length, len(COVER) / PERIOD, _compare_samples, "digest bigint, start int, end int, open boolean")
    near = samples.groupBy("digest").agg(F.collect_list(F.when(F.col("open"), span)).alias("open"),
                                         F.collect_list(F.when(~F.col("open"), span)).alias("known"))
    edges = stored(texts.join(near.where(F.size("open") > 0), "digest"), "edges")
    found = _by_bucket(edges, _sort_open, length, 1, _occurred_before, "digest bigint, start int, end int")
    known = samples.where(~F.col("open")).drop("open").unionAll(found)
    spans = known.groupBy("digest").agg(F.collect_list(span).alias("spans"))
    first = texts.select("digest", F.col("doc").alias("first")).join(spans, "digest", "left")
    return (rows.join(first, "digest")
            .select(document_id(), _cut(length)("text", "spans", F.col("doc") != F.col("first")).alias("cut")).select("doc_id", "cut.*"))


def suffix_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the strings of 100 bytes that occurred before; the bytes left as SHA-256."""
    result = remove_repeated_bytes(spark.read.parquet(table_path(source_dir, "documents")))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
