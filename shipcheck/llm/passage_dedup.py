"""Removal of passages that repeat between documents, by level-wise doubling.

Windows of half the wanted length are compared first.  Only those that occur in
several documents are extended to twice their length and compared again, so the
costly level sees just the repeated share of the corpus.

On the first level it is enough to compare one short window out of each long
one: the one of lowest hash.  Equal long windows agree on it, wherever they
stand, so no repeat is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.llm.blocks import (BLOCK_SCHEMA, document_id, from_blocks, keyed_texts, part_count,
                                  to_blocks)
from shipcheck.llm.textarrays import (EXACT_WORDS, anchored_runs, gram_hashes, groups, hashed_words,
                                      prefix_sums, text_bytes)
from shipcheck.sources.tables import table_path

# What a record of the first level is: the only one of its batch, the one that
# stands for several documents of its batch, or one already known as repeated.
_SINGLE, _SHARED, _KNOWN = 0, 1, 2


def _short_windows(batch: pa.RecordBatch, length: int) -> Iterator[tuple]:
    """Per group of texts: row numbers, short windows' hashes, and the long windows that chose them."""
    data, offsets = text_bytes(batch["text"])
    for first, last in groups(offsets):
        words, bounds = hashed_words(data, offsets[first:last + 1], EXACT_WORDS)
        sums = prefix_sums(words)
        short = gram_hashes(sums, length // 2)
        starts, counts, anchors = anchored_runs(short, bounds, length // 2, length)
        if len(starts):
            rows = np.searchsorted(bounds, starts, "right") - 1
            yield first + rows, short[anchors], starts - bounds[rows], starts, counts, sums


def _compare_short(length: int, parts: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(rows, short) for rows, short, *_ in _short_windows(batch, length)]
            if not found:
                continue
            rows, short = (np.concatenate(x) for x in zip(*found, strict=True))
            doc, digest = (batch[c].to_numpy()[rows] for c in ("doc", "digest"))
            order = np.lexsort((digest, doc, short))
            short, doc, digest = short[order], doc[order], digest[order]
            new = np.append(True, (short[1:] != short[:-1]) | (doc[1:] != doc[:-1]) | (digest[1:] != digest[:-1]))
            short, doc, digest = short[new], doc[new], digest[new]
            first = np.flatnonzero(np.append(True, short[1:] != short[:-1]))
            last = np.append(first[1:], len(short)) - 1
            several = doc[first] != doc[last]
            known = np.repeat(several, last - first + 1)
            kind = np.where(known, _KNOWN, _SINGLE)
            stand_in = first[several]
            # What is known goes to a part of its document, so a frequent window fills no single part.
            key = np.concatenate([np.where(known, digest.view(np.uint64), short), short[stand_in]])
            yield to_blocks(key, [np.append(short, short[stand_in]), np.append(doc, doc[stand_in]),
                                  np.append(digest, digest[stand_in]),
                                  np.append(kind, np.full(len(stand_in), _SHARED))], parts)
    return compare


def _repeated_short(table: pa.Table) -> pa.Table:
    short, doc, digest, kind = from_blocks(table, 4)
    out = kind == _KNOWN
    open_ = np.flatnonzero(~out)
    if len(open_):
        open_ = open_[np.lexsort((doc[open_], short[open_]))]
        first = np.flatnonzero(np.append(True, short[open_][1:] != short[open_][:-1]))
        size = np.diff(np.append(first, len(open_)))
        repeated = (doc[open_][first] != doc[open_][first + size - 1]) | np.logical_or.reduceat(
            kind[open_] == _SHARED, first)
        out[open_[np.repeat(repeated, size) & (kind[open_] == _SINGLE)]] = True
    return pa.table({"doc": doc[out], "digest": digest[out], "short": short[out]})


def _compare_long(length: int, parts: int):
    """Windows of full length around repeated short ones; of equal ones in a batch only the first document's go on."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated = batch["shorts"]
            owner = np.repeat(np.arange(len(repeated)), np.diff(repeated.offsets.to_numpy()))
            wanted = np.sort(repeated.flatten().to_numpy().view(np.uint64) ^ _row_mask(owner))
            pieces = []
            for rows, short, places, starts, counts, sums in _short_windows(batch, length):
                mask = short ^ _row_mask(rows)
                at = np.minimum(np.searchsorted(wanted, mask), len(wanted) - 1)
                keep = wanted[at] == mask
                counts = counts[keep]
                inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                pieces.append((np.repeat(short[keep], counts), np.repeat(rows[keep], counts),
                               np.repeat(places[keep], counts) + inner,
                               gram_hashes(sums, length)[np.repeat(starts[keep], counts) + inner]))
            if not pieces:
                continue
            short, rows, places, windows = (np.concatenate(x) for x in zip(*pieces, strict=True))
            doc, digest = (batch[c].to_numpy()[rows] for c in ("doc", "digest"))
            order = np.lexsort((doc, windows))
            first = np.flatnonzero(np.append(True, windows[order][1:] != windows[order][:-1]))
            size = np.diff(np.append(first, len(order)))
            later = np.empty(len(order), np.int64)
            later[order] = doc[order] > np.repeat(doc[order][first], size)
            yield to_blocks(np.where(later == 1, digest.view(np.uint64), short),
                            [windows, doc, digest, places * 2 + later], parts)
    return compare


def _row_mask(rows: np.ndarray) -> np.ndarray:
    return rows.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)


def _repeated_long(table: pa.Table) -> pa.Table:
    windows, doc, digest, place = from_blocks(table, 4)
    out = (place & 1) == 1
    open_ = np.flatnonzero(~out)
    if len(open_):
        open_ = open_[np.lexsort((doc[open_], windows[open_]))]
        first = np.flatnonzero(np.append(True, windows[open_][1:] != windows[open_][:-1]))
        size = np.diff(np.append(first, len(open_)))
        out[open_[doc[open_] > np.repeat(doc[open_][first], size)]] = True
    doc, digest, place = doc[out], digest[out], place[out] >> 1
    order = np.lexsort((place, digest, doc))
    doc, digest, place = doc[order], digest[order], place[order]
    new = np.append(True, (place[1:] > place[:-1] + 1) | (place[1:] < place[:-1]) | (doc[1:] != doc[:-1])
                    | (digest[1:] != digest[:-1])) if len(doc) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1 if len(doc) else first
    return pa.table({"doc": doc[first], "digest": digest[first], "run": place[first] << 32 | place[last]})


def _cut(length: int):
    def cut(text: pa.Array, runs: pa.Array) -> pa.Array:
        kept, totals, removed = [], [], []
        for value, own in zip(text, runs, strict=True):
            words = value.as_buffer().to_pybytes().split()
            totals.append(len(words))
            if own.is_valid:
                drop = np.zeros(len(words) + 1, np.int32)
                spans = own.values.to_numpy()
                np.add.at(drop, spans >> 32, 1)
                np.add.at(drop, (spans & 0xFFFFFFFF) + length, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
            ["text", "n_words", "n_removed"])
    return F.arrow_udf(cut, "text string, n_words bigint, n_removed bigint")


def remove_repeated_passages(documents: DataFrame, length: int = 50, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Remove every word of a passage of ``length`` words that a document with a smaller id has too.

    Words are what stands between white space, compared unchanged.  Passages are
    judged on the given texts, not on what is left of them.  Returns ``doc_id``,
    ``text`` (kept words joined by one space), ``n_words`` and ``n_removed`` for
    every row.

    A null text is empty.  Rows without id count as one document after all
    others, rows with the same id as one document: they take nothing from each
    other, and equal rows get equal results.  Texts shorter than ``length``
    words stay whole.
    """
    parts = part_count(documents.sparkSession)
    texts = keyed_texts(documents, id_column, text_column)
    shorts = (texts.mapInArrow(_compare_short(length, parts), BLOCK_SCHEMA)
              .groupBy("part").applyInArrow(_repeated_short, "doc bigint, digest bigint, short bigint")
              .groupBy("doc", "digest").agg(F.collect_set("short").alias("shorts")))
    runs = (texts.join(shorts.hint("shuffle_hash"), ["doc", "digest"])
            .mapInArrow(_compare_long(length, parts), BLOCK_SCHEMA)
            .groupBy("part").applyInArrow(_repeated_long, "doc bigint, digest bigint, run bigint")
            .groupBy("doc", "digest").agg(F.collect_set("run").alias("runs")))
    return (texts.join(runs.hint("shuffle_hash"), ["doc", "digest"], "left")
            .select(document_id(), _cut(length)("text", "runs").alias("cut")).select("doc_id", "cut.*"))


def passage_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier document has; the kept text as SHA-256."""
    result = remove_repeated_passages(spark.read.parquet(table_path(source_dir, "documents")))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
