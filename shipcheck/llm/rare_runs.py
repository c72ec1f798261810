"""All pairs of texts that may be near copies, by the rarest runs of words in each.

Two texts that agree on most of their runs also share one of the few rarest runs
of each, whatever the rest is.  Only these few are compared between texts, so a
phrase that many texts have brings together no more than the texts that consist
of little else.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shipcheck.llm.blocks import BLOCK_SCHEMA, from_blocks, part_count, to_blocks

#: Runs are counted by the remainder of their hash.  Runs counted as one only make the order less sharp.
SLOTS = 1 << 22
#: So many pairs are looked at together.
PAIRS_AT_ONCE = 1 << 21


def _count_runs(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for value in batch["runs"]:
                np.add.at(texts, np.unique(np.frombuffer(value.as_buffer(), np.uint32)) % SLOTS, 1)
        slots = np.flatnonzero(texts)
        yield to_blocks(slots, [slots, texts[slots]], parts)
    return count


def _add_counts(table: pa.Table) -> pa.Table:
    slots, texts = from_blocks(table, 2)
    slots, at = np.unique(slots, return_inverse=True)
    total = np.zeros(len(slots), np.int64)
    np.add.at(total, at, texts)
    return pa.table({"slots": [slots[total > 1].tobytes()], "texts": [total[total > 1].tobytes()]})


def _send_rarest(shared, least: float, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Records of run, text, group, and the text's size with the number of its runs from this one on, rarest first."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.frombuffer(shared.value, np.uint32)
        for batch in batches:
            records = [np.zeros((4, 0), np.int64)]
            for digest, root, value in zip(batch["digest"].to_numpy(), batch["root"].to_numpy(), batch["runs"], strict=True):
                runs = np.frombuffer(value.as_buffer(), np.uint32)
                own = np.unique(runs)
                known = texts[own % SLOTS]
                order = np.argsort(known, kind="stable")[:max(0, len(own) - math.ceil(least * len(runs) - 1e-6) + 1)]
                left = len(own) - np.flatnonzero(known[order])
                own = own[order[known[order] > 0]].astype(np.int64)
                records.append(np.stack([own, np.full(len(own), digest), np.full(len(own), root), (len(runs) << 32) + left]))
            run, *others = np.concatenate(records, axis=1)
            yield to_blocks(run, [run, *others], parts)
    return send


def _pair(least: float) -> Callable[[pa.Table], pa.Table]:
    def pair(table: pa.Table) -> pa.Table:
        run, digest, root, sizes = from_blocks(table, 4)
        order = np.lexsort((root, run))
        run, digest, root, size, left = (x[order] for x in (run, digest, root, sizes >> 32, sizes & 0xFFFFFFFF))

        def ends(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Where the stretch of equals around each record starts and ends."""
            edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(run)]])
            return np.repeat(edges[:-1], np.diff(edges)), np.repeat(edges[1:], np.diff(edges))

        other_run = run[1:] != run[:-1]
        first, last = ends(other_run)
        group_first, group_last = ends(other_run | (root[1:] != root[:-1]))
        others = (last - first) - (group_last - group_first)
        # Of every pair, the shorter text has so many runs left that a text of its size could match it.
        shorter = np.flatnonzero((others > 0) & (left * (1 + least) + 1e-6 >= 2 * least * size))
        found = [np.zeros((0, 2), np.int64)]
        turn = np.cumsum(others[shorter]) // PAIRS_AT_ONCE
        for some in np.split(shorter, np.flatnonzero(np.diff(turn)) + 1):
            a = np.repeat(some, others[some])
            b = np.arange(len(a)) - np.repeat(np.cumsum(others[some]) - others[some], others[some]) + first[a]
            b += np.where(b >= group_first[a], group_last[a] - group_first[a], 0)
            fits = (size[a] <= size[b]) & (np.minimum(left[a], left[b]) * (1 + least) + 1e-6 >= least * (size[a] + size[b]))
            a, b = digest[a[fits]], digest[b[fits]]
            found.append(np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0))
        found = np.unique(np.concatenate(found), axis=0)
        return pa.table({"digest": found[:, 0], "other": found[:, 1]})
    return pair


def possible_near_copies(texts: DataFrame, least: float) -> DataFrame:
    """Pairs ``digest`` and ``other`` of different ``root``, without missing any that share ``least`` of their runs.

    ``texts`` has ``digest``, ``root`` and ``runs``, the hashes of a text's runs as 32-bit numbers.
    """
    spark = texts.sparkSession
    parts = part_count(spark)
    counts = np.zeros(SLOTS, np.uint32)
    for row in (texts.select("runs").mapInArrow(_count_runs(parts), BLOCK_SCHEMA)
                .groupBy("part").applyInArrow(_add_counts, "slots binary, texts binary").toLocalIterator()):
        counts[np.frombuffer(row.slots, np.int64)] = np.frombuffer(row.texts, np.int64)
    shared = spark.sparkContext.broadcast(counts.tobytes())
    return (texts.select("digest", "root", "runs").mapInArrow(_send_rarest(shared, least, parts), BLOCK_SCHEMA)
            .groupBy("part").applyInArrow(_pair(least), "digest bigint, other bigint").distinct())
