"""Groups of near copies, by order MinHash and banded alignment.

A text is a sequence of runs of five words, each labelled with how often it
occurred before.  A sketch keeps the runs of lowest hash in the order of the
text, so two texts share it if they agree on what they say and in which order.
Texts that share one of 20 sketches are compared word by word, by alignment: one
changed word breaks five runs, but counts as one word.

Texts that share a sketch are not compared each with each.  The one that shares
most sketches over all is the likely original; the others are compared with it,
and those that differ from it elect another one among themselves.  After a few
elections, texts that share a sketch but are not connected yet are searched for
near copies by their rarest runs, which misses none that share that much of their runs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.llm.blocks import document_id, keyed_texts, stored
from shipcheck.llm.components import connected_components
from shipcheck.llm.marks import is_marked, marks
from shipcheck.llm.rare_runs import possible_near_copies
from shipcheck.llm.textarrays import PLAIN_WORDS, gram_hashes, groups, hashed_words, mix, prefix_sums, text_bytes
from shipcheck.sources.tables import table_path

RUN_WORDS = 5
#: Two texts that share half of their runs, as with one word in 20 changed, share none of 20 sketches in three cases of 1,000.
SKETCHES, SKETCH_RUNS = mix(np.arange(101, 121, dtype=np.uint64)) | np.uint64(1), 2
#: How often the texts that share a sketch elect one to be compared with, before the search by rarest runs.
ELECTIONS = 3


def labelled_runs(words: np.ndarray) -> np.ndarray:
    """Hashes of the runs of words, made different where a run returns; its first place keeps the plain hash."""
    runs = gram_hashes(prefix_sums(words.astype(np.uint64)), RUN_WORDS)
    order = np.argsort(runs, kind="stable")
    new = np.append(True, runs[order][1:] != runs[order][:-1])[:len(runs)]
    if new.all():
        return runs
    at, times = np.arange(len(runs)), np.empty(len(runs), np.uint64)
    times[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(times > 0, mix(runs + times), runs)


def _words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The words of every text as 32-bit hashes."""
    data, offsets = text_bytes(texts)
    for first, last in groups(offsets):
        words, bounds = hashed_words(data, offsets[first:last + 1], PLAIN_WORDS)
        yield from np.split((words >> np.uint64(32)).astype(np.uint32), bounds[1:-1])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.zeros((len(batch["text"]), len(SKETCHES)), np.uint64)
        filled = np.zeros(len(keys), bool)
        for i, runs in enumerate(map(labelled_runs, _words(batch["text"]))):
            filled[i] = len(runs)
            kept = min(SKETCH_RUNS, len(runs))
            for j, factor in enumerate(SKETCHES if kept else ()):
                values = runs * factor
                at = np.sort(np.argpartition(values, kept - 1)[:kept])
                keys[i, j] = np.bitwise_xor.reduce(mix(runs[at] + np.arange(kept, dtype=np.uint64)))
        keys = mix(keys + SKETCHES)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["digest"].to_numpy()[filled], len(SKETCHES))),
                                          pa.array(keys[filled].ravel().view(np.int64))], ["digest", "key"])


def _sequences(wanted):
    """The words of all texts that may be in the set."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(is_marked(wanted.value, batch["digest"].to_numpy())))
            words = [own.tobytes() for own in _words(batch["text"])] if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(words, pa.binary())], ["digest", "words"])
    return read


def _runs_of_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [(labelled_runs(np.frombuffer(words.as_buffer(), np.uint32)) >> np.uint64(32)).astype(np.uint32).tobytes() for words in batch["words"]]
        yield pa.RecordBatch.from_arrays([batch["digest"], batch["root"], pa.array(runs, pa.binary())], ["digest", "root", "runs"])


def _rising(places: np.ndarray) -> np.ndarray:
    """Where a longest rising subsequence stands."""
    if (np.diff(places) > 0).all():
        return np.arange(len(places))
    tails, ends, before = [], [], []
    for i, place in enumerate(places.tolist()):
        at = bisect_left(tails, place)
        before.append(ends[at - 1] if at else -1)
        tails[at:at + 1], ends[at:at + 1] = [place], [i]
    chain, i = [], ends[-1]
    while i >= 0:
        chain.append(i)
        i = before[i]
    return np.array(chain[::-1])


def aligned_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Words that an alignment matches, as a share of all words of both texts; 0 if surely below ``least``.

    Runs that both texts have lead the alignment, and words between two of them
    are compared on the diagonals of both.  Only a band of diagonals is searched:
    the more a match is shifted, the more words are unmatched before it.
    """
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, at_a, at_b = np.intersect1d(labelled_runs(a), labelled_runs(b), assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= total * (1 - least) / (1 + least)
    if not near.any():
        return 0.0
    order = np.argsort(at_a[near])
    at_a, at_b = at_a[near][order], at_b[near][order]
    chain = _rising(at_b)
    at_a, at_b = at_a[chain], at_b[chain]
    # Texts are also alike from their start, and up to their end.
    first = int(at_a[0] > 0 and at_b[0] > 0)
    at_a, at_b = (np.concatenate([np.zeros(first, np.int64), at, [len(text)]]) for at, text in ((at_a, a), (at_b, b)))
    diagonal = at_b - at_a
    # Every word of a is compared on the diagonal of the last run that began before it, until the next one begins in b.
    own = np.maximum(np.searchsorted(at_a[:-1], np.arange(len(a)), "right") - 1, 0)
    other = np.arange(len(a)) + diagonal[own]
    fits = (other >= 0) & (other < at_b[own + 1])
    same = np.zeros(len(a), bool)
    same[fits] = a[fits] == b[other[fits]]
    matched = int(same.sum())
    for i in np.flatnonzero(np.diff(diagonal)):  # words were added or left out before the next run: some belong to its diagonal
        start, end = at_a[i] + (RUN_WORDS if i >= first else 0), at_a[i + 1]
        skipped = max(0, diagonal[i] - diagonal[i + 1])
        if end - start >= skipped:
            early = np.append(0, np.cumsum(a[start:end - skipped] == b[start + diagonal[i]:end - skipped + diagonal[i]]))
            late = np.append(0, np.cumsum((a[start + skipped:end] == b[start + skipped + diagonal[i + 1]:at_b[i + 1]])[::-1]))[::-1]
            matched += max(0, int((early + late).max()) - int(same[start:end].sum()))
    return matched / (total - matched)


def _verify(least: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["words"], batch["other_words"], strict=True)
            same = pa.array([aligned_share(*(np.frombuffer(x.as_buffer(), np.uint32) for x in pair), least) >= least for pair in pairs], pa.bool_())
            yield batch.select(["digest", "other"]).filter(same)
    return verify


def near_copy_roots(texts: DataFrame, least: float) -> DataFrame:
    """The smallest ``digest`` that near copies connect each text with, as ``node`` and ``root``; it has no row itself."""
    keys = stored(texts.mapInArrow(_sketch, "digest bigint, key bigint").distinct(), "sketches")
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = keys.join(shared, "key")
    weight = members.groupBy("digest").agg(F.sum("size").alias("weight"))
    members = together = stored(members.select("key", "digest").join(weight, "digest"), "members")
    wanted = texts.sparkSession.sparkContext.broadcast(marks(members.select("digest").distinct(), F.col("digest")))
    words = stored(texts.select("digest", "text").mapInArrow(_sequences(wanted), "digest bigint, words binary").dropDuplicates(["digest"]), "words")

    def near_copies(pairs: DataFrame) -> DataFrame:
        return stored(pairs.join(words, "digest").join(words.toDF("other", "other_words"), "other")
                      .mapInArrow(_verify(least), "digest bigint, other bigint"), "near-copies")

    links = None
    for _ in range(ELECTIONS):
        elected = members.groupBy("key").agg(F.max(F.struct("weight", "digest"))["digest"].alias("other"))
        members = members.join(elected, "key").where(F.col("digest") != F.col("other"))
        found = near_copies(members.select("digest", "other").distinct())
        links = found if links is None else links.unionAll(found)
        members = stored(members.join(found, ["digest", "other"], "left_anti").select("key", "digest", "weight"), "members")
        if members.isEmpty():
            break
    roots = connected_components(links)
    together = together.join(roots.toDF("digest", "root"), "digest", "left").select("key", "digest", F.coalesce("root", "digest").alias("root"))
    apart = together.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    unsettled = stored(together.join(apart, "key", "left_semi").select("digest", "root").distinct().join(words, "digest")
                       .mapInArrow(_runs_of_sequences, "digest bigint, root bigint, runs binary"), "unsettled")
    if unsettled.isEmpty():
        return roots
    return connected_components(roots.unionAll(near_copies(possible_near_copies(unsettled, least))))


def group_near_copies(documents: DataFrame, least: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of near copies that each document belongs to: ``doc_id`` and ``group_id`` for every row.

    Two texts are near copies if an alignment matches a share of ``least`` of
    their words, without regard to case and punctuation.  Groups are
    whatever such pairs connect, and equal texts; ``group_id`` is the smallest
    ``doc_id`` in it.  Texts of fewer than five words, null ones included, are
    grouped with equal texts only.
    """
    texts = keyed_texts(documents, id_column, text_column)
    roots = near_copy_roots(texts, least)
    known = stored(texts.select("doc", "digest"), "documents")
    first = known.groupBy("digest").agg(F.min("doc").alias("first")).join(roots.toDF("digest", "root"), "digest", "left")
    first = first.select("digest", "first", F.coalesce("root", "digest").alias("root"))
    group = first.groupBy("root").agg(F.min("first").alias("group"))
    named = first.join(group, "root").select("digest", "group")
    return known.join(named, "digest").select(document_id(), F.nullif("group", F.lit(2**63 - 1)).alias("group_id"))


def near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies of every document; a document is the first of its group if both ids are equal."""
    return group_near_copies(spark.read.parquet(table_path(source_dir, "documents")))
