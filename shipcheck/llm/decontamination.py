"""Search for benchmark items inside documents, by containment.

A short item hardly resembles a long document as a whole, so MinHash can't
compare the two directly.  Items are therefore partitioned by size, and for each
partition documents are cut into pieces of about that size.  An item shares a
minimum with the piece that contains it; whatever shares one is then compared
exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.llm.blocks import document_id, keyed_texts
from shipcheck.llm.textarrays import PLAIN_WORDS, gram_hashes, groups, hashed_words, mix, prefix_sums, text_bytes
from shipcheck.sources.tables import table_path

SHINGLE_WORDS = 5
#: With 64 minima, a piece that holds 0.8 of an item shares none of them in one case of a million.
MINIMA = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
#: Items are sent to the executors in blocks of about so many characters.
BLOCK_CHARACTERS = 1 << 25


def _shingles(words: np.ndarray, bounds: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and each text's first one with the total at the end."""
    lengths = np.maximum(np.diff(bounds) - width + 1, 0)
    starts = np.append(0, np.cumsum(lengths))
    at = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], lengths)
    return gram_hashes(prefix_sums(words), width)[at], starts


class Items:
    """Items' shingles, and for each size the items by each of their minima.

    ``short`` holds the ids of items of fewer than five words, by number of words and hash of all of them.
    """

    def __init__(self, rows: list[tuple[int | None, str]]):
        self.ids, self.shingles = [], []
        self.short: dict[int, dict[int, list[int | None]]] = defaultdict(lambda: defaultdict(list))
        sizes: dict[int, list[int]] = defaultdict(list)
        for item, text in rows:
            data = np.frombuffer(text.encode(), np.uint8)
            words, bounds = hashed_words(data, np.array([0, len(data)]), PLAIN_WORDS)
            if 0 < len(words) < SHINGLE_WORDS:
                self.short[len(words)][int(_shingles(words, bounds, len(words))[0][0])].append(item)
            own = np.unique(_shingles(words, bounds)[0])
            if len(own):
                sizes[1 << (len(own) - 1).bit_length()].append(len(self.ids))
                self.ids.append(item)
                self.shingles.append(own)
        self.minima = {}
        for piece, members in sizes.items():
            least = np.array([[(self.shingles[i] * m).min() for i in members] for m in MINIMA])
            order = np.argsort(least, axis=1, kind="stable")
            self.minima[piece] = np.take_along_axis(least, order, 1), np.array(members)[order]
        self.short = {width: dict(items) for width, items in self.short.items()}


def _pieces(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First shingle and text of every piece, and whether the next piece is of the same text."""
    counts = -(-np.diff(starts) // length)
    row = np.repeat(np.arange(len(counts)), counts)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts[row] + inner * length, row, np.append(row[1:] == row[:-1], False)[:len(row)]


def _candidates(shingles: np.ndarray, starts: np.ndarray, items: Items) -> set[tuple[int, int]]:
    """Pairs of a text and an item that share a minimum."""
    found = set()
    cuts = {length: _pieces(starts, length) for length in items.minima}
    for i, factor in enumerate(MINIMA):
        values = shingles * factor
        for length, (minima, members) in items.minima.items():
            first, row, joined = cuts[length]
            least = np.minimum.reduceat(values, first)
            # An item may lie across two neighbouring pieces.
            least[:-1] = np.where(joined[:-1], np.minimum(least[:-1], least[1:]), least[:-1])
            from_, to = (np.searchsorted(minima[i], least, side) for side in ("left", "right"))
            for k in np.flatnonzero(to > from_):
                found.update((int(row[k]), int(item)) for item in members[i][from_[k]:to[k]])
    return found


def _short_items(words: np.ndarray, bounds: np.ndarray, items: Items) -> Iterator[tuple[int, int | None]]:
    """Pairs of a text and an item of fewer than five words that stands in it."""
    for width, known in items.short.items():
        runs, starts = _shingles(words, bounds, width)
        at = np.flatnonzero(np.isin(runs, np.fromiter(known, np.uint64, len(known))))
        row = np.searchsorted(starts, at, "right") - 1
        for text, run in sorted(set(zip(row.tolist(), runs[at].tolist(), strict=True))):
            yield from ((text, item) for item in known[run])


def _search(shared, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            doc, result = batch["doc"], []
            for first, last in groups(offsets):
                words, bounds = hashed_words(data, offsets[first:last + 1], PLAIN_WORDS)
                result.extend((doc[first + text].as_py(), item, 1.0) for text, item in _short_items(words, bounds, items))
                shingles, starts = _shingles(words, bounds)
                if not len(shingles) or not items.ids:
                    continue
                row, own = -1, None
                for text, item in sorted(_candidates(shingles, starts, items)):
                    if text != row:
                        row, own = text, np.unique(shingles[starts[text]:starts[text + 1]])
                    wanted = items.shingles[item]
                    share = float((own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted).mean())
                    if share >= least:
                        result.append((doc[first + text].as_py(), items.ids[item], share))
            columns = list(zip(*result, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                              pa.array(columns[2], pa.float64())], ["doc", "item_id", "containment"])
    return search


def find_leaks(documents: DataFrame, items: DataFrame, least: float = 0.8, id_column: str = "doc_id",
               text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and an item of which it holds a share of at least ``least``.

    The share is that of the item's different runs of five words, without regard
    to case and punctuation.  Returns ``doc_id``, ``item_id`` and ``containment``,
    once for each document row and item row.  An item of fewer than five words
    is found wherever all of them stand in a row.  Texts and items without words,
    null ones included, match nothing.
    """
    spark = documents.sparkSession
    texts = keyed_texts(documents, id_column, text_column).select("doc", "text")
    known = items.select(items[item_id].cast("bigint").alias("item"),
                         F.coalesce(items[item_text].cast("string"), F.lit("")).alias("text"))
    size = known.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARACTERS + 1
    result = None
    for block in range(blocks):
        own = known.where(F.pmod(F.xxhash64("text", "item"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(Items([tuple(row) for row in own.toLocalIterator()]))
        found = texts.mapInArrow(_search(shared, least), "doc bigint, item_id bigint, containment double")
        result = found if result is None else result.unionAll(found)
    return result.select(document_id(), "item_id", "containment")


def decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: one row for each such document and item."""
    return find_leaks(*(spark.read.parquet(table_path(source_dir, name)) for name in ("documents", "benchmark")))
