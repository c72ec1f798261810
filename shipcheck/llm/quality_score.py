"""Document quality from its lines, by a linear-chain conditional random field.

Each line is good or bad.  Its own look and that of its neighbours speak for
either, and so does the state of the lines next to it.  The forward-backward
algorithm gives the probability that a line is good, and the score of a document
is the mean over its lines, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.llm.textarrays import EXACT_WORDS, groups, hashed_words, text_bytes
from shipcheck.sources.tables import table_path

#: The model is fitted on at most so many labelled documents, none of more lines than this.
SAMPLE_DOCUMENTS, SAMPLE_LINES = 4000, 400
STEPS, RATE, PENALTY = 150, 0.1, 1e-3
_SMALL, _LARGE, _DIGIT, _SPACE, _STOP, _SYMBOL = range(6)
_CLASS = np.full(256, _SYMBOL)
_CLASS[128:] = _CLASS[97:123] = _SMALL
_CLASS[65:91], _CLASS[48:58] = _LARGE, _DIGIT
_CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE
_CLASS[np.frombuffer(b".,;:'\"()?-", np.uint8)] = _STOP


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and each text's first line with the total at the end."""
    start = int(offsets[0])
    part, bounds = data[start:int(offsets[-1])], offsets - start
    breaks = np.flatnonzero(part == 10) + 1
    firsts = np.searchsorted(breaks, bounds, "right") + np.arange(len(bounds))
    edges = np.empty(firsts[-1], np.int64)
    is_first = np.zeros(len(edges), bool)
    is_first[firsts[:-1]] = True
    edges[is_first], edges[~is_first] = bounds[:-1], breaks
    edges = np.append(edges, len(part))
    lengths = np.diff(edges)
    line = np.repeat(np.arange(len(lengths)), lengths)
    counts = np.bincount(line * 6 + _CLASS[part], minlength=6 * len(lengths)).reshape(-1, 6)
    words, word_bounds = hashed_words(part, edges, EXACT_WORDS)
    again = np.append(False, words[1:] == words[:-1])[:len(words)]
    n_words = np.diff(word_bounds)
    repeats = np.diff(np.append(0, np.cumsum(again))[word_bounds])
    ink = np.maximum(lengths - counts[:, _SPACE], 1)
    own = np.column_stack([counts[:, [_LARGE, _DIGIT, _STOP, _SYMBOL]] / ink[:, None], repeats / np.maximum(n_words, 1),
                           np.log1p(lengths), np.log1p(ink / np.maximum(n_words, 1))])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[firsts[:-1]] = after[firsts[1:] - 1] = 0
    return np.column_stack([np.ones(len(own)), own, before, after]), lengths, firsts


def _log_add(a: np.ndarray) -> np.ndarray:
    return np.logaddexp(a[..., 0], a[..., 1])


def _chains(good: np.ndarray, firsts: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected share of each link between states.

    ``good`` has each line's evidence for the good state.  All texts advance
    together, the longest first, so a step works on whole arrays.
    """
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = firsts[:-1][order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    evidence = np.column_stack([np.zeros(len(good)), good])
    forward, backward = evidence.copy(), np.zeros_like(evidence)
    for step, n in enumerate(alive[1:], 1):
        at = starts[:n] + step
        forward[at] += _log_add((forward[at - 1][:, :, None] + links).transpose(0, 2, 1))
    for step in range(len(alive) - 1, 0, -1):
        at = starts[:alive[step]] + step
        backward[at - 1] = _log_add(links + (evidence[at] + backward[at])[:, None, :])
    both = forward + backward
    total = _log_add(both)
    later = np.ones(len(good), bool)
    later[firsts[:-1]] = False
    at = np.flatnonzero(later)
    pairs = forward[at - 1][:, :, None] + links + (evidence[at] + backward[at])[:, None, :] - total[at][:, None, None]
    return np.exp(both[:, 1] - total), np.exp(pairs).sum(0)


@dataclass(frozen=True)
class LineModel:
    weights: np.ndarray
    links: np.ndarray

    def scores(self, features: np.ndarray, lengths: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Mean probability of good lines of every text."""
        good, _ = _chains(features @ self.weights, firsts, self.links)
        weight = lengths + 1.0  # an empty line has a say, if there is nothing else
        return np.add.reduceat(good * weight, firsts[:-1]) / np.add.reduceat(weight, firsts[:-1])


def fit(features: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> LineModel:
    """Weights under which the texts' lines most likely have the state of their text."""
    spread = features.std(0)
    mean, spread = features.mean(0) * (spread > 0), np.where(spread > 0, spread, 1)
    scaled = (features - mean) / spread
    state = np.repeat(labels, np.diff(firsts)).astype(int)
    same = np.bincount(np.repeat(labels, np.diff(firsts) - 1).astype(int), minlength=2)
    values = np.zeros(features.shape[1] + 4)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):  # Adam
        good, pairs = _chains(scaled @ values[:-4], firsts, values[-4:].reshape(2, 2))
        slope = np.append((state - good) @ scaled, (np.diag(same) - pairs).ravel()) / len(state) - PENALTY * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        values += RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    weights = values[:-4] / spread
    weights[0] -= mean @ weights  # the first feature is always 1
    return LineModel(weights, values[-4:].reshape(2, 2))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        found, sizes = [], []
        for first, last in groups(offsets):
            features, _, firsts = line_features(data, offsets[first:last + 1])
            found += [x.astype(np.float32).tobytes() for x in np.split(features, firsts[1:-1])]
            sizes += np.diff(firsts).tolist()
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(sizes, pa.int32()), batch["label"]],
                                         ["features", "lines", "label"])


def train_line_model(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     label_column: str = "quality") -> LineModel | None:
    """Fit on the labelled documents, or on a sample of ``SAMPLE_DOCUMENTS`` if there are more.

    The sample is drawn by a hash of the id.  Returns None if there are not both
    good and bad ones.
    """
    known = (labels.select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("label"))
             .where(F.col("label").isin(0, 1)).orderBy(F.xxhash64("id"), "id", "label").limit(SAMPLE_DOCUMENTS))
    texts = documents.select(documents[id_column].alias("id"), F.coalesce(documents[text_column].cast("string"), F.lit("")).alias("text"))
    rows = (texts.where(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) < SAMPLE_LINES)
            .join(F.broadcast(known), "id").select("text", "label")
            .mapInArrow(_features, "features binary, lines int, label int").collect())
    rows.sort(key=lambda row: (row.label, bytes(row.features)))
    if len({row.label for row in rows}) < 2:
        return None
    sizes = np.array([row.lines for row in rows])
    features = np.frombuffer(b"".join(row.features for row in rows), np.float32).reshape(sizes.sum(), -1).astype(float)
    return fit(features, np.append(0, np.cumsum(sizes)), np.array([row.label for row in rows]))


def quality_score(text: Column, model: LineModel | None) -> Column:
    """Quality of a text from 0 to 1; null and empty texts count as one empty line.  Without a model it is 0.5."""
    if model is None:
        return F.lit(0.5)

    def score(column: pa.Array) -> pa.Array:
        data, offsets = text_bytes(column)
        found = [model.scores(*line_features(data, offsets[first:last + 1])) for first, last in groups(offsets)]
        return pa.array(np.concatenate(found or [[]]), pa.float64())

    return F.arrow_udf(score, "double")(F.coalesce(text.cast("string"), F.lit("")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the two thirds of labels that are not held out."""
    documents, labels = (spark.read.parquet(table_path(source_dir, name)) for name in ("documents", "labels"))
    model = train_line_model(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
