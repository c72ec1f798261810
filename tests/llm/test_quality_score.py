from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from shipcheck.llm.quality_score import _chains, held_out, line_features, quality_score, train_line_model
from tests.llm.samples import SCHEMA, sample_documents


def test_line_probabilities_equal_enumeration():
    rng = np.random.default_rng(1)
    firsts, links = np.array([0, 3, 4, 8]), rng.normal(size=(2, 2))
    evidence = rng.normal(size=8)
    expected, pairs = np.zeros(8), np.zeros((2, 2))
    for first, end in itertools.pairwise(firsts):
        paths = list(itertools.product((0, 1), repeat=end - first))
        weight = np.array([np.exp(evidence[first:end] @ path + sum(links[a, b] for a, b in itertools.pairwise(path))) for path in paths])
        for path, share in zip(paths, weight / weight.sum(), strict=True):
            expected[first:end] += share * np.array(path)
            for a, b in itertools.pairwise(path):
                pairs[a, b] += share
    good, found = _chains(evidence, firsts, links)
    assert np.allclose(good, expected) and np.allclose(found, pairs)


def test_every_text_has_its_lines():
    texts = ["a\nb", "", "\n", "é\n", "z z"]
    data = "".join(texts).encode()
    offsets = np.cumsum([0] + [len(text.encode()) for text in texts])
    features, _, firsts = line_features(np.frombuffer(data, np.uint8), offsets)
    assert np.diff(firsts).tolist() == [len(text.split("\n")) for text in texts]
    alone = [line_features(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))[0] for text in texts]
    assert np.allclose(features, np.concatenate(alone))


def test_held_out_documents_are_told_apart(spark):
    # Junk made up for the test: shouted or symbol-ridden lines.
    rng = random.Random(2)
    prose = lambda: " ".join(rng.choice(["some", "plain", "words", "follow", "here"]) for _ in range(rng.randrange(4, 15)))
    rows = []
    for i in range(300):
        junk = i % 3 == 0
        lines = [(prose().upper() + "!!" if i % 2 else prose().replace(" ", "### ")) if junk and j else prose() + "." for j in range(rng.randrange(2, 9))]
        rows.append(("\n".join(lines), i, None, None))
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(300)] + [(1, None), (None, 1)], "doc_id bigint, quality int")
    model = train_line_model(documents, labels.where(~held_out(F.col("doc_id"))))
    result = documents.where(held_out(F.col("doc_id"))).select("doc_id", quality_score(F.col("text"), model).alias("score")).collect()
    assert len(result) > 50
    assert np.mean([(row.score >= 0.5) == (row.doc_id % 3 != 0) for row in result]) > 0.95
    odd = spark.createDataFrame(sample_documents(3), SCHEMA).select(quality_score(F.col("text"), model).alias("score")).collect()
    assert all(0 <= row.score <= 1 for row in odd)


def test_without_both_labels_or_rows(spark):
    documents = spark.createDataFrame(sample_documents(1), SCHEMA)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert train_line_model(documents, labels) is None
    assert {row[0] for row in documents.select(quality_score(F.col("text"), None)).collect()} == {0.5}
