from __future__ import annotations

import re

import pytest

from shipcheck.llm.passage_dedup import remove_repeated_passages
from tests.llm.samples import SCHEMA, sample_documents


def by_brute_force(rows, length):
    order = lambda doc_id: float("inf") if doc_id is None else doc_id
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text, *_ in rows]
    earliest = {}
    for own, (_, doc_id, *_) in zip(words, rows, strict=True):
        for i in range(len(own) - length + 1):
            window = tuple(own[i:i + length])
            earliest[window] = min(earliest.get(window, float("inf")), order(doc_id))
    result = []
    for own, (_, doc_id, *_) in zip(words, rows, strict=True):
        drop = set()
        for i in range(len(own) - length + 1):
            if earliest[tuple(own[i:i + length])] < order(doc_id):
                drop.update(range(i, i + length))
        result.append((doc_id, " ".join(w for i, w in enumerate(own) if i not in drop), len(own), len(drop)))
    return sorted(result, key=str)


@pytest.mark.parametrize("length", [8, 50])
def test_equals_brute_force(spark, length):
    rows = sample_documents(length)
    result = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), length)
    assert result.columns == ["doc_id", "text", "n_words", "n_removed"]
    expected = by_brute_force(rows, length)
    assert sum(row[3] for row in expected) > 200
    assert sorted((tuple(row) for row in result.collect()), key=str) == expected


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
