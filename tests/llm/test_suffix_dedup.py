from __future__ import annotations

import numpy as np
import pytest

from shipcheck.llm.suffix_dedup import COVER, PERIOD, remove_repeated_bytes
from tests.llm.samples import SCHEMA, sample_documents


def by_brute_force(rows, length):
    order = lambda doc_id: float("inf") if doc_id is None else doc_id
    seen, result = set(), {}
    for doc_id, text in sorted({(doc_id, text or "") for text, doc_id, *_ in rows}, key=lambda row: order(row[0])):
        data = text.encode()
        stays = np.ones(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                stays[i:i + length] = False
            seen.add(data[i:i + length])
        spans = int((~stays & np.append(True, stays[:-1])[:len(stays)]).sum())
        result[doc_id, text] = (doc_id, bytes(np.frombuffer(data, np.uint8)[stays]), len(data), int((~stays).sum()), spans)
    return sorted((result[doc_id, text or ""] for text, doc_id, *_ in rows), key=str)


def test_any_two_positions_meet_in_the_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("length", [64, 100])
def test_equals_brute_force(spark, length):
    rows = sample_documents(length)
    found = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA).repartition(5), length).collect()
    expected = by_brute_force(rows, length)
    assert sum(row[3] for row in expected) > 2000
    assert sorted(((row[0], bytes(row[1]), *row[2:]) for row in found), key=str) == expected


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
