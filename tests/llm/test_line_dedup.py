from __future__ import annotations

from collections import defaultdict

import pytest

from shipcheck.llm.line_dedup import remove_repeated_lines
from tests.llm.samples import SCHEMA, sample_documents

BLANKS = " \t\n\x0b\x0c\r"


def key_of(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def by_brute_force(rows, least, keep_first):
    order = lambda doc_id: float("inf") if doc_id is None else doc_id
    owners = defaultdict(set)
    for text, doc_id, *_ in rows:
        for line in (text or "").split("\n"):
            owners[key_of(line)].add(order(doc_id))
    result = []
    for text, doc_id, *_ in rows:
        lines, kept, seen = (text or "").split("\n"), [], set()
        for line in lines:
            key = key_of(line)
            first = keep_first and key not in seen and min(owners[key]) == order(doc_id)
            seen.add(key)
            if not key or len(owners[key]) < least or first:
                kept.append(line)
        result.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=str)


@pytest.mark.parametrize(("least", "keep_first"), [(2, True), (10, False)])
def test_equals_brute_force(spark, least, keep_first):
    notice = " ÀLL rights  reserved\t\nMade-up notice for the test\n\n"
    rows = [((notice if i % 3 else notice.lower()) + (text or "") + "\nend" * (i % 4), *rest)
            for i, (text, *rest) in enumerate(sample_documents(7))]
    rows += [(None, 1, None, None), ("\n", 2, None, None), ("made-up notice for the test\x0b", 3, None, None)]
    result = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(5), least, keep_first)
    assert result.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    expected = by_brute_force(rows, least, keep_first)
    assert sum(row[3] for row in expected) > 50
    assert sorted((tuple(row) for row in result.collect()), key=str) == expected
    whole = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), least, keep_first, whole_rows=True)
    assert whole.columns == ["text", "doc_id", "doc", "score"]
    assert sorted((row.doc_id, row.text) for row in whole.dropna(subset="doc_id").collect()) == sorted(
        row[:2] for row in expected if row[0] is not None)


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
