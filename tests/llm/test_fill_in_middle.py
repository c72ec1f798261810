from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipcheck.llm.fill_in_middle import WaveletMatrix, fill_in_middle, middle_last, restored_text
from tests.llm.samples import SCHEMA, sample_documents

ODD = ["a", "é", "🙂", " \n\n x", "<P>", "a<S>b", "<", "<M", "\n", "\n\n", "  two words  ", "<S<S", "é​", "日本\n語 テキスト\n", "M>x<"]


def unit_starts(text, unit):
    if unit == "character":
        return list(range(len(text)))
    if unit == "word":
        return [m.start() for m in re.finditer(r"[^ \t-\r]+", text)]
    return [0] * bool(text) + [i + 1 for i, c in enumerate(text) if c == "\n" and i + 1 < len(text)]


def by_hand(doc_id, text, unit, seed=1):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    starts = unit_starts(text, unit)
    n = len(starts)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    places = [0, *starts[1:], len(text)] if n else [0]
    a, b = (places[i] if i < n else len(text) if n else 0 for i in sorted((h1 % (n + 1), h2 % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", prefix, middle, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", prefix, middle, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_equals_plain_slicing(spark, unit):
    rows = sample_documents(13) + [(text, 20_000 + 100 * i + j, None, None) for i, text in enumerate(ODD) for j in range(6)]
    found = (fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(3), unit)
             .withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect())
    key = lambda row: (str(row[0]), row[-1])
    expected = [(doc_id, *by_hand(doc_id, text or "", unit), text or "") for text, doc_id, *_ in rows]
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_ranks():
    symbols = np.random.default_rng(1).integers(0, 5, 1000).astype(np.uint8)
    matrix, places = WaveletMatrix(symbols, 3), np.arange(1001)
    for symbol in range(5):
        assert (matrix.rank(symbol, places) == np.append(0, np.cumsum(symbols == symbol))).all()


def test_very_long_text_and_empty_table(spark):
    text = "é🙂 a\n" * 700_000
    row = fill_in_middle(spark.createDataFrame([(text, 7, None, None)], SCHEMA)).first()
    assert tuple(row)[1:] == by_hand(7, text, "character")
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


def test_job(spark, sf_tiny):
    result = middle_last(spark, sf_tiny)
    assert [f.dataType.simpleString() for f in result.schema] == ["bigint", "bigint", "string", "bigint", "bigint", "string", "string"]
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()}
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        n, form, prefix, middle, output = by_hand(row.doc_id, texts[row.doc_id], "character")
        sizes = (None, None) if prefix is None else (len(prefix), len(middle))
        assert tuple(row)[1:] == (n, form, *sizes, hashlib.sha256(output.encode()).hexdigest(), hashlib.sha256(texts[row.doc_id].encode()).hexdigest())
