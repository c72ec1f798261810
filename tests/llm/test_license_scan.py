from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shipcheck.llm.license_scan import NAMES, NOTICES, find_licenses, license_scan
from tests.llm.samples import SCHEMA, sample_documents

MIT = next(words for label, words in NOTICES if label == "mit")
# Notices made up for the test.
TEXTS = [
    "Released under the MIT License.", "mit  license, MIT-License; mitlicense MIT\nLICENSE mit é license", "the GNU General Public License v3",
    "general public general public license license", "Apache License " * 300, "licensé mit", "MIT", "license",
    "LİCENSE mit License mit K license", "mit license" * 3, MIT.capitalize() + " (the Software)",
]


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def named(text):
    words = words_of(text)
    return sorted((i, i + len(name), label) for label, phrase in NAMES for name in [phrase.split()]
                  for i in range(len(words)) if words[i:i + len(name)] == name)


def test_names_equal_brute_force(spark):
    rows = sample_documents(11) + [(text, 50_000 + i, None, None) for i, text in enumerate(TEXTS)] * 2
    found = find_licenses(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    got = [(r.doc_id, r.n_words, [(s.start, s.end, s.label) for s in r.spans if s.is_name]) for r in found]
    assert sorted(got, key=str) == sorted(((i, len(words_of(text)), named(text)) for text, i, *_ in rows), key=str)


@pytest.mark.parametrize(("change", "expected"), [
    (lambda w: w, [(3, 3 + len(MIT.split()), 1.0)]),
    (lambda w: w[:8] + ["really"] + w[8:], [(3, 4 + len(MIT.split()), 18 / 19)]),
    (lambda w: w[:5] + w[6:], [(3, 2 + len(MIT.split()), 17 / 19)]),
    (lambda w: w[:3] + ["x"] + w[3:6] + ["x"] + w[6:9] + ["x"] + w[9:12] + ["x"] + w[12:15] + ["x"] + w[15:], []),
    (lambda w: w[::-1], []),
    (lambda w: w[:10] + ["other"] * 30 + w[10:], []),
])
def test_changed_notices(spark, change, expected):
    text = " ".join(["a", "b", "c"] + change(MIT.split()) + ["d"])
    spans = find_licenses(spark.createDataFrame([(text, 1, None, None)], SCHEMA)).first().spans
    assert len(MIT.split()) == 20
    assert [(s.start, s.end, pytest.approx(s.score)) for s in spans if s.label == "mit"] == expected


def test_job(spark, sf_tiny):
    result = license_scan(spark, sf_tiny)
    assert [f.dataType.simpleString() for f in result.schema] == ["bigint"] * 5 + ["string", "string", "double"]
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()}
    rows = result.collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        places = named(texts[row.doc_id])
        assert (row.n_words, row.n_base) == (len(words_of(texts[row.doc_id])), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for *_, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_runs_without_python(spark):
    plan = find_licenses(spark.range(1).select(F.col("id").alias("doc_id"), F.lit("x").alias("text")))._jdf.queryExecution().toString()
    assert "Arrow" not in plan and "Python" not in plan


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
