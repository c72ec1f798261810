from __future__ import annotations

import random
import re

from shipcheck.llm.decontamination import find_leaks
from tests.llm.samples import SCHEMA, sample_documents

ITEMS = "text string, item_id bigint"


def words_of(text):
    words = re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in word) for word in words]


def shingles(words, width):
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def test_equals_brute_force(spark):
    rng = random.Random(3)
    items = [(" ".join(f"q{rng.randrange(900)}" for _ in range(n)), i) for i, n in enumerate([5, 9, 13, 20, 40, 64, 300])]
    items += [(None, 90), ("only four words here", 91), items[2], ("", None), (items[3][0] + " x", None), ("Gesture", 92), ("so it", 93)]
    rows = sample_documents(2) + [("Here: ONLY four, words here", 40_000, None, None), ("a gesture", 40_001, None, None),
                                  ("gesture", None, None, None), ("only four words", 40_002, None, None)]
    for i, (text, _) in enumerate(items[:7]):
        for changes in (0, 1, 3):
            words = text.split()
            for at in rng.sample(range(len(words)), min(changes, len(words) - 1)):
                words[at] = "changed"
            around = [" ".join(rng.choices(["so", "it", "goes", "on"], k=rng.choice([3, 400]))) for _ in range(2)]
            rows.append((f"{around[0]} {', '.join(words).title()}! {around[1]}", 30_000 + 10 * i + changes, None, None))
    rows.append(rows[-1])
    result = find_leaks(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame(items, ITEMS))
    expected = []
    for text, doc_id, *_ in rows:
        for item_text, item in items:
            width = min(5, len(words_of(item_text)))
            wanted, own = (shingles(words_of(t), width) for t in (item_text, text))
            if width and len(wanted & own) / len(wanted) >= 0.8:
                expected.append((doc_id, item, len(wanted & own) / len(wanted)))
    assert len(expected) > 12
    assert sorted((tuple(row) for row in result.collect()), key=str) == sorted(expected, key=str)


def test_items_of_five_words_in_a_long_text(spark):
    items = [(" ".join(f"q{i}x{k}" for k in range(5)), i) for i in range(3000)]
    text = " ".join(f"{item} " + " ".join(f"so{i}x{k}" for k in range(20)) for item, i in items)
    found = find_leaks(spark.createDataFrame([(text, 1, None, None)], SCHEMA), spark.createDataFrame(items, ITEMS))
    assert sorted(row.item_id for row in found.collect()) == list(range(3000))


def test_empty_tables(spark):
    documents = spark.createDataFrame(sample_documents(1), SCHEMA)
    assert find_leaks(documents, spark.createDataFrame([], ITEMS)).count() == 0
    assert find_leaks(documents.limit(0), spark.createDataFrame([("a b c d e f", 1)], ITEMS)).count() == 0
