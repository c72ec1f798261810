from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shipcheck.llm.collocations import best_phrases, collocations

SCHEMA = "text string, lang string, doc_id bigint, word string, score string, a string"


def by_brute_force(rows, top, least, held_percent):
    count, total = Counter(), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i:i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    known = {phrase: a for phrase, a in count.items() if len(phrase) > 2 and a >= least}
    longer = Counter()
    for (lang, *words), a in known.items():
        if len(words) == 3:
            for pair in (words[:2], words[1:]):
                longer[lang, *pair] = max(longer[lang, *pair], a)
    found = {}
    for (lang, *words), a in known.items():
        if not (longer[lang, *words] and 100 * longer[lang, *words] >= held_percent * a):
            cuts = [(count[lang, *words[:k]], count[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, phrase.decode(), -a, l, r, total[lang], -score) for lang, phrases in found.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:top], 1))


def texts(seed):
    rng = random.Random(seed)
    # Invented words; some of them nearly always stand together.
    fixed = [" ".join(rng.sample([f"k{i}" for i in range(40)] + ["é", "É", "日本"], size)) for size in [2] * 25 + [3] * 25]
    rows = []
    for i in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.5 else f"w{int(rng.paretovariate(0.8)) % 200}" for _ in range(rng.randrange(60))]
        text = "".join(part + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n"]) for part in parts)
        rows.append((text.title() if i % 9 == 0 else text, rng.choice(["en", "en", "de", None, "und", ""]), i, "x", None, "y"))
    return rows + [(None, "en", 1, None, None, None), ("", None, None, None, None, None), ("a b " * 3000, "xx", 2, None, None, None), rows[3]]


@pytest.mark.parametrize(("top", "least", "held_percent"), [(2000, 10, 50), (7, 10, 50), (1, 3, 90), (40, 3, 20)])
def test_equals_brute_force(spark, top, least, held_percent):
    rows = texts(top)
    found = best_phrases(spark.createDataFrame(rows, SCHEMA).repartition(5), top, least, held_percent).collect()
    expected = by_brute_force(rows, top, least, held_percent)
    assert len(expected) >= 5
    assert sorted(map(tuple, found)) == expected


def test_counts_beyond_64_bits_when_multiplied(spark):
    rows = [("a b " * 400_000 + "b " * 7, "en", 1, None, None, None)]
    assert sorted(map(tuple, best_phrases(spark.createDataFrame(rows, SCHEMA)).collect())) == by_brute_force(rows, 2000, 10, 50)


def test_no_phrase_at_all(spark):
    for rows in ([], [("a", "en", 1, None, None, None), (None, None, None, None, None, None)]):
        assert best_phrases(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_job(spark, sf_tiny):
    result = collocations(spark, sf_tiny)
    assert result.dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string")] + [(c, "bigint") for c in ("a", "l", "r", "n", "score")]
    documents = spark.read.parquet(f"{sf_tiny}/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, result.collect())) == by_brute_force(documents, 2000, 10, 50)
