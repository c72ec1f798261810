from __future__ import annotations

import random

import numpy as np

from shipcheck.llm.components import connected_components
from shipcheck.llm.near_dedup import aligned_share, group_near_copies
from shipcheck.llm.rare_runs import possible_near_copies
from tests.llm.samples import SCHEMA, sample_documents


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = chain + [(7, i) for i in range(8, 60)] + [(200, 201), (201, 202), (202, 200), (5, 5), (201, 200)]
    random.Random(1).shuffle(links)
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(8, 60)} | {201: 200, 202: 200}


def test_alignment_is_sensitive_to_order():
    runs = np.arange(100, dtype=np.uint32)
    assert aligned_share(runs, runs, 0.8) == 1
    assert aligned_share(runs, np.delete(runs, [3, 50]), 0.8) == 0.98
    assert aligned_share(runs, np.roll(runs, 50), 0.8) == 0
    assert aligned_share(runs, np.concatenate([runs[5:10], runs[:5], runs[10:]]), 0.8) == 95 / 105


def test_groups(spark):
    rng = random.Random(4)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]

    def edited(words, changes):
        words = list(words)
        for at in rng.sample(range(len(words)), changes):
            words[at] = f"new{rng.random()}"
        return words

    rows, expected = [], {}
    for base in range(40):
        words = prose(rng.choice([120, 200, 900]))
        for copy in range(rng.choice([1, 2, 6])):
            doc_id = 1000 + 10 * base + copy
            rows.append((" ".join(edited(words, len(words) // 100 if copy else 0)).title(), doc_id, None, None))
            expected[doc_id] = 1000 + 10 * base
        rows.append((" ".join(edited(words, len(words) // 8)), 5000 + base, None, None))
        expected[5000 + base] = 5000 + base
    rows += [("too short", 9001, None, None), ("too short", 9002, None, None), (None, 9003, None, None), ("", 9004, None, None),
             ("same " * 500, 9005, None, None), ("same " * 490, 9006, None, None), (rows[0][0], None, None, None), rows[0]]
    expected |= {9001: 9001, 9002: 9001, 9003: 9003, 9004: 9003, 9005: 9005, 9006: 9005, None: rows[0][1]}
    found = group_near_copies(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len(rows)
    assert {row.doc_id: row.group_id for row in found} == expected


def test_copies_with_one_word_in_twenty_changed_equal_brute_force(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(25):
        words = [f"w{int(rng.paretovariate(0.25)) % 2000}" for _ in range(rng.choice([100, 150, 400]))]
        texts.append(words)
        for share in (0.03, 0.05, 0.2):
            changed = set(rng.sample(range(len(words)), int(share * len(words))))
            copy = [f"new{rng.randrange(10**9)}" if i in changed else word for i, word in enumerate(words)]
            texts.append(copy[:len(copy) // 2] + ["added"] * rng.randrange(3) + copy[len(copy) // 2:])

    def similarity(a, b):
        before = [0] * (len(b) + 1)  # longest common subsequence, by rows
        for x in a:
            row = [0]
            for j, y in enumerate(b):
                row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
            before = row
        return before[-1] / (len(a) + len(b) - before[-1])

    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if len(set(a) & set(texts[j])) > 0.5 * len(set(a)) and similarity(a, texts[j]) >= 0.8:
                group = [group[j] if g == group[i] else g for g in group]
    assert 30 < len(texts) - len(set(group)) < 60
    found = group_near_copies(spark.createDataFrame([(" ".join(words), i, None, None) for i, words in enumerate(texts)], SCHEMA)).collect()
    members = lambda names: sorted(sorted(i for i in names if names[i] == g) for g in set(names.values()))
    assert members({row.doc_id: row.group_id for row in found}) == members(dict(enumerate(group)))


def test_copy_with_one_line_repeated(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(" ".join(words), 1, None, None), (" ".join(words + words[100:112]), 2, None, None)]
    found = group_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.doc_id: row.group_id for row in found} == {1: 1, 2: 1}


def test_pairs_within_a_crowd_that_shares_a_long_template(spark):
    template = [f"t{i}" for i in range(390)]
    rows = [(" ".join(template + [f"f{family}x{i}" for i in range(10)] + [f"d{family}x{copy}x{i}" for i in range(40)]), 10 * family + copy, None, None)
            for family in range(40) for copy in range(2)]
    found = group_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.doc_id: row.group_id for row in found} == {i: i // 10 * 10 for _, i, *_ in rows}


def test_rarest_runs_miss_no_pair(spark):
    rng = np.random.default_rng(5)
    bases = [rng.integers(0, 1 << 32, n, np.uint32) for n in (30, 41, 90, 200)]
    texts = []
    for i in range(160):
        runs = bases[i % 4].copy()
        changed = rng.random(len(runs)) < rng.choice([0.02, 0.06, 0.1, 0.15])
        runs[changed] = rng.integers(0, 1 << 32, changed.sum(), np.uint32)
        texts.append(runs[:len(runs) - rng.integers(0, len(runs) // 6)])
    rows = [(i, i // 4 % 9, bytearray(runs.tobytes())) for i, runs in enumerate(texts)]
    found = possible_near_copies(spark.createDataFrame(rows, "digest bigint, root bigint, runs binary"), 0.8).collect()
    alike = {(i, j) for i in range(160) for j in range(i + 1, 160) if i // 4 % 9 != j // 4 % 9 and aligned_share(texts[i], texts[j], 0.8) >= 0.8}
    assert len(alike) > 100 and alike <= {tuple(row) for row in found}
    assert all(i // 4 % 9 != j // 4 % 9 for i, j in found)


def test_odd_rows_and_empty_table(spark):
    rows = sample_documents(6)
    assert group_near_copies(spark.createDataFrame(rows, SCHEMA)).count() == len(rows)
    assert group_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
