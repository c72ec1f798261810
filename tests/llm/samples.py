"""Documents made up for the tests: shared passages, copies, and odd rows."""

from __future__ import annotations

import random

SCHEMA = "text string, doc_id bigint, doc string, score string"


def sample_documents(seed: int, count: int = 60, words: int = 120, vocabulary: int = 400) -> list[tuple]:
    """Rows with copies, near copies and shared passages, plus null, empty, very long and repeated ones."""
    rng = random.Random(seed)
    word = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(vocabulary)]

    def prose(n: int) -> str:
        return "".join(rng.choice(word) + rng.choice([" ", " ", " ", "\n", "  "]) for _ in range(n))

    passages = [prose(30), prose(70)]
    texts = []
    for i in range(count):
        kind = i % 6
        if kind == 0 and texts:
            text = rng.choice(texts)
        elif kind == 1:
            text = prose(rng.randrange(40)) + passages[0] + prose(rng.randrange(40)) + passages[1] + prose(5)
        elif kind == 2 and texts:
            parts = rng.choice(texts).split(" ")
            parts[len(parts) // 2] = "changed"
            text = " ".join(parts)
        else:
            text = prose(rng.randrange(1, words))
        texts.append(text)
    ids = rng.sample(range(10 * count), count)
    rows = [(text, i, "x", None) for text, i in zip(texts, ids, strict=True)]
    rows += [(None, 10_001, None, "y"), ("", 10_002, None, None), (" \n ", 10_003, None, None),
             (passages[1] * 2 + prose(3000) + passages[0], 10_004, "x", None), rows[0], rows[1],
             ("ab" * 400, 10_005, None, None), ("z" * 900, 10_006, None, None), (texts[1], None, None, None)]
    rng.shuffle(rows)
    return rows
