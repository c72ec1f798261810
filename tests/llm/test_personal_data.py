from __future__ import annotations

import re

from pyspark.sql import functions as F

from shipcheck.llm.personal_data import find_personal_data
from tests.llm.samples import SCHEMA, sample_documents

# Addresses, cards and numbers made up for the test; none belongs to anyone.
TEXTS = [
    "write to a.b@mail.example.com_x@y.example or a@b, c@d.e.", "1.2.3.4.5.6.7.8 and 256.1.1.1 or 010.0.0.255x",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 5500000000000004 12", "é🙂 +1 (234) 555-0199. +12 +1+2345678901 +44 20 7946 0958)",
    "a" * 300_000, "1" * 300_000, "a.b" * 50_000 + "@x.yz", "1." * 40_000, "x@y" + ".z" * 60_000, "1 " * 60_000, "+1" * 50_000,
    "@@@ a@b.c@d.e +- 0 0", "00000000000000", "a@b.cd " * 500,
]


def luhn(digits):
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def expected(text):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    found = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, valid)) in enumerate(kinds.items())
             for m in (() if len(text) > 100_000 and "@" not in text and kind == "email" else re.finditer(pattern, text)) if valid(m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_certain_kinds_equal_plain_patterns(spark):
    short = [t for t in TEXTS if len(t) < 10_000]
    rows = sample_documents(4) + [(text, 50_000 + i, None, None) for i, text in enumerate(short)]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert (sorted(((r.doc_id, [(s.start, s.end, s.kind) for s in r.spans]) for r in found), key=str)
            == sorted(((i, expected(text or "")) for text, i, *_ in rows), key=str))


def test_very_long_runs_take_no_more_than_linear_time(spark):
    rows = [(text, i, None, None) for i, text in enumerate(TEXTS) if len(text) >= 10_000]
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows) and found[TEXTS.index("a.b" * 50_000 + "@x.yz")] == ["email"]


def test_checksums_and_nearby_words_add_spans(spark):
    rows = [("pay to DE89 3704 0044 0532 0130 00 now", 1, None, None), ("pay to DE88 3704 0044 0532 0130 00", 2, None, None),
            ("my phone: 555 123 4567", 3, None, None), ("values 555 123 4567", 4, None, None), (None, 5, None, None)]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA)).select("doc_id", F.col("more_spans.kind").alias("kinds"))
    assert {r.doc_id: r.kinds for r in found.collect()} == {1: ["iban"], 2: [], 3: ["local_phone"], 4: [], 5: []}


def test_account_numbers_end_at_their_country_s_length(spark):
    # Published sample numbers, and texts made up for the test.
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"
    texts = [f"{german} Amount due", f"{german} BIC X", f"{german}", f"({british}) OR {norwegian} NOK", f"{german}7", f"X{british}"]
    found = find_personal_data(spark.createDataFrame([(text, i, None, None) for i, text in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.more_spans] for r in found} == {
        0: [german], 1: [german], 2: [german], 3: [british, norwegian], 4: [], 5: []}


def test_nearby_words_announce_secrets(spark):
    # Tokens made up for the test; none opens anything.
    token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"
    texts = [f'api_token = "{token}"', f"Password: {token}.", f"commit {token}", f"tokens {token}", "token: " + "a" * 40]
    found = find_personal_data(spark.createDataFrame([(text, i, None, None) for i, text in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.more_spans] for r in found} == {
        0: [("secret", token)], 1: [("secret", token)], 2: [], 3: [], 4: []}


def test_one_word_announces_several_numbers(spark):
    # Numbers made up for the test.
    rows = [("Tel: 030 1234567 / 030 7654321", 1, None, None), ("Tel: 030 1234567 / 030 7654321" + " and" * 10 + " 030 1112223", 2, None, None)]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA)).select("doc_id", F.col("more_spans.start").alias("starts"))
    assert {r.doc_id: r.starts for r in found.collect()} == {1: [5, 19], 2: [5, 19]}


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
