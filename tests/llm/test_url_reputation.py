from __future__ import annotations

from pyspark.sql import functions as F

from shipcheck.llm.url_reputation import host_and_path, host_reputation, judge_urls

SCHEMA = "url string, page_id bigint, is_bad boolean, host string"


def test_host_and_path(spark):
    urls = {"http://A.Example.net:80/En/x?q#f": ("a.example.net:80", "/En/x"), "x://h?p/q": ("h", ""), "x://h#/a": ("h", ""),
            "no scheme/x": ("", ""), None: ("", ""), "": ("", ""), "://É/a://b": ("É", "/a://b"), "a://": ("", "")}
    frame = spark.createDataFrame([(url,) for url in urls], "url string")
    found = frame.select("url", *host_and_path(F.col("url"))).collect()
    assert {row[0]: (row[1], row[2]) for row in found} == urls


def test_longest_rule_wins(spark):
    cases = {"http://a.net/": ("net/", "block"), "http://net/x": ("net/", "block"), "http://a.net": (None, "allow"),
             "http://m.example.net/en/1": ("example.net/en/", "allow"), "http://badexample.net/en/1": ("net/", "block"),
             "http://example.com/de/1": ("example.com/de/", "block"), "http://example.com/de": (None, "allow"),
             "http://x.org/fr/": ("org/fr/", "allow"), "http://x.borg/fr/": (None, "allow")}
    pages = spark.createDataFrame([(url, i, None, "clash") for i, url in enumerate(cases)], SCHEMA)
    result = {row.page_id: (row.rule, row.verdict) for row in judge_urls(pages).collect()}
    assert result == dict(enumerate(cases.values()))


def test_shares_are_drawn_towards_relatives(spark):
    outcomes = [(f"h{i}.{kind}.example", kind == "bad" or j == 0) for kind in ("good", "bad") for i in range(20) for j in range(20)]
    outcomes += [("b.good.example", True)]
    outcomes += [("new.bad.example", None), ("new.other.example", None), ("", None)]
    found = {row.host: row for row in host_reputation(spark.createDataFrame(outcomes, "host string, is_bad boolean")).collect()}
    assert found["h1.bad.example"].low > 0.9 and found["h1.good.example"].high < 0.2
    assert found["b.good.example"].rate < found["new.other.example"].rate < found["new.bad.example"].rate
    assert all(0 <= row.low <= row.rate <= row.high <= 1 for row in found.values())


def test_bad_host_is_blocked_and_repeated_rows_stay(spark):
    rows = [("http://bad.example/1", 1, True, None)] * 50 + [("http://fine.example/1", 2, False, None)] * 50 + [(None, None, None, None)]
    counts = judge_urls(spark.createDataFrame(rows, SCHEMA)).groupBy("page_id", "verdict").count().collect()
    assert sorted(map(tuple, counts), key=str) == [(1, "block", 50), (2, "allow", 50), (None, "allow", 1)]


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0
