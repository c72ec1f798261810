"""URL filter by host reputation, with explicit rules on top.

Few hosts have enough judged pages to be measured alone.  The share of bad pages
of a host is therefore drawn towards that of its registered domain, this one
towards that of its suffix, and the suffix towards the whole web.  How strongly,
the data tell: the less siblings differ, the more they inform each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.llm.blocks import stored
from shipcheck.sources.tables import table_path

#: Verdict and place: a domain with its subdomains, and the start of the path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Suffixes of several labels under which domains are registered; others have one label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za", "com.cn")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A bound holds with a probability of 0.95.
DEVIATIONS = 1.645


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a url; both are empty where it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as ``rule`` and ``verdict``, or null."""
    def fits(place: str) -> Column:
        name, slash, start = place.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)

    longest_first = sorted(rules, key=lambda rule: len(rule[1]), reverse=True)
    return F.coalesce(*(F.when(fits(place), F.struct(F.lit(place).alias("rule"), F.lit(verdict).alias("verdict")))
                        for verdict, place in longest_first), F.lit(None).cast("struct<rule:string,verdict:string>"))


def _domain_and_suffix(host: Column) -> tuple[Column, Column]:
    name = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), r":[0-9]*$", "")
    long = "|".join(suffix.replace(".", r"\.") for suffix in LONG_SUFFIXES)
    domain = F.regexp_extract(name, rf"([^.]+\.)?(?:{long}|[^.]+)$", 0)
    numeric = name.rlike(r"^[0-9.]+$|^\[")
    return (F.when(numeric, name).otherwise(domain),
            F.when(numeric, "").otherwise(F.regexp_extract(name, rf"(?:(?<=\.)|^)(?:{long}|[^.]+)$", 0)))


def _shrunk(hosts: DataFrame, level: str) -> DataFrame:
    """Add the posterior ``rate`` and ``weight`` of the level, given the level above in ``rate``."""
    groups = hosts.groupBy(level).agg(F.sum("judged").alias("own_judged"), F.sum("bad").alias("own_bad"),
                                      F.first("rate").alias("above"))
    n, p = F.col("own_judged"), F.col("above")
    even = p * (1 - p)  # the variance of one page's outcome
    prior = _prior_weight(*groups.where(n > 0).agg(
        F.sum(n * F.pow(F.col("own_bad") / n - p, 2)), F.sum(even), F.sum(even * (n - 1))).first())
    weight = n + prior
    groups = groups.select(level, ((F.col("own_bad") + p * prior) / weight).alias("new_rate"), weight.alias("new_weight"))
    return (hosts.drop("weight").join(groups, level)
            .withColumn("rate", F.col("new_rate")).withColumnRenamed("new_weight", "weight").drop("new_rate"))


def _prior_weight(spread: float | None, expected: float | None, growth: float | None) -> float:
    """How many judged pages the level above counts for, by the method of moments for beta-binomials.

    Without differences between siblings the squared deviations add up to
    ``expected``; what they exceed it by grows with the pages of each sibling.
    """
    if not growth:
        return 10.0
    likeness = min(0.99, max(1e-4, (spread - expected) / growth))
    return (1 - likeness) / likeness


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Share of bad pages of every host: ``host``, ``judged``, ``bad``, ``rate``, ``low`` and ``high``.

    ``outcomes`` has one row for each page: ``host`` and ``is_bad``, null where
    nobody judged the page.  ``low`` and ``high`` bound the share.
    """
    hosts = outcomes.groupBy("host").agg(F.count("is_bad").alias("judged"), F.count_if("is_bad").alias("bad"))
    domain, suffix = _domain_and_suffix(F.col("host"))
    hosts = stored(hosts.withColumns({"domain": domain, "suffix": suffix}), "hosts")
    judged, bad = hosts.agg(F.sum("judged"), F.sum("bad")).first()
    # One good and one bad page more keep the share of all pages off 0 and 1.
    hosts = hosts.withColumns({"rate": F.lit(((bad or 0) + 1) / ((judged or 0) + 2)), "weight": F.lit(0.0)})
    hosts = reduce(_shrunk, ("suffix", "domain", "host"), hosts)
    margin = DEVIATIONS * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return hosts.select("host", "judged", "bad", "rate", F.greatest(F.col("rate") - margin, F.lit(0.0)).alias("low"),
                        F.least(F.col("rate") + margin, F.lit(1.0)).alias("high"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, most_bad: float = 0.5,
               id_column: str = "page_id", url_column: str = "url", outcome_column: str = "is_bad") -> DataFrame:
    """Allow or block every page by its url.

    A rule decides where one fits, the longest first.  Otherwise a page is blocked
    if its host surely has a larger share of bad pages than ``most_bad``: if the
    lower bound of the share is above it.  Returns ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_low`` for each
    row.  Pages without a host are judged together, as one host.
    """
    host, path = host_and_path(pages[url_column].cast("string"))
    split = pages.select(pages[id_column].alias("page_id"), host.alias("host"), path.alias("path"),
                         pages[outcome_column].cast("boolean").alias("is_bad"))
    known = host_reputation(split.select("host", "is_bad"))
    own = F.when(F.col("low") > most_bad, "block").otherwise("allow")
    return (split.join(known, "host").withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "match.rule", F.coalesce("match.verdict", own).alias("verdict"),
                    F.col("rate").alias("bad_share"), F.col("low").alias("bad_share_low")))


def url_reputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every page's url.  A page shows the document numbered in its path, whose labels judge it."""
    pages, labels = (spark.read.parquet(table_path(source_dir, name)) for name in ("pages", "labels"))
    is_bad = (labels["quality"] == 0) | (labels["toxic"] == 1)
    judged = labels.groupBy(labels["doc_id"].cast("bigint").alias("shown")).agg(F.bool_or(is_bad).alias("is_bad"))
    shown = F.try_to_number(F.nullif(F.regexp_extract(host_and_path(pages["url"])[1], "^/[^/]*/([0-9]{1,18})", 1), F.lit("")),
                            F.lit("9" * 18)).cast("bigint")
    return judge_urls(pages.select("page_id", "url", shown.alias("shown")).join(judged, "shown", "left"))
