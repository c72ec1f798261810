"""Phrases whose words stand together far more often than apart, by best-first growth.

Phrases grow by one word at a time.  A phrase is no more frequent than its first
words, so their counts bound the score of whatever grows from them.  Only pairs
whose bound reaches the floor are extended to three words, and pairs that reach it
themselves also to the left, to see whether a longer phrase holds them.  The floor
starts at the score of as many pairs as are wanted, and falls for the languages in
which too few phrases survive.

Texts are read as runs of 64-bit word hashes.  Which words and pairs are to be
extended is sent to the tasks as a bitmap of fixed size: a false mark costs a
phrase counted in vain, and no count is ever missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipcheck.llm.blocks import stored
from shipcheck.llm.marks import is_marked, marks
from shipcheck.llm.textarrays import byte_symbols, groups, hashed_words, mix, text_bytes
from shipcheck.sources.tables import table_path

#: Phrases do not reach over these; words end at them and at blanks.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: So many words are counted together; three numbers of such words fit 63 bits.
WORDS_AT_ONCE = (1 << 21) - 2
#: The floor falls to the score of so many times as many pairs.
WIDER = 8
_WORDS = byte_symbols(PIECE_ENDS + b" \t", fold_case=True)
_ENDS = np.isin(np.arange(256), np.frombuffer(PIECE_ENDS, np.uint8))
_SCORE = "cast(1000000 as decimal(38,0)) * a * a div (cast({} as decimal(38,0)) * {})"


def _word_runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of some texts, made different by language, and the piece that each stands in."""
    data, offsets = text_bytes(batch["text"])
    salt = batch["salt"].to_numpy().view(np.uint64)
    for first, last in groups(offsets, 1 << 23):
        own = offsets[first:last + 1]
        edges = np.union1d(own, np.flatnonzero(_ENDS[data[own[0]:own[-1]]]) + 1 + own[0])
        words, bounds = hashed_words(data, edges, _WORDS)
        counts = np.diff(bounds)
        text = np.searchsorted(own, edges[:-1], "right") - 1
        yield mix(words + np.repeat(salt[first + text], counts)), np.repeat(np.arange(len(counts)), counts)


def _hash_words(word: pa.Array, salt: pa.Array) -> pa.Array:
    data, offsets = text_bytes(word)
    return pa.array(mix(hashed_words(data, offsets, _WORDS)[0] + salt.to_numpy().view(np.uint64)).view(np.int64))


def _pair_slot(first: Column, second: Column) -> Column:
    return first.bitwiseXOR(F.shiftright(second, 7))


def _count_phrases(texts: DataFrame, size: int, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray], least: int) -> DataFrame:
    """Phrases of ``size`` words, as hashes ``w0``, ``w1`` ..., that occur ``least`` times; their number is ``a``.

    ``wanted`` tells from the distinct words of a run, and from the numbers of
    all its words among them, which phrases to count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, piece in _word_runs(batch):
                for start in range(0, len(words) - size + 1, WORDS_AT_ONCE):
                    end = start + WORDS_AT_ONCE + size - 1
                    known, number = np.unique(words[start:end], return_inverse=True)
                    n = len(number) - size + 1
                    together = piece[start:end][:n] == piece[start:end][size - 1:]
                    phrase = reduce(lambda left, i: left << 21 | number[i:i + n], range(1, size), number[:n])
                    phrase, times = np.unique(phrase[together & wanted(known.view(np.int64), number)], return_counts=True)
                    columns = [known[phrase >> 21 * (size - 1 - i) & (1 << 21) - 1].view(np.int64) for i in range(size)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*columns, times)], [*names, "a"])

    names = [f"w{i}" for i in range(size)]
    schema = ", ".join(f"{name} bigint" for name in (*names, "a"))
    return texts.select("salt", "text").mapInArrow(count, schema).groupBy(*names).agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _frequent_pairs(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Pairs of words with their number ``a``, that of each word, the score, and the bound for what begins with them."""
    known_words = texts.sparkSession.sparkContext.broadcast(marks(words, F.col("hash")))

    def both_frequent(known: np.ndarray, number: np.ndarray) -> np.ndarray:
        frequent = is_marked(known_words.value, known)[number]
        return frequent[:-1] & frequent[1:]

    pairs = (_count_phrases(texts, 2, both_frequent, least)
             .join(words.select("lang", F.col("hash").alias("w0"), F.col("times").alias("l")), "w0")
             .join(words.select(F.col("hash").alias("w1"), F.col("times").alias("r")), "w1"))
    return pairs.select("lang", "w0", "w1", "a", "l", "r", F.expr(_SCORE.format("l", "r")).alias("score"),
                        F.expr("cast(1000000 as decimal(38,0)) * a div l").alias("bound"))


def _floors(pairs: DataFrame, rank: int) -> DataFrame:
    """The score of each language's pair of that rank, or 0."""
    scores = pairs.groupBy("lang", "score").count()
    above = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    return (scores.select("lang", F.when(above >= rank, F.col("score")).alias("floor"))
            .groupBy("lang").agg(F.coalesce(F.max("floor"), F.lit(0)).alias("floor")))


def _grown(texts: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """Phrases of three words that begin with a pair whose bound reaches its floor, or end with one whose score does."""
    context = texts.sparkSession.sparkContext
    slot = _pair_slot(F.col("w0"), F.col("w1"))
    begins = context.broadcast(marks(pairs.where("bound >= floor"), slot))
    ends = context.broadcast(marks(pairs.where("score >= floor"), slot))

    def reach_floor(known: np.ndarray, number: np.ndarray) -> np.ndarray:
        words = known[number]
        slots = words[:-1] ^ (words[1:] >> 7)
        return is_marked(begins.value, slots[:-1]) | is_marked(ends.value, slots[1:])

    return _count_phrases(texts, 3, reach_floor, least)


def _survivors(pairs: DataFrame, triples: DataFrame, held_percent: int) -> DataFrame:
    """Phrases that reach their floor and that no longer phrase holds, by their lowest-scoring cut."""
    before = pairs.select("lang", "floor", "w0", "w1", F.col("a").alias("before"), F.col("l").alias("first"))
    after = pairs.select(F.col("w0").alias("w1"), F.col("w1").alias("w2"), F.col("a").alias("after"), F.col("r").alias("last"))
    cut = triples.join(before, ["w0", "w1"]).join(after, ["w1", "w2"]).withColumns(
        {"early": F.expr(_SCORE.format("first", "after")), "late": F.expr(_SCORE.format("before", "last"))})
    at_first = F.col("early") <= F.col("late")
    three = cut.select("lang", "floor", "w0", "w1", "w2", "a", F.when(at_first, F.col("first")).otherwise(F.col("before")).alias("l"),
                       F.when(at_first, F.col("after")).otherwise(F.col("last")).alias("r"), F.least("early", "late").alias("score"))
    held = (triples.select("w0", "w1", "a").unionAll(triples.select("w1", "w2", "a"))
            .groupBy("w0", "w1").agg(F.max("a").alias("longer")))
    two = (pairs.where("score >= floor").join(held, ["w0", "w1"], "left")
           .where(F.col("longer").isNull() | (100 * F.col("longer") < held_percent * F.col("a")))
           .select("lang", "floor", "w0", "w1", F.lit(None).cast("bigint").alias("w2"), "a", "l", "r", "score"))
    return two.unionAll(three.where("score >= floor"))


def _first_by_language(phrases: DataFrame, top: int) -> DataFrame:
    """Every language's first phrases, ranked within shares of them before all that are left meet."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (["lang", share], ["lang"]):
        phrases = phrases.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return phrases


def best_phrases(documents: DataFrame, top: int = 2000, least: int = 10, held_percent: int = 50,
                 text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of two or three words of every language, best first.

    ``a`` counts a phrase, ``l`` and ``r`` its two parts, all of them within
    pieces of text between punctuation marks; ``n`` counts the language's words.
    The score is a*a/(l*r) in millionths, of the cut where it is lowest.  Phrases
    occur ``least`` times or more.  One that stands inside a longer such phrase in
    ``held_percent`` of 100 cases or more is left out.  Equal scores are ordered by
    ``a`` and then by the phrase.

    A-Z count as a-z.  A null text has no words, a null language is ``und``.
    """
    lang = F.coalesce(documents[language_column].cast("string"), F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.coalesce(documents[text_column].cast("string"), F.lit("")).alias("text"))
    spelt = texts.select("lang", "salt", F.explode(F.split("text", "[\t-\r .,;:!?]+")).alias("spelt")).where("spelt != ''")
    lowered = F.translate("spelt", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = (spelt.groupBy("lang", "salt", "spelt").count().groupBy("lang", "salt", lowered.alias("word")).agg(F.sum("count").alias("times")))
    words = stored(words.withColumn("hash", F.arrow_udf(_hash_words, "bigint")("word", "salt")), "words")
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    frequent = words.where(F.col("times") >= least)

    left = stored(_frequent_pairs(texts, frequent, least), "pairs")
    settled, rank = [], top
    while not left.isEmpty():
        pairs = stored(left.join(_floors(left, rank), "lang"), "pairs-with-floor")
        triples = stored(_grown(texts, pairs, least), "triples")  # hashes differ by language, so settled ones have no marks
        found = stored(_survivors(pairs, triples, held_percent), "phrases")
        enough = (pairs.groupBy("lang").agg(F.first("floor").alias("floor")).join(found.groupBy("lang").count(), "lang", "left")
                  .where((F.col("floor") == 0) | (F.col("count") >= top)).select("lang"))
        settled.append(found.join(enough, "lang", "left_semi"))
        left = stored(left.join(enough, "lang", "left_anti"), "pairs")
        rank *= WIDER
    if not settled:
        settled = [_survivors(left.withColumn("floor", F.lit(0)), left.select("w0", "w1", F.col("w1").alias("w2"), "a"), held_percent)]

    phrases = reduce(DataFrame.unionAll, settled)
    for i in range(3):
        phrases = phrases.join(frequent.select(F.col("hash").alias(f"w{i}"), F.col("word").alias(f"word{i}")), f"w{i}", "left")
    phrases = phrases.withColumn("phrase", F.concat_ws(" ", "word0", "word1", "word2"))
    return _first_by_language(phrases, top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 best phrases of every language of the documents."""
    found = best_phrases(spark.read.parquet(table_path(source_dir, "documents")))
    return found.withColumn("rank", F.col("rank").cast("bigint"))
