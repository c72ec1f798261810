"""License notices in texts, by diagonal voting.

Every pair of neighbouring words is looked up among the word pairs of known
notices.  A match votes for the diagonal on which it lies: its place in the text
minus that in the notice.  A notice quoted word for word fills one diagonal.
Where words were added or left out, the votes go on at a neighbouring one, so
neighbours are merged before the share of matched pairs decides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipcheck.llm.blocks import document_id, keyed_texts
from shipcheck.sources.tables import table_path

#: Short names of licenses; only the exact words count.
NAMES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)
#: Sentences of the licenses themselves and of notices, which may be quoted with small changes.
NOTICES = (
    ("agpl", "affero general public license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("cc", "creative commons attribution"),
    ("cc", "licensed under cc by"),
    ("epl", "eclipse public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)
#: Share of a notice's word pairs that a text must have, close together.
ENOUGH = 0.8
#: Diagonals are neighbours if no further apart than one word in so many of the notice.
WORDS_PER_SHIFT = 8
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPAN = "array<struct<start:int,end:int,label:string,is_name:boolean,score:double>>"


def _pairs(words: Column) -> Column:
    """Neighbouring words as structs; the last word stands alone."""
    return F.arrays_zip(words.alias("word"), F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))).alias("next"))


def notice_pairs(spark: SparkSession, names: Iterable[tuple[str, str]], notices: Iterable[tuple[str, str]]) -> DataFrame:
    """Every word pair of the notices with its place, and the number of pairs in the notice."""
    rows = [(i, label, words, is_name) for i, (label, words, is_name)
            in enumerate([(*x, True) for x in names] + [(*x, False) for x in notices])]
    words = F.split("words", " ")
    return (spark.createDataFrame(rows, "notice int, label string, words string, is_name boolean")
            .select("notice", "label", "is_name", (F.size(words) - 1).alias("pairs"), F.posexplode(_pairs(words)).alias("place", "pair"))
            .where(F.col("place") < F.col("pairs"))
            .select("notice", "label", "is_name", "pairs", "place", "pair.*", F.xxhash64("pair.word", "pair.next").alias("hash")))


def find_licenses(documents: DataFrame, names: Iterable[tuple[str, str]] = NAMES, notices: Iterable[tuple[str, str]] = NOTICES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License names and notices in every text: ``doc_id``, ``n_words`` and ``spans`` for each row.

    A span has its first word, the word after its last, a label, whether it is a
    name, and a score: the share of the notice's word pairs that the text has.
    Names count at every place where all their words stand together; of notices,
    spans of ``ENOUGH`` are kept.  Words are runs of letters and digits, without
    the case of A-Z.  Names and notices are (label, words) with two words or more.

    A null text has no words.  Equal rows get equal results.
    """
    texts = keyed_texts(documents, id_column, text_column)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = texts.select("doc", "digest", F.array_remove(F.split(lowered, _BETWEEN_WORDS), "").alias("words"))
    # The first pair of every text is an empty one that stands for the row itself.
    pairs = words.select("doc", "digest", F.size("words").alias("n_words"), F.posexplode(F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("word"), F.lit(None).cast("string").alias("next"))), _pairs(F.col("words")))).alias("at", "pair"))
    # Names and notices are arguments of this function, so their pairs fit every task.
    known = F.broadcast(notice_pairs(documents.sparkSession, names, notices))
    same = ((F.xxhash64("pair.word", "pair.next") == known["hash"]) & (F.col("pair.word") == known["word"]) & (F.col("pair.next") == known["next"]))
    votes = (pairs.join(known, same, "left").where((F.col("at") == 0) | F.col("notice").isNotNull())
             .select("doc", "digest", "n_words", "notice", "label", "is_name", "pairs", "place", (F.col("at") - 1 - F.col("place")).alias("diagonal")))
    diagonals = (votes.groupBy("doc", "digest", "n_words", "notice", "label", "is_name", "pairs", "diagonal")
                 .agg(F.count("*").alias("rows"), F.collect_set("place").alias("places")))

    shift = F.when(F.col("is_name"), 0).otherwise(F.floor((F.col("pairs") + 1) / WORDS_PER_SHIFT))
    by_diagonal = Window.partitionBy("doc", "digest", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > shift, F.lit(True))
    runs = diagonals.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(by_diagonal))
    matched = F.size(F.array_distinct(F.flatten(F.collect_list("places"))))
    spans = (runs.groupBy("doc", "digest", "n_words", "notice", "label", "is_name", "pairs", "run")
             .agg(F.max("rows").alias("rows"), F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
                  F.max(F.col("diagonal") + F.array_max("places") + 2).alias("end"), (matched / F.first("pairs")).alias("score")))
    # A merged span holds no more words besides the notice's own than the share allows.
    verified = F.when(F.col("is_name"), F.col("score") == 1).otherwise(
        (F.col("score") >= ENOUGH) & (F.col("pairs") >= ENOUGH * (F.col("end") - F.col("start") - 1)))
    span = F.when(verified, F.struct("start", "end", "label", "is_name", "score"))
    found = spans.groupBy("doc", "digest", "n_words").agg(F.max(F.when(F.col("notice").isNull(), F.col("rows"))).alias("rows"),
                                                          F.array_sort(F.collect_list(span)).cast(_SPAN).alias("spans"))
    return (found.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select(document_id(), F.col("n_words").cast("bigint").alias("n_words"), "spans"))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """License names and notices in every document: places of names, labels, and the best score."""
    found = find_licenses(spark.read.parquet(table_path(source_dir, "documents")))
    names = F.filter("spans", lambda span: span["is_name"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")

    starts = F.transform(names, lambda span: span["start"].cast("bigint"))
    score = F.coalesce(F.array_max(F.transform("spans", lambda span: span["score"])), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size(names).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(names).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                        score.alias("score"))
