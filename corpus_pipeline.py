"""From raw documents to token ids, in five stages.

Each stage takes what the one before kept, written as Parquet and read again, so
that a lost executor costs one stage at most.  Every stage but the last returns
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.llm.blocks import stored
from shipcheck.llm.byte_bpe import decode_ids, default_vocabulary, encode_texts
from shipcheck.llm.decontamination import find_leaks
from shipcheck.llm.line_dedup import remove_repeated_lines
from shipcheck.llm.near_dedup import group_near_copies
from shipcheck.llm.quality_score import held_out, quality_score, train_line_model
from shipcheck.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are good rather than bad, as the labels of some tell."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = train_line_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share; ``n_chars`` follows the text."""
    shorter = remove_repeated_lines(docs, whole_rows=True)
    return shorter.withColumns({"n_chars": F.length("text").cast("bigint")} if "n_chars" in docs.columns else {})


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of every group of near copies.  Rows without id stay."""
    copies = group_near_copies(docs).where(F.col("doc_id") != F.col("group_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.  Rows without id stay."""
    leaks = find_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    vocabulary = default_vocabulary()
    encoded = encode_texts(docs, vocabulary)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids",
                          decode_ids(spark, F.col("ids"), vocabulary).cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
