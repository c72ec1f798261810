from __future__ import annotations

import pytest
import tiktoken
from pyspark.sql import functions as F

from shipcheck.llm.byte_bpe import decode_ids, default_vocabulary, encode_texts
from tests.llm.samples import SCHEMA, sample_documents

# Texts made up for the test: contractions, white space of all kinds, scripts, and long runs.
ODD = ["I'll they're  it's\t\n x", "a  b   \n\n  c ", "  x\x1c\x1d\x85y", "naïve 日本語 ١٢٣ ½ 🙂🙂", "=" * 5000,
       "aaaaab" * 700, "<|endoftext|> x", " ", "\r\n \r\n", "'S 'd'd ''m"]


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


def test_ids_equal_the_public_encoder_and_decode_to_the_text(spark, vocabulary):
    ranks = {token: i for i, token in vocabulary.bytes_of.items()}
    public = tiktoken.Encoding("test", pat_str=r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""",
                               mergeable_ranks=ranks, special_tokens={})
    rows = sample_documents(5) + [(text, 20_000 + i, None, None) for i, text in enumerate(ODD)]
    result = (encode_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), vocabulary)
              .withColumn("bytes", decode_ids(spark, F.col("ids"), vocabulary)).collect())
    expected = [(i, public.encode_ordinary(text or ""), (text or "").encode()) for text, i, *_ in rows]
    assert sorted(((r.doc_id, r.ids, bytes(r.bytes)) for r in result), key=str) == sorted(expected, key=str)


def test_every_token_is_found_and_nothing_else(vocabulary):
    assert all(vocabulary.find(token) == i for i, token in vocabulary.bytes_of.items())
    assert vocabulary.find(b"no such token") is None


def test_empty_table(spark, vocabulary):
    assert encode_texts(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0
