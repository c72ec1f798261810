"""Byte-level BPE encoding and decoding with a given vocabulary.

Most pre-tokens of a text are tokens themselves.  A minimal perfect hash over the
vocabulary finds those with one look.  The others are merged from their bytes:
the bytes form a linked list, and a heap yields the pair of lowest rank, so a
pre-token of n bytes takes n log n steps, however long it is.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.sources.tables import table_path

#: How texts are cut into pre-tokens, each of which is encoded alone.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Encodings of so many different pre-tokens are remembered by a task.
REMEMBERED = 1 << 19
#: Odd factor that carries a step into the high bits of a hash.
SPREAD = 0x9E3779B97F4A7C15


class Vocabulary:
    """Tokens and their ids, found by a minimal perfect hash.

    Tokens fall into small buckets.  Each bucket has a step that sends all of its
    tokens to free places of a table just as long as the vocabulary.  A bucket
    of one token stores its place directly, as a negative number.
    """

    def __init__(self, tokens: Iterable[tuple[bytes, int]]):
        pairs = list(tokens)
        n = len(pairs)
        self.ranks = dict(pairs)
        self.bytes_of = {i: token for token, i in pairs}
        self.steps = np.zeros(max(1, n // 3), np.int64)
        hashes = np.array([xxhash.xxh3_64_intdigest(token) for token, _ in pairs], np.uint64)
        bucket = (hashes % np.uint64(len(self.steps))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        members = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if n else []
        free = np.ones(n, bool)
        table = np.zeros(n, np.int64)
        for own in sorted((m for m in members if len(m) > 1), key=len, reverse=True):
            step, places = _free_places(hashes[own], free)
            free[places] = False
            table[places] = own
            self.steps[bucket[own[0]]] = step
        singles = np.array([m[0] for m in members if len(m) == 1], np.int64)
        table[np.flatnonzero(free)] = singles
        self.steps[bucket[singles]] = -1 - np.flatnonzero(free)
        self.steps = self.steps.tolist()
        self.table = [pairs[i] for i in table]

    def find(self, token: bytes) -> int | None:
        """The token's id, or None."""
        if not self.table:
            return None
        h = xxhash.xxh3_64_intdigest(token)
        step = self.steps[h % len(self.steps)]
        place = -1 - step if step < 0 else ((h ^ step) * SPREAD % 2**64 >> 32) % len(self.table)
        known, i = self.table[place]
        return i if known == token else None

    def encode(self, pre_token: bytes) -> list[int]:
        whole = self.find(pre_token)
        return self._merge(pre_token) if whole is None else [whole]

    def _merge(self, data: bytes) -> list[int]:
        rank_of, push, pop, n = self.ranks.get, heapq.heappush, heapq.heappop, len(data)
        ends = list(range(1, n + 1))  # of the part that starts at a byte; 0 once that part is merged away
        before = list(range(-1, n))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(data[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, end = pop(heap)
            middle = ends[start]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two parts has grown meanwhile
            ends[start], ends[middle] = end, 0
            if start:
                first = before[start]
                rank = rank_of(data[first:end])
                if rank is not None:
                    push(heap, (rank, first, end))
            if end < n:
                before[end] = start
                last = ends[end]
                rank = rank_of(data[start:last])
                if rank is not None:
                    push(heap, (rank, start, last))
        ids, start = [], 0
        while start < n:
            ids.append(self.ranks[data[start:ends[start]]])
            start = ends[start]
        return ids


def _free_places(hashes: np.ndarray, free: np.ndarray, tries: int = 512) -> tuple[int, np.ndarray]:
    """The first step that sends all hashes to different free places, and these places."""
    first = 0
    while True:
        steps = np.arange(first, first + tries, dtype=np.uint64)
        places = ((hashes[:, None] ^ steps) * np.uint64(SPREAD) >> np.uint64(32)) % np.uint64(len(free))
        for i in np.flatnonzero(free[places].all(0)):
            if len(np.unique(places[:, i])) == len(hashes):
                return first + int(i), places[:, i]
        first += tries


def read_vocabulary(path: str) -> Vocabulary:
    """Vocabulary of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return Vocabulary((base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, lines))


def _encoder(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        pre_tokens = regex.compile(SPLIT)
        words = vocabulary.value
        for batch in batches:
            ids, ends = [], [0]
            for text in batch["text"]:
                parts = pre_tokens.findall(text.as_py() or "")
                if len(known) > REMEMBERED:
                    known.clear()
                for part in set(parts).difference(known):
                    known[part] = array("i", words.encode(part.encode())).tobytes()
                ids.append(b"".join(map(known.__getitem__, parts)))
                ends.append(ends[-1] + len(ids[-1]) // 4)
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], tokens], ["doc_id", "ids"])
    return encode


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids`` for each row, repeated rows included.

    Strings of special tokens are ordinary text.  A null or empty text has no ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    rows = documents.select(documents[id_column].cast("bigint").alias("doc_id"),
                            documents[text_column].cast("string").alias("text"))
    return rows.mapInArrow(_encoder(shared), "doc_id bigint, ids array<int>")


def decode_ids(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that token ids stand for; null gives no bytes, an unknown id fails."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def decode(column: pa.Array) -> pa.Array:
        token = shared.value.bytes_of.__getitem__
        return pa.array([b"".join(map(token, row.values.to_numpy().tolist() if row.is_valid else ())) for row in column], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def default_vocabulary() -> Vocabulary:
    """The 50,256 tokens of the file ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document, decode it again, and report token counts and SHA-256 of ids and bytes."""
    vocabulary = default_vocabulary()
    encoded = encode_texts(spark.read.parquet(table_path(source_dir, "documents")), vocabulary)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_ids(spark, F.col("ids"), vocabulary), 256).alias("decoded_sha256"))
