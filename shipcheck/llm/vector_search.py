"""Nearest neighbours by randomly rotated one-bit codes.

Every vector is rotated and only the signs of its coordinates are kept, with two
numbers that correct the estimate.  A query's inner product with the signs
estimates its distance to the vector, with a known error.  Only vectors that
may be among the nearest by this bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipcheck.sources.tables import table_path

#: Vectors and queries meet in blocks of about so many rows.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 2048
#: Standard errors that an estimate is trusted within.
ERRORS = 3.0
_ROWS = "id bigint, vector array<double>"


def _rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same wherever it is made."""
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def _encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance to the centre, and how well the signs match the direction."""
    turned = (vectors - centre) @ _rotation(vectors.shape[1])
    length = np.linalg.norm(turned, axis=1)
    match = np.abs(turned).sum(1) / np.maximum(length, 1e-300) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, match, 1.0)


def _bounds(codes: tuple[np.ndarray, np.ndarray, np.ndarray], queries: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated squared distance of every query to every code, and a lower bound of it."""
    bits, length, match = codes
    dimensions = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    turned = (queries - centre) @ _rotation(dimensions)
    own = np.linalg.norm(turned, axis=1)[:, None]
    inner = turned.astype(np.float32) @ signs.T / np.sqrt(dimensions) / match * length
    error = ERRORS * own * length * np.sqrt(np.maximum(1 - match ** 2, 0)) / match / np.sqrt(max(dimensions - 1, 1))
    estimate = own ** 2 + length ** 2 - 2 * inner
    return estimate, estimate - 2 * error - 1e-5 * (own ** 2 + length ** 2)


def _nearest(ids: np.ndarray, vectors: np.ndarray, codes: tuple, query_ids: np.ndarray, queries: np.ndarray,
             centre: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest vectors of a block for every query: query, vector and distance."""
    estimate, least = _bounds(codes, queries, centre)
    found: list[list[np.ndarray]] = [[], [], []]
    for i, query in enumerate(queries):
        other = ids != query_ids[i]
        guess = np.argpartition(estimate[i], min(count, len(ids) - 1))[:count + 1]
        guess = guess[other[guess]]
        far = np.sort(np.linalg.norm(vectors[guess] - query, axis=1))
        limit = far[count - 1] ** 2 if len(far) >= count else np.inf
        at = np.flatnonzero((least[i] <= limit * (1 + 1e-9)) & other)
        distance = np.sqrt(((vectors[at] - query) ** 2).sum(1))
        best = np.lexsort((ids[at], distance))[:count]
        for column, value in zip(found, (np.full(len(best), query_ids[i]), ids[at][best], distance[best]), strict=True):
            column.append(value)
    return tuple(np.concatenate(column) for column in found)


def _few_copies(ids: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Rows without those that ``count`` equal vectors of smaller id precede; none of these can be wanted."""
    whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    _, group = np.unique(whole, return_inverse=True)
    order = np.lexsort((ids, group))
    first = np.flatnonzero(np.append(True, np.diff(group[order]) > 0))
    place = np.arange(len(ids)) - np.repeat(first, np.diff(np.append(first, len(ids))))
    return order[place < count]


def _matrix(blocks: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for row in blocks:
        rows = row.values
        ids, vectors = rows.field("id").to_numpy(), rows.field("vector")
        yield ids, vectors.flatten().to_numpy().reshape(len(ids), -1)


def _compare(centre: np.ndarray, count: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (ids, vectors), (query_ids, queries) in zip(_matrix(batch["vectors"]), _matrix(batch["queries"]), strict=True):
                keep = _few_copies(ids, vectors, count + 1)
                ids, vectors = ids[keep], vectors[keep]
                found = _nearest(ids, vectors, _encode(vectors, centre), query_ids, queries, centre, count)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])
    return compare


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared: finite numbers, not all zero."""
    vector = table[vector_column].cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (table.select(table[id_column].cast("bigint").alias("id"), vector.alias("vector"), bad.alias("bad"))
            .where(F.col("id").isNotNull() & ~F.col("bad") & F.exists("vector", lambda x: x != 0)).select("id", "vector"))


def nearest_neighbours(table: DataFrame, is_query: Column, count: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``count`` nearest other rows of every query row, by Euclidean distance.

    ``is_query`` is a condition on ``id``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the exact distance; of equally near rows the one of
    smaller id comes first.  Vectors that are null, zero or hold null or
    non-finite numbers take no part, nor do those whose length is not the most
    frequent one.  A query never finds rows of its own id; repeated rows of one
    id are found, and asked for, once.
    """
    rows = usable_vectors(table, id_column, vector_column).groupBy("id").agg(F.min("vector").alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return table.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("vector") == sizes["size"])
    centre = np.array(rows.agg(*(F.avg(F.col("vector")[i]) for i in range(sizes["size"]))).first(), float)

    def blocks(of: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        parts = max(1, -(-of.count() // size))
        block = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("block")
        return of.groupBy(block).agg(F.collect_list(F.struct("id", "vector")).alias(name)), parts

    vectors, parts = blocks(rows, VECTOR_BLOCK, "vectors")
    queries, _ = blocks(rows.where(is_query), QUERY_BLOCK, "queries")
    # Every block of queries travels to every block of vectors. By shuffle: Spark judges their size before
    # they are copied, and would broadcast all copies through the driver.
    queries = queries.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("block"), "queries")
    pairs = vectors.join(queries.hint("merge"), "block").select("vectors", "queries")
    found = pairs.mapInArrow(_compare(centre, count), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def vector_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all."""
    return nearest_neighbours(spark.read.parquet(table_path(source_dir, "embeddings")), F.col("id") % 100 == 0)
