"""File sinks and sources: CSV, JSON and stored Parquet tables.

* CSV is written as UTF-8 with a header, RFC 4180 quoting and microsecond
  timestamps, and read back *by header name* with a declared schema, so a file
  whose columns come in another order still loads correctly and a file missing
  a declared column is rejected.  NULL is written as the conventional ``\\N``
  marker and the empty string as ``""``, so the two stay apart.
* JSON keeps NULL fields explicitly and is read back with a declared schema.
* Stored tables are Parquet; a partitioned table is rebalanced by its partition
  column first, so adaptive execution splits a hot partition value into
  several files and packs small ones together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipcheck.sources.tables import MissingInputError

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
#: A CSV file with line breaks in its fields is read by one task, so files end after so many rows.
CSV_FILE_ROWS = 500_000
#: Up to so many keys are sent to every task.
FEW_KEYS = 2_000_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


class SchemaMismatchError(ValueError):
    """A stored file lacks columns its declared schema requires."""


def write_csv(df: DataFrame, path: str) -> None:
    r"""Headered UTF-8 CSV; replaces whatever ``path`` held.

    NULL is written as ``\N``, and a string like it with one more backslash.
    """
    df = df.select(*(F.regexp_replace(c, r"^(\\+N)$", r"\\$1").alias(c) if kind == "string" else c for c, kind in df.dtypes))
    df.write.mode("overwrite").options(**_CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads CSV matching columns by header name, then casts to ``schema``.

    Every field is first read as text under its header name; a declared
    column absent from the header raises ``SchemaMismatchError``.  Casts are
    strict, so malformed values fail loudly instead of turning into NULL.
    """
    text = spark.read.options(**_CSV_OPTIONS).csv(path)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise SchemaMismatchError(f"{path}: header lacks declared columns: {', '.join(missing)}")
    return text.select(*[_parse(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields])


def _parse(c, data_type: T.DataType):
    if isinstance(data_type, T.TimestampNTZType):
        return F.to_timestamp_ntz(c, F.lit(TIMESTAMP_FORMAT))
    if isinstance(data_type, T.StringType):
        return F.regexp_replace(c, r"^\\(\\+N)$", "$1")
    return c.cast(data_type)


def read_csv_tables(spark: SparkSession, folder: str, schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Opens ``<folder>/<name>`` CSV inputs by header name, after checking that
    every one exists; a missing input fails once, naming all missing ones."""
    missing, frames = [], {}
    for name, schema in schemas.items():
        path = f"{folder.rstrip('/')}/{name}"
        try:
            frames[name] = read_csv_by_header(spark, path, schema)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                missing.append(name)
            else:
                raise
    if missing:
        raise MissingInputError(missing)
    return frames


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines with NULL fields written explicitly; replaces ``path``."""
    (df.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path))


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines read with a declared schema; a missing field reads as NULL."""
    return spark.read.schema(schema).option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path)


def store_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Writes a Parquet table, replacing everything the target held, and returns
    its number of rows, counted on the way.

    Partitioned tables are rebalanced on the partition columns: AQE then
    splits a skewed partition value across tasks and coalesces small ones,
    which keeps both file sizes and file counts in check.  Zstandard takes
    little more than half the space of Spark's default compression.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    written = Observation()
    counted = writer_df.observe(written, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode("overwrite").options(partitionOverwriteMode="static", compression="zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return written.get["rows"]


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A stored table; with ``schema`` it also reads an empty (file-less) table."""
    return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)


def store_and_reload(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Stores ``df`` and returns the stored copy, same columns in the same order.

    Reading back with the known schema cuts the lineage and still works when
    the table is empty and a partitioned write left no data file.
    """
    store_table(df, path, partition_by)
    return read_stored(df.sparkSession, path, df.schema).select(*df.columns)


def store_keys(keys: DataFrame, path: str) -> DataFrame:
    """Stores keys that rows are looked up by.  A few of them travel whole to every task, so that the rows need no shuffle."""
    count = store_table(keys, path)
    stored = read_stored(keys.sparkSession, path, keys.schema)
    return F.broadcast(stored) if count <= FEW_KEYS else stored


def same_multiset(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row, ``identical``: whether the two frames hold the same rows as multisets.

    Rows of ``left`` count +1 and rows of ``right`` -1; grouping by every
    column (NULL equal to NULL) leaves a non-zero sum exactly where the
    multisets differ.  One shuffle, and partial aggregation folds repeated
    rows before it; no row reaches the driver.
    """
    columns = left.columns
    signed = (left.select(*columns, F.lit(1).alias("_side"))
              .unionByName(right.select(*columns, F.lit(-1).alias("_side"))))
    unbalanced = signed.groupBy(*columns).agg(F.sum("_side").alias("_net")).where(F.col("_net") != 0)
    return unbalanced.agg((F.count(F.lit(1)) == 0).alias("identical"))
