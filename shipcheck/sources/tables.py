"""Loading the raw tables.

Tables are Parquet files or folders named after the table below one source
folder.  They are read with the declared schemas, so a later column-order
change in the files cannot silently swap columns, and Catalyst prunes columns
and pushes filters down to each scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shipcheck.sources.schemas import RAW_SCHEMAS, RAW_TABLES


class MissingInputError(FileNotFoundError):
    """Raised before any work starts when one or more inputs are absent."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing input tables: " + ", ".join(missing))


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _try_read(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def require_tables(spark: SparkSession, source_dir: str,
                   names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """Open every named raw table, or fail once naming all missing ones."""
    frames: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        frame = _try_read(spark, table_path(source_dir, name), RAW_SCHEMAS.get(name))
        if frame is None:
            missing.append(name)
        else:
            frames[name] = frame
    if missing:
        raise MissingInputError(missing)
    return frames


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table with its declared schema."""
    return require_tables(spark, source_dir, [name])[name]


def open_optional(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """A table if it exists, else None (used by the table inventory)."""
    return _try_read(spark, table_path(source_dir, name), RAW_SCHEMAS.get(name))
