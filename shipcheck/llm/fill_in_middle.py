"""Texts rearranged so that a model learns to fill in their middle.

A text is cut twice, before given characters, words or lines.  Its bytes are
sorted into classes by what begins at them, and a wavelet matrix counts the
classes before any place.  The places of both cuts follow by bisection, for many
texts at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.llm.textarrays import WHITESPACE, groups, text_bytes
from shipcheck.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: What begins at a byte: nothing, a character, and with it a word, a line, or both.
INSIDE, CHARACTER, WORD, LINE, LINE_AND_WORD = range(5)
#: The classes at which each kind of unit begins.
UNITS = {"character": (CHARACTER, WORD, LINE, LINE_AND_WORD), "word": (WORD, LINE_AND_WORD), "line": (LINE, LINE_AND_WORD)}


class WaveletMatrix:
    """How often each symbol occurs before any place of a sequence; one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            words = np.zeros(len(symbols) // 64 + 1, "<u8")
            words.view(np.uint8)[:-(-len(symbols) // 8)] = np.packbits(ones, bitorder="little")
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((bit, words, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        first, last = np.zeros_like(places), places
        for bit, words, before, zeros in self.levels:
            ones = [before[at >> 6] + np.bitwise_count(words[at >> 6] & (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
                    for at in (first, last)]
            first, last = (zeros + ones[0], zeros + ones[1]) if symbol >> bit & 1 else (first - ones[0], last - ones[1])
        return last - first


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of texts that begin at ``starts``."""
    blank = np.isin(data, np.frombuffer(WHITESPACE, np.uint8))
    after_blank, after_break = np.append(True, blank[:-1])[:len(data)], np.append(True, data[:-1] == 10)[:len(data)]
    after_blank[starts], after_break[starts] = True, True
    classes = CHARACTER + (after_blank & ~blank) + 2 * after_break.astype(np.uint8)
    return np.where(data & 0xC0 == 0x80, INSIDE, classes).astype(np.uint8)


def _cut_places(data: np.ndarray, offsets: np.ndarray, draws: list[np.ndarray], unit: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Number of units of each text, and where both cuts fall; ``offsets`` start at 0."""
    start, end = offsets[:-1], offsets[1:]
    matrix = WaveletMatrix(byte_classes(data, start[start < end]), bits=3)

    def units_before(places: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(c, places) for c in UNITS[unit])

    before = units_before(start)
    units = units_before(end) - before
    chosen = np.sort([draw % (units + 1) for draw in draws], axis=0)
    cuts = []
    for wanted in chosen:
        low, high = start.copy(), end.copy()  # the unit after the cut begins at one of these places
        for _ in range(int((end - start).max(initial=0)).bit_length()):
            middle = (low + high) // 2
            further = (low < high) & (units_before(np.minimum(middle + 1, end)) - before <= wanted)
            low, high = np.where(further, middle + 1, low), np.where(further, high, middle)
        cuts.append(np.where(wanted == 0, start, np.where(wanted == units, end, low)))
    return units, cuts


def _cut_twice(unit: str):
    def cut(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        data, offsets = text_bytes(text)
        draws = [x.to_numpy() for x in (one, other)]
        units, edges = np.zeros(len(text), np.int64), np.stack([offsets[:-1]] * 3, axis=1)
        for first, last in groups(offsets):
            begin = offsets[first]
            units[first:last], cuts = _cut_places(data[begin:offsets[last]], offsets[first:last + 1] - begin, [d[first:last] for d in draws], unit)
            edges[first:last, 1:] = np.stack(cuts, axis=1) + begin
        edges = np.append(edges.ravel(), offsets[-1]).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.string(), 3 * len(text), [None, pa.py_buffer(edges), pa.py_buffer(data)])
        return pa.StructArray.from_arrays([pa.array(units), *(pieces[i::3] for i in range(3))], ["units", "prefix", "middle", "suffix"])
    return F.arrow_udf(cut, "units bigint, prefix string, middle string, suffix string")


def fill_in_middle(documents: DataFrame, unit: str = "character", percent: int = 90, suffix_first_percent: int = 20, seed: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Move the middle of ``percent`` in 100 texts to the end, where a model continues.

    Returns ``doc_id``, ``units`` (characters, words or lines of the text),
    ``form``, ``prefix``, ``middle`` and ``output`` for every row.  The form is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``, where
    the output is the text as it is and both parts are null.  The draws depend on
    ``seed`` and the id alone, so equal ids are cut alike.

    Empty texts, null ones included, and texts that contain one of the three
    marks stay plain.  A missing id counts as an empty one.
    """
    text = F.coalesce(documents[text_column].cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(documents[id_column].cast("string"), F.lit(""))), 256)
    rows = documents.select(documents[id_column].alias("doc_id"), text.alias("text"),
                            *(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"draw{i}") for i in range(4)))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (F.when((F.col("text") == "") | marked | (F.col("draw2") % 100 >= percent), "plain")
            .when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cut = rows.select("doc_id", "text", form.alias("form"), _cut_twice(unit)("text", "draw0", "draw1").alias("cut"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "cut.prefix", F.lit(SUFFIX), "cut.suffix", F.lit(MIDDLE), "cut.middle"))
              .otherwise(F.concat(F.lit(SUFFIX), "cut.suffix", F.lit(PREFIX), "cut.prefix", F.lit(MIDDLE), "cut.middle")))
    parts = (F.when(F.col("form") != "plain", F.col(f"cut.{name}")).alias(name) for name in ("prefix", "middle"))
    return cut.select("doc_id", "cut.units", "form", *parts, output.alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .otherwise(F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))))


def middle_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with the middle moved to the end, as SHA-256, and the SHA-256 of the text rebuilt from the output."""
    result = fill_in_middle(spark.read.parquet(table_path(source_dir, "documents")))
    return result.select("doc_id", F.col("units").alias("n"), "form", *(F.length(c).cast("bigint").alias(f"{c}_chars") for c in ("prefix", "middle")),
                         F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
