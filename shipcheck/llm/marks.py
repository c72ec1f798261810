"""Sets of numbers as bitmaps of fixed size, small enough for every task.

A number that is not in the set may look marked; one that is in it always does.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of a bitmap: 16 MB.
MARKS = 1 << 27


def marks(rows: DataFrame, number: Column) -> bytes:
    """A bitmap in which the numbers of all rows are marked."""
    slot = number.bitwiseAND(F.lit(MARKS - 1)) + 1
    bitmap = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
    for row in (rows.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("marks")).toLocalIterator()):
        bitmap[row.bucket - 1] = np.frombuffer(row.marks, np.uint8)
    return bitmap.tobytes()


def is_marked(bitmap: bytes, numbers: np.ndarray) -> np.ndarray:
    slots = numbers & (MARKS - 1)
    return (np.frombuffer(bitmap, np.uint8)[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
