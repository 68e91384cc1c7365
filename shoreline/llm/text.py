"""Text measures that several operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def checksum(text: Column, below: int) -> Column:
    """A number from 0 to ``below`` - 1 for a string, the same as ``zlib.crc32(bytes) % below``."""
    return F.pmod(F.crc32(text.cast("binary")), F.lit(below))


def number_bitmap(numbers: DataFrame, column: Column, below: int) -> np.ndarray:
    """A bitmap, as packed bytes, of the numbers from 0 to ``below`` - 1 that occur.

    Its size doesn't depend on the number of rows, so it can go to every task.
    ``below`` is a multiple of 32768.
    """
    bit = column + 1  # Spark's bitmaps number their bits from 1
    chunks = (numbers.groupBy(F.bitmap_bucket_number(bit).alias("chunk"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")))
    packed = np.zeros((below // 32768, 4096), np.uint8)
    for row in chunks.collect():
        packed[row["chunk"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return packed.ravel()
