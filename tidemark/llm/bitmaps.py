"""Bit maps of fixed size that tell tasks which numbers matter.

A marked number is always found; an unmarked one passes by chance. Use them
to save work, never to decide a result. Their size does not grow with the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bitmap(numbers: DataFrame, bits: int) -> np.ndarray:
    """A map of ``bits`` (a power of two) that marks the 64-bit numbers of the only column."""
    places = numbers.dropna().select(F.pmod(F.col(numbers.columns[0]), F.lit(bits)).alias("place"))
    words = places.select(F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, int(place % 64))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    marks = np.zeros(bits // 64, np.int64)
    marks[found["word"].to_numpy()] = found["bits"].to_numpy()
    return marks.view(np.uint64)


def marked(marks: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of the numbers the map marks."""
    place = numbers & np.uint64(len(marks) * 64 - 1)
    return marks[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1) > 0
