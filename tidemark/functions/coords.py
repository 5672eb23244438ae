"""Log coordinates.

A coordinate is ``(log_seq, log_pos, row_idx)``: the numeric suffix of the
log file, the byte position of the event and the row's place inside a
multi-row event. Coordinates compare field by field and only within one
source. Comparisons are written as plain column predicates so that Parquet
scans can push them down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COORD = ("log_seq", "log_pos", "row_idx")

SEGMENT_BYTES = 1 << 24
"""Bytes of one log file that an ordered scan handles in one piece. Results do
not depend on it."""


def segment() -> Column:
    """Which stretch of ``SEGMENT_BYTES`` of its log file an event lies in."""
    return F.expr(f"log_pos div {SEGMENT_BYTES}")


def log_seq_of(log_file: Column) -> Column:
    """Numeric suffix after the last '.' of a log file name (999999 < 1000000)."""
    return F.substring_index(log_file, ".", -1).cast("bigint")


def coord_struct(prefix: str = "") -> Column:
    """Sortable struct of a row's coordinate."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in COORD])


def at_or_after(seq: Column, pos: Column, seq0: Column, pos0: Column) -> Column:
    """(seq, pos) >= (seq0, pos0), field by field."""
    return (seq > seq0) | ((seq == seq0) & (pos >= pos0))


def before(seq: Column, pos: Column, seq0: Column, pos0: Column) -> Column:
    """(seq, pos) < (seq0, pos0), field by field."""
    return (seq < seq0) | ((seq == seq0) & (pos < pos0))
