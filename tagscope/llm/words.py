"""Words of a text, as every job of this package counts them: the longest
runs of characters other than space, tab, newline, vertical tab, form feed
and carriage return."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Matches one white-space character, in Java's and in Python's syntax.
SPACE = r"[\x20\x09-\x0D]"


def whole(text: str | Column) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def packed(table: DataFrame) -> DataFrame:
    """``table`` with all its columns in one, ``row``, so that none can clash
    with those of a join; ``select("row.*")`` gives them back."""
    return table.select(F.struct("*").alias("row"))


def word_array(text: Column) -> Column:
    """The words of a text in order."""
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def text_slices(batches: Iterator[pa.RecordBatch], size: int = 8 << 20) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts (columns 0 and 1) in slices of about ``size`` text bytes
    at most, which bounds what a task holds at once; a longer text comes
    alone or with few others.  NULL texts become empty ones."""
    for b in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(b.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = (np.flatnonzero(np.diff(ends // size)) + 1).tolist()
        for lo, hi in zip([0, *cuts], [*cuts, b.num_rows]):
            yield b.column(0)[lo:hi], [t or "" for t in b.column(1)[lo:hi].to_pylist()]
