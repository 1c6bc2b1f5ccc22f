"""What the jobs on embedding vectors share: which vectors count, their
conversion to integers, and sums of small arrays over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Integers beyond this count as this; it keeps squared distances of vectors
#: with up to 16,384 entries exact in 64 bits.
LARGEST = 1 << 23


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is not NULL and holds only finite numbers.

    Vectors of different lengths can't be compared; those of the most common
    length stay (of the longest, on a tie)."""
    # Infinity times zero is NaN, which Spark counts as greater than any number.
    good = vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(x * 0 == 0, F.lit(False))))
    n = F.size("embedding")
    common = good.groupBy(n.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return good.where(n == (common["length"] if common else 0))


def integers(column: pa.Array, scale: int) -> np.ndarray:
    """A matrix with a row per vector: ``floor(scale * x)`` of its entries."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    found = np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64)
    return found.reshape(len(column), -1) if len(column) else found.reshape(0, 0)


def summed(table: DataFrame, part: Callable[[Iterable[pa.RecordBatch]], np.ndarray | None], shape: tuple[int, int], dtype: type) -> np.ndarray:
    """The sum over all tasks of the matrix that ``part`` makes from a task's
    rows.  Spark adds the matrices up entry by entry; only their sum, whose
    size does not depend on the data, reaches the driver."""
    kind = "bigint" if dtype is np.int64 else "double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = part(batches)
        if found is not None:
            filled = np.flatnonzero(found.any(axis=1))
            rows = pa.array(list(found[filled]), pa.list_(pa.from_numpy_dtype(dtype)))
            yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), rows], ["row", "entries"])

    entries = table.mapInArrow(run, f"row int, entries array<{kind}>").select("row", F.posexplode("entries"))
    total = np.zeros(shape, dtype)
    sums = entries.groupBy("row", "pos").agg(F.sum("col").alias("sum")).toPandas()
    total[sums["row"].to_numpy(), sums["pos"].to_numpy()] = sums["sum"].to_numpy()
    return total
