"""The points table: how many points an entry with a given tag scores.

The scoring job looks each tag up here after trimming surrounding spaces,
case-sensitively; unknown tags score 0.  A points table with a repeated,
padded or NULL tag, or a NULL points value, is rejected before scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

class PointsTableError(ValueError):
    """The points table has a defect that would make scores ambiguous."""


def points_problems(points: DataFrame) -> DataFrame:
    """One row per defective points row with its first problem:
    ``null_tag``, ``null_points``, ``padded`` or ``repeated``."""
    w = Window.partitionBy("tagid")
    problem = (
        F.when(F.col("tagid").isNull(), F.lit("null_tag"))
        .when(F.col("points").isNull(), F.lit("null_points"))
        .when(F.col("tagid") != F.trim(F.col("tagid")), F.lit("padded"))
        .when(F.count(F.lit(1)).over(w) > 1, F.lit("repeated"))
    )
    return (
        points.select("tagid", "points")
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
    )


def checked_points(points: DataFrame) -> DataFrame:
    """Returns ``points``, or raises ``PointsTableError`` if any row has a
    problem."""
    bad = points_problems(points).first()
    if bad:
        raise PointsTableError(f"points table has a defective row: {bad.problem}, tag {bad.tagid!r}")
    return points
