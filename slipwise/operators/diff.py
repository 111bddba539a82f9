"""Comparing two reports given as (position, line) rows.

``report_diff`` is a set comparison: a line occurrence is reported when its
exact text appears nowhere in the other report.  ``report_diff_positional``
compares position by position, so it also catches reordered lines and changed
repeat counts.  Both are distributed joins; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwise.operators.skew import skew_join


def report_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Lines found in only one report: (side, position, line).

    The texts that both reports hold are found first, and one anti-join then takes
    their lines out of both.  A text repeated on many lines (an empty type line,
    say) is a hot key: its lines are salted over many tasks.
    """
    columns = (F.col("position").cast("bigint").alias("position"), "line")
    both = left.select(F.lit("left").alias("side"), *columns).unionByName(right.select(F.lit("right").alias("side"), *columns))
    sides = both.groupBy("line").agg(*[F.bool_or(F.col("side") == side).alias(side) for side in ("left", "right")])
    shared = sides.where(F.col("left") & F.col("right")).select("line")
    return skew_join(both, shared, "line", "left_anti").select("side", "position", "line")


def report_diff_positional(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every position where the reports differ or one has no line."""
    l = left.select(F.col("position").cast("bigint").alias("position"), F.col("line").alias("left_line"))
    r = right.select(F.col("position").cast("bigint").alias("position"), F.col("line").alias("right_line"))
    joined = l.join(r, "position", "full_outer")
    return joined.where(~F.col("left_line").eqNullSafe(F.col("right_line"))).select("position", "left_line", "right_line")
