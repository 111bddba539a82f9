"""Global numbering of rows in a sort order, without moving all rows to one task.

A window without ``PARTITION BY`` puts every row in one partition.  Instead the
rows are range-partitioned and sorted in parallel, materialised once in the
checkpoint folder, and numbered from per-partition counts: each partition's
offset is the number of rows in the partitions before it.  Only one row per
partition (a bounded table) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slipwise.sources.storage import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_sorted_rows(sorted_df: DataFrame, name: str = "position") -> DataFrame:
    """Numbers rows 1..n in partition order, then row order within a partition.

    The input must already be in the wanted order across partitions (as after
    ``orderBy``) or within the partitions of an ordered scan.  It is
    checkpointed so that the counting pass and the numbering pass see the same
    partitions.
    """
    checkpoint_dir(sorted_df.sparkSession)
    tagged = sorted_df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_row") + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_part", "_row", "_offset")


def number_rows(df: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """Adds a 1-based ``name`` column giving each row's rank in ``order``.

    The order should be total (unique keys), so the numbering is repeatable.
    Spark reads its input twice to sort it, first for the ranges that tasks
    take; the rows are kept before, so that they are computed only once.
    """
    checkpoint_dir(df.sparkSession)
    return number_sorted_rows(df.checkpoint().orderBy(*order), name)
