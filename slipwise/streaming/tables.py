"""Tables that a stream keeps current, with a folder for each micro-batch.

Either a batch adds rows, or it writes one row for each group that it touches, which
holds the group's whole content, so that a reader takes the last row of each group.
Only complete folders are read.  A batch that is repeated after a failure replaces its own folder
and changes no other, so restarts neither lose nor repeat anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipwise.sources.storage import join_uri, list_dirs, path_exists

BATCH = "batch"


def batch_uri(table_uri: str, batch_id: int) -> str:
    return join_uri(table_uri, f"{BATCH}={batch_id}")


def complete_batches(spark: SparkSession, table_uri: str) -> list[int]:
    """Numbers of the batches that were written whole, ascending."""
    numbers = sorted(int(name.split("=")[1]) for name in list_dirs(spark, table_uri) if name.startswith(f"{BATCH}="))
    return [n for n in numbers if path_exists(spark, join_uri(batch_uri(table_uri, n), "_SUCCESS"))]


def read_batches(spark: SparkSession, table_uri: str, schema: str, until: int | None = None) -> DataFrame:
    """Rows of all complete batches, or of those up to number ``until``, with their ``batch``."""
    schema = f"{schema}, {BATCH} long"
    paths = [batch_uri(table_uri, n) for n in complete_batches(spark, table_uri) if until is None or n <= until]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table_uri).parquet(*paths)


def write_groups(rows: DataFrame, keys: tuple[str, ...], table_uri: str, batch_id: int) -> None:
    """Writes the whole content of each group in ``rows`` as the batch's version of it."""
    items = F.collect_list(F.struct(*[c for c in rows.columns if c not in keys])).alias("items")
    rows.groupBy(*keys).agg(items).write.mode("overwrite").parquet(batch_uri(table_uri, batch_id))


def read_groups(spark: SparkSession, table_uri: str, keys: str, items: str) -> DataFrame:
    """Current rows: of each group, those of the last batch that wrote it.

    ``keys`` and ``items`` list columns with their types.
    """
    names = [part.split()[0] for part in keys.split(", ")]
    batches = read_batches(spark, table_uri, f"{keys}, items array<struct<{items}>>")
    groups = batches.groupBy(*names).agg(F.max_by("items", BATCH).alias("items"))
    return groups.select(*names, F.inline("items"))
