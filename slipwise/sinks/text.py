"""Writing and publishing the report as one ordered text file.

``write_lines`` sorts the lines in parallel (range partitioning), keeps the
sorted partitions in the checkpoint folder and streams them, in partition
order, into exactly one part file: the single writer is inherent to a one-file
report, and it only copies -- aggregation, rendering and sorting stay parallel.

``publish`` stages the file in a folder beside the target and moves it onto the
target name only once it is complete, so a failed or stopped run leaves the
previous report in place, other files in the output folder are never touched,
and readers never see a partial file.  The staging folder has a fixed name per
target: a rerun overwrites what a stopped run left and removes it when done.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slipwise.operators.ordering import number_sorted_rows
from slipwise.sources.storage import (
    checkpoint_dir,
    delete_path,
    file_system,
    hadoop_path,
    join_uri,
    list_files,
    replace_file,
    scratch_dir,
)

log = logging.getLogger(__name__)

REPORT_ORDER = ("idt_client", "line_no")


def sort_lines(lines: DataFrame, order: tuple[str, ...] = REPORT_ORDER, line_col: str = "line", in_ranges: bool = False) -> DataFrame:
    """The lines sorted by many tasks and kept in the checkpoint folder.

    Dealing them by ranges takes a first look at all lines, which builds them twice.  With
    ``in_ranges`` their partitions already hold successive ranges of ``order``.
    """
    checkpoint_dir(lines.sparkSession)
    lines = lines.select(*order, line_col)
    dealt = lines if in_ranges else lines.repartitionByRange(*order)
    return dealt.sortWithinPartitions(*order).checkpoint(eager=True)


def write_sorted(ordered: DataFrame, folder: str, line_col: str = "line") -> int:
    """Writes ``line_col`` as one text file in ``folder``, rows in the order they have.

    Earlier contents of the folder are replaced.  Returns the number of lines
    written, observed during the write (no separate counting job).
    """
    observation = Observation("written_lines")
    counted = ordered.observe(observation, F.count(F.lit(1)).alias("line_count"))
    counted.select(line_col).coalesce(1).write.mode("overwrite").option("lineSep", "\n").text(folder)
    count = int(observation.get.get("line_count", 0) or 0)
    log.info("wrote %d report lines to %s", count, folder)
    return count


def write_lines(
    lines: DataFrame,
    folder: str,
    order: tuple[str, ...] = REPORT_ORDER,
    line_col: str = "line",
    presort: bool = True,
) -> int:
    """Writes ``line_col`` in ``order`` as exactly one text file in ``folder``.

    With ``presort`` the lines are range-partitioned and sorted by many tasks
    and checkpointed, so the one writing task only streams sorted partitions
    in order; without it that task also sorts each range partition, which is
    cheaper for small reports.
    """
    ordered = sort_lines(lines, order, line_col) if presort else lines.orderBy(*order)
    return write_sorted(ordered, folder, line_col)


def part_files(spark: SparkSession, folder: str) -> list[str]:
    return sorted(name for name, _ in list_files(spark, folder) if name.startswith("part-"))


def staging_folder(output_dir: str, file_name: str) -> str:
    return join_uri(output_dir, f"_staging_{file_name}")


def stage(lines: DataFrame, output_dir: str, file_name: str, order: tuple[str, ...] = REPORT_ORDER) -> tuple[str, int]:
    """Writes the report into its staging folder; returns (folder, line count)."""
    folder = staging_folder(output_dir, file_name)
    return folder, write_lines(lines, folder, order)


def promote(spark: SparkSession, output_dir: str, file_name: str) -> str:
    """Moves a complete staged report onto ``output_dir/file_name``; removes staging."""
    folder = staging_folder(output_dir, file_name)
    target = join_uri(output_dir, file_name)
    parts = part_files(spark, folder)
    if len(parts) > 1:
        raise RuntimeError(f"staging folder {folder} holds {len(parts)} part files, expected one")
    if not parts:
        # No line at all: an empty report is still a report.
        fs = file_system(spark, folder)
        fs.create(hadoop_path(spark, join_uri(folder, "part-00000-empty.txt")), True).close()
        parts = ["part-00000-empty.txt"]
    replace_file(spark, join_uri(folder, parts[0]), target)
    delete_path(spark, folder)
    return target


def publish_rows(
    lines: DataFrame, output_dir: str, file_name: str, order: tuple[str, ...] = REPORT_ORDER, in_ranges: bool = False
) -> tuple[DataFrame, int]:
    """Publishes the report as ``output_dir/file_name``; returns its rows and their number.

    The rows are those that were written: reading them does not build the report
    again.  Only the target file is replaced.
    """
    spark = lines.sparkSession
    ordered = sort_lines(lines, order, in_ranges=in_ranges)
    count = write_sorted(ordered, staging_folder(output_dir, file_name))
    promote(spark, output_dir, file_name)
    log.info("published %d lines as %s", count, join_uri(output_dir, file_name))
    return ordered, count


def publish(lines: DataFrame, output_dir: str, file_name: str, order: tuple[str, ...] = REPORT_ORDER, in_ranges: bool = False) -> int:
    """Publishes the report as ``output_dir/file_name``; returns the number of lines."""
    return publish_rows(lines, output_dir, file_name, order, in_ranges)[1]


def publish_each(
    lines: DataFrame,
    output_dir: str,
    by: tuple[str, ...],
    file_name: Callable[..., str],
    order: tuple[str, ...] = REPORT_ORDER,
    at_once: int = 8,
) -> DataFrame:
    """Publishes one ordered file for each value of ``by``; returns all lines as written.

    ``file_name`` makes the name from these values.  All files are staged, several at a
    time, before the first one is moved onto its name.  If any cannot be staged,
    none is replaced and what was staged is removed.
    """
    spark = lines.sparkSession
    table = scratch_dir(spark, "lines")
    lines.write.partitionBy(*by).parquet(table)
    written = spark.read.schema(lines.schema).parquet(table)
    files = {file_name(*row): row for row in written.select(*by).distinct().collect()}

    def stage_one(name: str) -> None:
        own = written
        for column, value in zip(by, files[name], strict=True):
            own = own.where(F.col(column) == F.lit(value))
        stage(own, output_dir, name, order)

    try:
        with ThreadPoolExecutor(at_once) as pool:
            list(pool.map(stage_one, files))
    except BaseException:
        for name in files:
            delete_path(spark, staging_folder(output_dir, name))
        raise
    for name in files:
        promote(spark, output_dir, name)
    log.info("published %d files in %s", len(files), output_dir)
    return written.select(lines.columns)


def read_lines(spark: SparkSession, uri: str, name: str = "position") -> DataFrame:
    """Reads a text file back as (position, line), positions 1-based in file order.

    Splits of the file are read in parallel; file order is recovered from each
    split's start offset and the row order within the split.
    """
    raw = spark.read.option("lineSep", "\n").text(uri)
    ordered = raw.select(
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    ).orderBy("_file", "_start", "_seq")
    return number_sorted_rows(ordered, name).select(name, "line")
