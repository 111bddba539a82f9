"""Monthly filings of the report, and corrections for slips that were exported too late.

A slip belongs to the calendar month in which it was placed.  It is late if it was
first exported on the sixth day of the next month or after, when that month's
original report has gone out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipwise.functions.measures import merge_raw_parts
from slipwise.operators.metrics import LEVELS, metrics_from_raw, slip_aggregates
from slipwise.operators.selection import CLIENT, report_columns
from slipwise.plans.report import blocks_to_lines, render_records
from slipwise.sinks.text import publish_each

FILING = ("month", "version")
FILING_VERSIONS = ("original", "amended")
DAYS_OPEN = 5  # whole days of the next month before a month's report goes out


def closing_time(month: Column) -> Column:
    """When the original report of a month, given by its first day, has gone out."""
    return F.date_add(F.add_months(month, 1), DAYS_OPEN).cast("timestamp_ntz")


def with_month(slip: DataFrame, slip_export: DataFrame) -> DataFrame:
    """Slip rows with their ``month`` and whether they are ``late``; without an export time they are not."""
    month = F.trunc("dat_created", "month")
    late = F.coalesce(F.col("dat_exported") >= closing_time(month), F.lit(False))
    return slip.join(slip_export, "idt_ticket", "left").withColumn("month", month).withColumn("late", late)


def monthly_filings(bettor: DataFrame, slip: DataFrame, slip_export: DataFrame) -> DataFrame:
    """Report lines of each month: (month, version, idt_client, line_no, line).

    Version ``original`` is that month's report without late slips.  Version
    ``amended`` holds the blocks, late slips included, of clients that have any.
    Both come from one aggregation, whose parts for slips in time and late ones add up.
    """
    parts = slip_aggregates(with_month(slip, slip_export), by=("month", "late"))
    original = parts.where("NOT late").withColumn("version", F.lit("original")).drop("late")
    added = [total for level, _ in LEVELS for total in merge_raw_parts(level)]
    amended = parts.groupBy(CLIENT, "month").agg(*added, F.max("late").alias("late")).where("late").withColumn("version", F.lit("amended"))
    raw = original.unionByName(amended.drop("late")).join(report_columns(bettor), CLIENT)
    return blocks_to_lines(render_records(metrics_from_raw(raw, keep=FILING), keep=FILING), keep=FILING)


def publish_filings(lines: DataFrame, output_dir: str) -> DataFrame:
    """Publishes each month and version as a file such as ``2025-03-original.txt``; returns the lines."""
    return publish_each(lines, output_dir, FILING, lambda month, version: f"{month:%Y-%m}-{version}.txt")
