"""Numbered corrections of monthly report blocks, issued while exports arrive.

A month's report goes out with the slips exported by then (see
:mod:`slipwise.plans.filings`).  Every later export that brings a client slips of
that month makes one amendment: the client's block over all that was exported so far.

A micro-batch of export records adds its slips' counts and sums, by client, month and
export time, to a table of parts.  It then issues anew the amendments of the clients
and months that it touched, from all their parts.  Parts add up in any order, so the
size and order of batches change nothing, and no slip row is kept or read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from slipwise.functions.measures import RAW_PARTS, merge_raw_parts
from slipwise.operators.metrics import LEVELS, metrics_from_raw, slip_aggregates
from slipwise.operators.selection import CLIENT, report_columns
from slipwise.plans.filings import closing_time, with_month
from slipwise.plans.report import blocks_to_lines, render_records
from slipwise.schema import SLIP_EXPORT
from slipwise.sources.storage import checkpoint_dir, join_uri
from slipwise.streaming.tables import batch_uri, read_batches, read_groups, write_groups

GROUP = (CLIENT, "month")
AMENDMENT = ("month", "amendment_no", "dat_exported")
_PARTS_OF_SUMS = {"stake": "decimal(38,2)", "odd_sum": "decimal(38,2)", "payout": "decimal(38,4)"}
_SUMS = {f"{level}_{part}": _PARTS_OF_SUMS.get(part, "long") for level, _ in LEVELS for part in RAW_PARTS}
_PARTS = f"{CLIENT} long, dat_exported timestamp_ntz, " + ", ".join(f"{name} {kind}" for name, kind in _SUMS.items()) + ", month date"


def read_export_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export records arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(SLIP_EXPORT).format("parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def number_amendments(parts: DataFrame) -> DataFrame:
    """Running totals of each client and month after every late export, numbered from 1."""
    totals = parts.groupBy(*GROUP, "dat_exported").agg(*[total for level, _ in LEVELS for total in merge_raw_parts(level)])
    so_far = Window.partitionBy(*GROUP).orderBy("dat_exported")
    late = F.col("dat_exported") >= closing_time(F.col("month"))
    running = totals.select(
        *GROUP,
        "dat_exported",
        late.alias("late"),
        F.count_if(late).over(so_far).cast("int").alias("amendment_no"),
        *[F.sum(name).over(so_far).cast(kind).alias(name) for name, kind in _SUMS.items()],
    )
    return running.where("late").drop("late")


def start_amendments(
    exports: DataFrame,
    bettor: DataFrame,
    slip: DataFrame,
    table_uri: str,
    checkpoint_uri: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps the table of all amendments under ``table_uri`` current as export records arrive.

    Read it with :func:`read_amendments`.  ``slip`` must hold the slips of every
    record that arrives; clients missing in ``bettor`` get no amendments.
    """
    checkpoint_dir(bettor.sparkSession)
    identity = report_columns(bettor).checkpoint()
    parts_uri, lines_uri = join_uri(table_uri, "parts"), join_uri(table_uri, "amendments")

    def amend(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        exported = with_month(slip, batch).where("dat_exported IS NOT NULL")
        added = slip_aggregates(exported, by=("month", "dat_exported"))
        added = added.select(*GROUP, "dat_exported", *[F.col(name).cast(kind) for name, kind in _SUMS.items()])
        added.write.mode("overwrite").partitionBy("month").parquet(batch_uri(parts_uri, batch_id))
        parts = read_batches(spark, parts_uri, _PARTS, until=batch_id)
        touched = parts.where(F.col("batch") == batch_id).select(*GROUP).distinct()
        months = [row["month"] for row in touched.select("month").distinct().collect()]  # calendar months, so few
        totals = number_amendments(parts.where(F.col("month").isin(months)).join(touched, [*GROUP], "left_semi"))
        records = render_records(metrics_from_raw(totals.join(identity, CLIENT), keep=AMENDMENT), keep=AMENDMENT)
        write_groups(blocks_to_lines(records, keep=AMENDMENT), GROUP, lines_uri, batch_id)

    writer = exports.writeStream.foreachBatch(amend).option("checkpointLocation", checkpoint_uri)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_amendments(spark: SparkSession, table_uri: str) -> DataFrame:
    """All amendments issued so far, four lines each."""
    items = "amendment_no: int, dat_exported: timestamp_ntz, line_no: int, line: string"
    rows = read_groups(spark, join_uri(table_uri, "amendments"), f"{CLIENT} long, month date", items)
    return rows.select("month", CLIENT, "amendment_no", "dat_exported", "line_no", "line")
