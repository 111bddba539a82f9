"""Loading a published report file back into typed figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipwise.schema import DELIMITER, MEASURE
from slipwise.sinks.text import read_lines
from slipwise.sources.storage import checkpoint_dir

WHOLE = "^[+-]?[0-9]+$"
COUNTS = ("ticket_count", "pending_count", "won_count", "lost_count")
MEASURES = ("total_stake", "average_odd", "winning_payout")


def _record(fields: Column) -> Column:
    """Which of a block's four lines these fields can be, from 0; null if none."""
    count = F.size(fields)
    numbered = F.regexp_like(fields[0], F.lit(WHOLE)) & F.regexp_like(fields[3], F.lit(WHOLE))
    return (
        F.when((count == 4) & numbered, 0)
        .when((count == 8) & (fields[0] == "1"), 1)
        .when((count == 8) & (fields[0] == "2"), 2)
        .when(count == 3, 3)
    )


def _text(field: Column) -> Column:
    return F.when(field != "null", field)


def _measure(field: Column) -> Column:
    """A figure's exact value; the text ``0`` stands for none."""
    return F.when(field != "0", field.try_cast(MEASURE))


def _figures(fields: Column, prefix: str) -> list[Column]:
    counts = [fields[i].try_cast("long").alias(prefix + name) for i, name in enumerate(COUNTS, 1)]
    return counts + [_measure(fields[i]).alias(prefix + name) for i, name in enumerate(MEASURES, 5)]


def parse_report(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed figures of each client, and the lines that belong to no client's block.

    ``lines`` has each line with its 1-based position.  A line's own form tells which
    record of a block it would be, and so at which position the block would start.
    Four lines that agree on the start are a block, wherever the file was split.
    """
    checkpoint_dir(lines.sparkSession)
    split = F.split("line", f"[{DELIMITER}]", -1)
    closed = (F.size(split) > 2) & F.startswith("line", F.lit(DELIMITER)) & F.endswith("line", F.lit(DELIMITER))
    fields = F.when(closed, F.slice(split, F.lit(2), F.size(split) - 2))
    parsed = lines.select("position", "line", fields.alias("fields")).withColumn("record", _record(F.col("fields")))
    start = F.when(F.col("record").isNotNull(), F.col("position") - F.col("record"))
    # A line that can be no record stands alone under a negative start.
    placed = parsed.withColumn("start", F.coalesce(start, -F.col("position")))
    blocks = placed.groupBy("start").agg(F.sort_array(F.collect_list(F.struct("record", "position", "line", "fields"))).alias("lines")).checkpoint()
    header, simple, multiple, summary = (F.col("lines")[i]["fields"] for i in range(4))
    figures = blocks.where(F.size("lines") == 4).select(
        header[0].try_cast("long").alias("idt_client"),
        _text(header[1]).alias("nam_client"),
        _text(header[2]).alias("num_document"),
        header[3].try_cast("long").alias("ticket_count"),
        *_figures(simple, "simple_"),
        *_figures(multiple, "multiple_"),
        *[_measure(summary[i]).alias(name) for i, name in enumerate(MEASURES)],
    )
    others = blocks.where(F.size("lines") < 4).select(F.inline("lines")).select("position", "line")
    return figures, others


def load_report(spark: SparkSession, uri: str, others_uri: str) -> DataFrame:
    """One row of typed figures for each client in a published report file.

    Lines outside blocks, such as those of a client whose name holds a delimiter, are
    written to ``others_uri`` as a Parquet table (position, line).
    """
    figures, others = parse_report(read_lines(spark, uri))
    others.write.mode("overwrite").parquet(others_uri)
    return figures
