"""Keeping report figures current while slip rows arrive.

Slip rows are read as a stream (files landing in a folder); client identity is
a static table.  A stateful aggregation keeps each client's *raw* figures
(counts and exact sums, see :mod:`slipwise.functions.measures`) in Spark's
state store, checkpointed with the stream's progress, so a restart resumes
where it stopped without losing or double counting a row.  Each micro-batch
writes the figures of all clients (complete mode) into a folder named for the
batch, so replaying a batch after a failure rewrites the same folder.

Averages and roundings are finished when the table is read, from the exact
sums, so the result does not depend on how rows were split into batches.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slipwise.operators.metrics import LEVELS, metrics_from_raw
from slipwise.functions.measures import raw_level_aggregates
from slipwise.operators.selection import CLIENT, report_columns
from slipwise.plans.report import blocks_to_lines, render_records
from slipwise.schema import SLIP
from slipwise.sinks.text import publish
from slipwise.sources.storage import checkpoint_dir, delete_path, join_uri, list_dirs, path_exists

log = logging.getLogger(__name__)

_BATCH = "batch-"


def read_slip_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Slip rows arriving as files in ``source_dir``, with the declared schema."""
    reader = spark.readStream.schema(SLIP).format(fmt)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def running_raw_measures(slips: DataFrame) -> DataFrame:
    """Streaming per-client raw aggregates of every level (state-store backed)."""
    ticket_type = F.col("cod_ticket_type")
    aggs = []
    for level, code in LEVELS:
        aggs += raw_level_aggregates(level, None if code is None else ticket_type == code)
    return slips.where(F.col(CLIENT).isNotNull()).groupBy(CLIENT).agg(*aggs)


def _batch_uri(table_uri: str, batch_id: int) -> str:
    return join_uri(table_uri, f"{_BATCH}{batch_id:012d}")


def latest_figures(spark: SparkSession, table_uri: str) -> DataFrame:
    """Raw figures of all clients as of the last batch that was written whole."""
    for name in sorted((n for n in list_dirs(spark, table_uri) if n.startswith(_BATCH)), reverse=True):
        if path_exists(spark, join_uri(table_uri, name, "_SUCCESS")):
            return spark.read.parquet(join_uri(table_uri, name))
    raise FileNotFoundError(f"no complete batch in {table_uri}")


def metrics_table_view(spark: SparkSession, table_uri: str, bettor: DataFrame) -> DataFrame:
    """Current client metrics, from the latest figures and client identity."""
    return metrics_from_raw(report_columns(bettor).join(latest_figures(spark, table_uri), CLIENT, "inner"))


def start_client_metrics(
    slips: DataFrame,
    table_uri: str,
    checkpoint_uri: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream that keeps all clients' raw figures at ``table_uri``.

    ``on_batch(figures, batch_id)`` runs after each batch is written (used to
    republish the report).  With ``available_now`` the query processes what has
    arrived, in as many batches as the source allows, then stops.  The last two
    batches stay, for readers that have just opened the older one; of those before,
    the ones that this run wrote are removed.
    """
    written: list[int] = []

    def keep(batch: DataFrame, batch_id: int) -> None:
        uri = _batch_uri(table_uri, batch_id)
        batch.write.mode("overwrite").parquet(uri)
        if on_batch is not None:
            on_batch(batch.sparkSession.read.parquet(uri), batch_id)
        written.append(batch_id)
        while len(written) > 2:
            delete_path(batch.sparkSession, _batch_uri(table_uri, written.pop(0)))

    figures = running_raw_measures(slips).writeStream.outputMode("complete").foreachBatch(keep)
    figures = figures.option("checkpointLocation", checkpoint_uri)
    return (figures.trigger(availableNow=True) if available_now else figures.trigger(processingTime="10 seconds")).start()


def start_full_report(
    slips: DataFrame,
    bettor: DataFrame,
    table_uri: str,
    checkpoint_uri: str,
    output_dir: str,
    file_name: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Republishes the full report after every micro-batch.

    Each batch's figures are rendered with the static client identity and
    published through staging, so the published file is always a complete report
    of the rows seen so far and readers never see a partial one.  Without any
    client's slips it is empty.
    """
    # Client identity is static: deduplicated and checkpointed once, not per batch.
    checkpoint_dir(slips.sparkSession)
    identity = report_columns(bettor).checkpoint(eager=True)

    def republish(figures: DataFrame, batch_id: int) -> None:
        # Clients are put in order before their lines are rendered, so that this is done once.
        ordered = identity.join(figures, CLIENT, "inner").repartitionByRange(CLIENT)
        publish(blocks_to_lines(render_records(metrics_from_raw(ordered))), output_dir, file_name, in_ranges=True)
        log.info("republished %s after batch %d", file_name, batch_id)

    return start_client_metrics(slips, table_uri, checkpoint_uri, republish, available_now)
