"""Streaming data-quality and inquiry jobs.

``start_slip_quarantine`` flags bad slip rows as they arrive and appends them
to a Parquet table through Spark's file sink, whose commit log makes the
output exactly-once across restarts.  ``start_inquiry_resolution`` resolves
regulator inquiries as they arrive; each micro-batch is written under its batch
id with overwrite, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slipwise.operators.quality import flag_slips, known_clients
from slipwise.operators.selection import active_clients
from slipwise.plans.inquiries import resolve_requests
from slipwise.schema import INQUIRY
from slipwise.sources.storage import checkpoint_dir, join_uri


def start_slip_quarantine(
    slips: DataFrame,
    bettor: DataFrame,
    output_uri: str,
    checkpoint_uri: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Appends (idt_ticket, idt_client, reason) of each bad slip row as it arrives.

    The stream is left-joined with the static set of known client ids, which
    is computed and checkpointed once when the stream starts.
    """
    checkpoint_dir(bettor.sparkSession)
    known = known_clients(bettor).checkpoint(eager=True)
    flagged = flag_slips(slips, known, salted=False)
    writer = flagged.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_uri)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output_uri)


def read_inquiry_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(INQUIRY).format("parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def start_inquiry_resolution(
    inquiries: DataFrame,
    bettor: DataFrame,
    slip: DataFrame,
    output_uri: str,
    checkpoint_uri: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Resolves arriving inquiries against static clients and slips.

    The ids of active clients are computed once, when the stream starts, and
    checkpointed; each micro-batch only joins its requested ids with them.
    """
    checkpoint_dir(bettor.sparkSession)
    active_ids = active_clients(bettor, slip).checkpoint(eager=True)

    def resolve(batch: DataFrame, batch_id: int) -> None:
        resolved = resolve_requests(bettor, slip, batch, active_ids=active_ids).select(
            "idt_inquiry", "mode", "idt_client", "error"
        )
        resolved.write.mode("overwrite").parquet(join_uri(output_uri, f"batch={batch_id}"))

    writer = inquiries.writeStream.foreachBatch(resolve).option("checkpointLocation", checkpoint_uri)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_resolutions(spark: SparkSession, output_uri: str) -> DataFrame:
    return spark.read.parquet(output_uri).select("idt_inquiry", "mode", "idt_client", "error")
