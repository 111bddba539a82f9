"""The evidence behind investigations: every slip of the clients under inquiry, with its bets.

Each run writes a folder of its own, numbered on from the last, in which every client
has a separate folder.  One client's evidence can thus be handed over without any other's,
and a run that fails leaves the earlier ones as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipwise.operators.legs import distinct_legs
from slipwise.operators.selection import CLIENT
from slipwise.operators.skew import skew_join
from slipwise.plans.inquiries import inquiry_resolution
from slipwise.sources.storage import checkpoint_dir, join_uri, list_dirs, path_exists

LEG = "idt_ticket_bet: bigint, idt_bet: bigint, des_bet: string, num_odd: decimal(12,2)"
EVIDENCE = (
    "idt_client bigint, idt_ticket bigint, dat_created timestamp_ntz, cod_ticket_type int, cod_ticket_status int, "
    f"num_amount decimal(18,2), num_final_odd decimal(12,2), row_count bigint, legs array<struct<{LEG}>>"
)
COLUMNS = [part.split()[0] for part in EVIDENCE.split(", legs")[0].split(", ")] + ["legs"]
_RUN = "run-"


def investigation_evidence(bettor: DataFrame, slip: DataFrame, slip_leg: DataFrame, wager: DataFrame, inquiry: DataFrame) -> DataFrame:
    """One row per slip of each client that an inquiry names, with its legs in the order of their ids.

    ``row_count`` is the number of the slip's rows, each of which the report counts.
    A leg whose bet is unknown has no description and odd; a slip may have no legs.
    """
    checkpoint_dir(inquiry.sparkSession)
    named = inquiry_resolution(bettor, slip, inquiry).where("mode = 'client'").select(CLIENT).distinct()
    values = [c for c in COLUMNS if c not in ("idt_ticket", "row_count", "legs")]
    slips = skew_join(slip.select("idt_ticket", *values), named, CLIENT, "left_semi").groupBy("idt_ticket")
    slips = slips.agg(*[F.first(c).alias(c) for c in values], F.count(F.lit(1)).alias("row_count")).checkpoint()
    picked = distinct_legs(slip_leg.join(slips, "idt_ticket", "left_semi"))
    bets = skew_join(picked, wager.select("idt_bet", "des_bet", "num_odd"), "idt_bet", "left")
    legs = bets.groupBy("idt_ticket").agg(F.sort_array(F.collect_list(F.struct("idt_ticket_bet", "idt_bet", "des_bet", "num_odd"))).alias("legs"))
    empty = F.array().cast(f"array<struct<{LEG}>>")
    return slips.join(legs, "idt_ticket", "left").withColumn("legs", F.coalesce("legs", empty)).select(*COLUMNS)


def _runs(spark: SparkSession, output_dir: str) -> list[int]:
    return sorted(int(name[len(_RUN) :]) for name in list_dirs(spark, output_dir) if name.startswith(_RUN))


def write_evidence(evidence: DataFrame, output_dir: str, file_rows: int = 100_000) -> str:
    """Writes a run's evidence and returns its folder, which holds ``idt_client=<id>`` for each client.

    Clients are dealt evenly over all tasks, since each folder takes time however few
    rows it holds.  One with more than ``file_rows`` slips is split over several tasks.
    """
    spark = evidence.sparkSession
    folder = join_uri(output_dir, f"{_RUN}{max(_runs(spark, output_dir), default=0) + 1:06d}")
    parts = F.ceil(F.count(F.lit(1)) / file_rows)
    large = evidence.groupBy(CLIENT).agg(parts.alias("_parts")).where("_parts > 1")
    part = F.pmod(F.xxhash64("idt_ticket"), F.coalesce("_parts", F.lit(1)))
    # A given number of partitions is kept; otherwise those with few bytes, thus many small clients, are merged.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = evidence.join(F.broadcast(large), CLIENT, "left").repartition(tasks, CLIENT, part).select(*COLUMNS)
    dealt.write.partitionBy(CLIENT).parquet(folder)
    return folder


def read_evidence(spark: SparkSession, output_dir: str) -> DataFrame:
    """The evidence of the last run that was written whole."""
    for number in reversed(_runs(spark, output_dir)):
        folder = join_uri(output_dir, f"{_RUN}{number:06d}")
        if path_exists(spark, join_uri(folder, "_SUCCESS")):
            return spark.read.schema(EVIDENCE).parquet(folder).select(*COLUMNS)
    raise FileNotFoundError(f"no complete evidence in {output_dir}")
