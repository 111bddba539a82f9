"""Figures and checks by period: months, days, and the nights on which slips were exported.

Times are taken as stored, without any time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slipwise.functions.measures import finish_payout, finish_stake
from slipwise.operators.selection import CLIENT
from slipwise.schema import LOST, PENDING, WON
from slipwise.sources.storage import checkpoint_dir

MOST_BROADCAST = 1_000_000  # rows of two timestamps


def _payout() -> Column:
    return F.col("num_amount") * F.col("num_final_odd")


def client_activity_by_month(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Slips, stake and gross payout of each active client in every month with a slip."""
    months = slip.where(F.col(CLIENT).isNotNull()).groupBy(CLIENT, F.trunc("dat_created", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("ticket_count"),
        finish_stake(F.sum("num_amount")).alias("total_stake"),
        finish_payout(F.sum(F.when(F.col("cod_ticket_status") == WON, _payout()))).alias("winning_payout"),
    )
    return months.join(bettor.select(CLIENT), CLIENT, "left_semi")


def running_max(rows: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """(``order``, ``name``): for each distinct ``order`` the largest ``value`` of all smaller ones.

    Rows are ranged over many tasks.  Each task carries a maximum along its own range,
    starting from that of all ranges before, so no task sees the whole order.
    """
    checkpoint_dir(rows.sparkSession)
    largest = rows.groupBy(order).agg(F.max(value).alias("_value"))
    ranged = largest.repartitionByRange(order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("_range").agg(F.max("_value").alias("_value")).select("_range", F.max("_value").over(before).alias("_carried"))
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task, so the carried maxima are few.
    return ranged.withColumn("_before", F.max("_value").over(within)).join(F.broadcast(carried), "_range").select(
        order, F.greatest("_before", "_carried").alias(name)
    )


def late_slips(slip: DataFrame, slip_export: DataFrame) -> DataFrame:
    """Slips placed more than a day before one that was exported earlier.

    A cut-off after the earlier export would have missed them.  Slips without an
    export time take no part, and repeated slip rows count once.
    """
    checkpoint_dir(slip.sparkSession)
    once = slip.select("idt_ticket", CLIENT, "num_amount", "dat_created").dropDuplicates(["idt_ticket"])
    exported = once.join(slip_export, "idt_ticket")
    latest = running_max(exported, "dat_exported", "dat_created", "latest_placed").where("latest_placed IS NOT NULL").checkpoint()
    # Exports are runs, far fewer than slips; were they not, they would not be broadcast.
    runs = F.broadcast(latest) if latest.count() <= MOST_BROADCAST else latest
    return (
        exported.join(runs, "dat_exported")
        .where(F.expr("dat_created < latest_placed - INTERVAL 24 HOURS"))
        .select("idt_ticket", CLIENT, "num_amount", "dat_created", "dat_exported", "latest_placed")
    )


def daily_liability(slip: DataFrame) -> DataFrame:
    """Open slips at each day's end, their stakes, and what is owed if all of them win.

    A slip adds to the day it was placed and is taken off on the day it was
    settled.  Only these daily changes, one row for each day, are summed up in order.
    """
    once = slip.where(F.col("cod_ticket_status").isin(PENDING, WON, LOST)).dropDuplicates(["idt_ticket"])
    placed, settled = F.to_date("dat_created"), F.when(F.col("cod_ticket_status") != PENDING, F.to_date("dat_updated"))
    parts = [F.col("num_amount"), _payout()]

    def change(day, sign: int):
        fields = [F.lit(sign).alias("n")]
        for name, part in zip(("stake", "payout"), parts, strict=True):
            fields += [(part * sign).alias(name), F.when(part.isNotNull(), sign).otherwise(0).alias(f"{name}_n")]
        return F.struct(day.alias("day"), *fields)

    # A slip settled on the day it was placed is never open at a day's end.
    steps = F.when(settled.isNull(), F.array(change(placed, 1))).when(
        settled > placed, F.array(change(placed, 1), change(settled, -1))
    )
    names = ("n", "stake", "stake_n", "payout", "payout_n")
    changes = once.select(F.inline(steps)).groupBy("day").agg(*[F.sum(n).alias(n) for n in names])
    span = once.agg(F.min(placed).alias("first"), F.max(placed).alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    levels = days.join(changes, "day", "left").select("day", *[F.sum(n).over(so_far).alias(n) for n in names])
    return levels.select(
        "day",
        F.coalesce("n", F.lit(0)).cast("long").alias("ticket_count"),
        finish_stake(F.when(F.col("stake_n") > 0, F.col("stake"))).alias("open_stake"),
        finish_payout(F.when(F.col("payout_n") > 0, F.col("payout"))).alias("open_payout"),
    )


# ---------------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect), used to test the plans.

CLIENT_ACTIVITY_BY_MONTH_SQL = """
SELECT idt_client, CAST(date_trunc('month', dat_created) AS DATE) AS month, count(*) AS ticket_count,
       sum(num_amount) AS total_stake,
       round(sum(num_amount * num_final_odd) FILTER (WHERE cod_ticket_status = 2), 2) AS winning_payout
FROM slip WHERE idt_client IN (SELECT idt_client FROM bettor)
GROUP BY ALL
"""

LATE_SLIPS_SQL = """
WITH exported AS (
    SELECT DISTINCT idt_ticket, idt_client, num_amount, dat_created, dat_exported
    FROM slip JOIN slip_export USING (idt_ticket)
), compared AS (
    SELECT *, max(dat_created) OVER (
        ORDER BY dat_exported RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS latest_placed
    FROM exported
)
FROM compared WHERE dat_created + INTERVAL 24 HOURS < latest_placed
"""

DAILY_LIABILITY_SQL = """
WITH once AS (
    SELECT DISTINCT idt_ticket, num_amount, num_final_odd, dat_created, cod_ticket_status, dat_updated
    FROM slip WHERE cod_ticket_status IN (1, 2, 3)
), days AS (
    SELECT CAST(unnest(generate_series(min(CAST(dat_created AS DATE)), max(CAST(dat_created AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM once
)
SELECT day, count(idt_ticket) AS ticket_count, sum(num_amount) AS open_stake,
       round(sum(num_amount * num_final_odd), 2) AS open_payout
FROM days LEFT JOIN once
  ON dat_created < day + INTERVAL 1 DAY AND (cod_ticket_status = 1 OR dat_updated >= day + INTERVAL 1 DAY)
GROUP BY day
"""
