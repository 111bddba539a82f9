"""Betting patterns that compliance teams follow up: sittings, sudden stakes and shared combinations.

Repeated slip rows are copies and count once here.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slipwise.functions.measures import finish_payout, finish_stake
from slipwise.operators.selection import CLIENT
from slipwise.operators.skew import hot_keys
from slipwise.schema import WON

DAY = 24 * 3600 * 1_000_000  # in microseconds


def betting_sessions(slip: DataFrame) -> DataFrame:
    """Sittings of each client: slips placed less than 30 minutes after the one before.

    Slips within the same half hour of the clock always share a session.  So
    they are summed first, which leaves at most 48 rows a day even of the busiest
    client, and only these rows are put in order.
    """
    minutes = F.datediff(F.to_date("dat_created"), F.lit("1970-01-01")) * 48 + F.hour("dat_created") * 2
    half_hour = minutes + F.when(F.minute("dat_created") >= 30, 1).otherwise(0)
    once = slip.where(F.col(CLIENT).isNotNull()).dropDuplicates(["idt_ticket"])
    payout = F.when(F.col("cod_ticket_status") == WON, F.col("num_amount") * F.col("num_final_odd"))
    parts = once.groupBy(CLIENT, half_hour.alias("half_hour")).agg(
        F.min("dat_created").alias("first"),
        F.max("dat_created").alias("last"),
        F.count(F.lit(1)).alias("slips"),
        F.sum("num_amount").alias("stake"),
        F.sum(payout).alias("payout"),
    )
    in_order = Window.partitionBy(CLIENT).orderBy("half_hour")
    opens = F.col("first") >= F.lag("last").over(in_order) + F.expr("INTERVAL 30 MINUTES")
    numbered = parts.withColumn("opens", F.when(opens, 1).otherwise(0)).withColumn("session", F.sum("opens").over(in_order))
    return numbered.groupBy(CLIENT, "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("slips").alias("ticket_count"),
        finish_stake(F.sum("stake")).alias("total_stake"),
        finish_payout(F.sum("payout")).alias("winning_payout"),
    ).drop("session")


class SlidingMedian:
    """The median of a changing set of numbers, kept in two heaps.

    Entries that were removed stay in their heap until they come to its top.
    """

    def __init__(self):
        self.halves = ([], [])  # the lower half with the largest on top, the upper with the smallest
        self.sizes = [0, 0]
        self.where: dict[int, int] = {}  # half of each entry present

    def __len__(self) -> int:
        return len(self.where)

    def _top(self, half: int) -> int:
        heap = self.halves[half]
        while heap and self.where.get(heap[0][1]) != half:
            heapq.heappop(heap)
        return heap[0][0] * (1 if half else -1)

    def _push(self, half: int, value: int, key: int) -> None:
        heapq.heappush(self.halves[half], (value if half else -value, key))
        self.where[key] = half
        self.sizes[half] += 1

    def _balance(self) -> None:
        for fuller in (0, 1):
            while self.sizes[fuller] > self.sizes[1 - fuller] + 1 - fuller:
                value = self._top(fuller)
                _, key = heapq.heappop(self.halves[fuller])
                self.sizes[fuller] -= 1
                self._push(1 - fuller, value, key)

    def add(self, value: int, key: int) -> None:
        self._push(int(self.sizes[0] > 0 and value > self._top(0)), value, key)
        self._balance()

    def remove(self, key: int) -> None:
        self.sizes[self.where.pop(key)] -= 1
        self._balance()

    def twice(self) -> int:
        """Twice the median, which is whole for whole numbers."""
        return self._top(0) + self._top(int(self.sizes[0] == self.sizes[1]))


JUMPS = "idt_ticket long, idt_client long, dat_created timestamp_ntz, num_amount decimal(18,2), history_count long, median_stake decimal(38,3)"


def stake_jumps(slip: DataFrame, days: int = 30, least: int = 5, times: int = 10) -> DataFrame:
    """Slips staked at more than ``times`` the client's median stake of the ``days`` before.

    At least ``least`` earlier slips must lie in that time; those placed at the same
    instant do not count.  Each task walks through its clients' slips in order and
    keeps the stakes of the last ``days``.  A client with more slips than an average
    task is split into stretches of that length, each of which also gets the
    stretch before as history.
    """
    wanted = ["idt_ticket", CLIENT, "dat_created", "num_amount"]
    once = slip.select(*wanted).where(F.col(CLIENT).isNotNull() & F.col("num_amount").isNotNull()).dropDuplicates(["idt_ticket"])
    hot = slip.sparkSession.createDataFrame([(k,) for k in hot_keys(slip, CLIENT)], f"{CLIENT} long").withColumn("hot", F.lit(True))
    stretch = F.floor(F.datediff(F.to_date("dat_created"), F.lit("1970-01-01")) / days).cast("int")
    parts = F.when(F.col("hot"), F.array(stretch, stretch + 1)).otherwise(F.array(F.lit(0)))
    dealt = once.join(F.broadcast(hot), CLIENT, "left").select(*wanted, F.posexplode(parts).alias("past", "part"))
    ordered = dealt.repartition(CLIENT, "part").sortWithinPartitions(CLIENT, "part", "dat_created")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, key = None, 0
        for batch in batches:
            found = []
            placed = batch.column("dat_created").cast(pa.timestamp("us")).cast(pa.int64()).to_pylist()
            others = (batch.column(name).to_pylist() for name in ("idt_ticket", CLIENT, "num_amount", "past", "part"))
            for row, (at, ticket, client, amount, past, part) in enumerate(zip(placed, *others, strict=True)):
                if (client, part) != group:
                    group, now, window, waiting, history = (client, part), None, deque(), [], SlidingMedian()
                if at != now:  # only now are the slips of the instant before history
                    for cents in waiting:
                        key += 1
                        window.append((now, key))
                        history.add(cents, key)
                    now, waiting = at, []
                    while window and window[0][0] < now - days * DAY:
                        history.remove(window.popleft()[1])
                cents = int(amount.scaleb(2))
                waiting.append(cents)
                if not past and len(history) >= least and 2 * cents > times * history.twice():
                    found.append((row, ticket, client, amount, len(history), Decimal(history.twice() * 5).scaleb(-3)))
            if found:
                rows, *columns = zip(*found, strict=True)
                types = (pa.int64(), pa.int64(), pa.decimal128(18, 2), pa.int64(), pa.decimal128(38, 3))
                ticket, client, amount, count, median = (pa.array(c, t) for c, t in zip(columns, types, strict=True))
                times_placed = batch.column("dat_created").take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([ticket, client, times_placed, amount, count, median], [*wanted, "history_count", "median_stake"])

    return ordered.mapInArrow(judge, JUMPS)


def shared_combinations(slip: DataFrame, slip_leg: DataFrame) -> DataFrame:
    """Sets of two or more bets that slips of at least two clients have in common.

    Each slip's legs become one sorted set.  A set is first summed for each client, so
    that one which very many slips have is spread over tasks and sends few rows on.
    """
    bets = slip_leg.groupBy("idt_ticket").agg(F.sort_array(F.collect_set("idt_bet")).alias("bets")).where(F.size("bets") > 1)
    once = slip.where(F.col(CLIENT).isNotNull()).dropDuplicates(["idt_ticket"]).select("idt_ticket", CLIENT, "num_amount", "dat_created")
    per_client = once.join(bets, "idt_ticket").groupBy("bets", CLIENT).agg(
        F.min("idt_ticket").alias("ticket"),
        F.count(F.lit(1)).alias("slips"),
        F.sum("num_amount").alias("stake"),
        F.min("dat_created").alias("first"),
        F.max("dat_created").alias("last"),
    )
    return per_client.groupBy("bets").agg(
        F.min("ticket").alias("idt_ticket"),
        F.count(F.lit(1)).alias("client_count"),
        F.sum("slips").alias("ticket_count"),
        finish_stake(F.sum("stake")).alias("total_stake"),
        F.min("first").alias("first_placed"),
        F.max("last").alias("last_placed"),
    ).where("client_count > 1").select(
        "idt_ticket", "bets", "client_count", "ticket_count", "total_stake", "first_placed", "last_placed"
    )


# ---------------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect), used to test the plans.

BETTING_SESSIONS_SQL = """
WITH once AS (
    SELECT DISTINCT idt_ticket, idt_client, dat_created, num_amount, num_final_odd, cod_ticket_status
    FROM slip WHERE idt_client IS NOT NULL
), marked AS (
    SELECT *, coalesce(dat_created - lag(dat_created) OVER w >= INTERVAL 30 MINUTES, true) AS opens
    FROM once WINDOW w AS (PARTITION BY idt_client ORDER BY dat_created, idt_ticket)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY idt_client ORDER BY dat_created, idt_ticket) AS session FROM marked
)
SELECT idt_client, min(dat_created) AS session_start, max(dat_created) AS session_end, count(*) AS ticket_count,
       sum(num_amount) AS total_stake,
       round(sum(num_amount * num_final_odd) FILTER (WHERE cod_ticket_status = 2), 2) AS winning_payout
FROM numbered GROUP BY idt_client, session
"""

STAKE_JUMPS_SQL = """
WITH once AS (
    SELECT DISTINCT idt_ticket, idt_client, dat_created, num_amount
    FROM slip WHERE idt_client IS NOT NULL AND num_amount IS NOT NULL
), histories AS (
    SELECT *, list_sort(list(num_amount) OVER (
        PARTITION BY idt_client ORDER BY dat_created
        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )) AS history
    FROM once
), medians AS (
    SELECT idt_ticket, idt_client, dat_created, num_amount, len(history) AS history_count,
           CAST((history[(len(history) + 1) // 2] + history[len(history) // 2 + 1]) * 5 AS DECIMAL(38,3)) * 0.1 AS median_stake
    FROM histories WHERE len(history) >= 5
)
FROM medians WHERE num_amount > 10 * median_stake
"""

SHARED_COMBINATIONS_SQL = """
WITH sets AS (
    SELECT idt_ticket, list_sort(list(DISTINCT idt_bet)) AS bets FROM slip_leg GROUP BY idt_ticket HAVING count(DISTINCT idt_bet) > 1
), once AS (
    SELECT DISTINCT idt_ticket, idt_client, num_amount, dat_created FROM slip WHERE idt_client IS NOT NULL
)
SELECT min(idt_ticket) AS idt_ticket, bets, count(DISTINCT idt_client) AS client_count, count(*) AS ticket_count,
       sum(num_amount) AS total_stake, min(dat_created) AS first_placed, max(dat_created) AS last_placed
FROM once JOIN sets USING (idt_ticket) GROUP BY bets HAVING count(DISTINCT idt_client) > 1
"""
