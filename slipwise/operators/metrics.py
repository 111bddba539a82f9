"""Per-client figures of the report, computed in one grouped aggregation.

All figures of every client come from one pass over ``slip`` grouped by
``idt_client`` with conditional aggregates: per ticket type (simple 1, multiple 2)
and over all slips.  Aggregation is partial on the map side, so a client owning
a large share of all slips (a shop's counter account) adds one row per task to
the shuffle, not one per slip.  The result has one row per client and is joined
to the client identity afterwards; both sides are partitioned on ``idt_client``,
so the join needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwise.functions.measures import (
    RAW_PARTS,
    finish_level,
    finish_mean,
    finish_payout,
    finish_stake,
    raw_level_aggregates,
)
from slipwise.operators.selection import CLIENT, report_columns, restrict
from slipwise.schema import MULTIPLE, SIMPLE

LEVELS = (("simple", SIMPLE), ("multiple", MULTIPLE), ("all", None))


def slip_aggregates(slip: DataFrame, clients: int | DataFrame | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Raw aggregates per client id, and ``by``: ``{level}_{part}`` for every level and part.

    Levels are ``simple``, ``multiple`` and ``all`` (every slip row, including
    null or unknown types); parts are listed in :data:`RAW_PARTS`.
    """
    slips = restrict(slip, clients, salted=True).where(F.col(CLIENT).isNotNull())
    ticket_type = F.col("cod_ticket_type")
    aggs = []
    for level, code in LEVELS:
        aggs += raw_level_aggregates(level, None if code is None else ticket_type == code)
    return slips.groupBy(CLIENT, *by).agg(*aggs)


def client_raw_measures(bettor: DataFrame, slip: DataFrame, clients: int | DataFrame | None = None) -> DataFrame:
    """Identity plus raw aggregates of every active client."""
    return report_columns(restrict(bettor, clients)).join(slip_aggregates(slip, clients), CLIENT, "inner")


def metrics_from_raw(raw: DataFrame, exact: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed report figures from identity + raw aggregates (one row per client); ``keep`` passes columns on."""
    return raw.select(
        *keep,
        CLIENT,
        "nam_client",
        "num_document",
        F.col("all_n").alias("ticket_count"),
        *finish_level("simple", "simple_", exact),
        *finish_level("multiple", "multiple_", exact),
        finish_stake(F.col("all_stake"), exact).alias("total_stake"),
        finish_mean(F.col("all_odd_sum"), F.col("all_odd_n"), exact).alias("average_odd"),
        finish_payout(F.col("all_payout"), exact).alias("winning_payout"),
    )


def client_metrics(bettor: DataFrame, slip: DataFrame, clients: int | DataFrame | None = None, exact: bool = True) -> DataFrame:
    """Every report figure of each active client in one typed row."""
    return metrics_from_raw(client_raw_measures(bettor, slip, clients), exact)


def active_raw(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Raw aggregates of active clients only (no identity columns)."""
    return slip_aggregates(slip).join(bettor.select(CLIENT), CLIENT, "left_semi")


def client_ticket_count(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Identity and slip count per active client: the header line's content."""
    counts = slip.where(F.col(CLIENT).isNotNull()).groupBy(CLIENT).agg(F.count(F.lit(1)).alias("ticket_count"))
    return report_columns(bettor).join(counts, CLIENT, "inner")


def _long_by_type(raw: DataFrame, names: dict[str, str]) -> DataFrame:
    """Two rows per client (types 1 and 2) with the named raw parts; others are not computed."""
    structs = []
    for level, code in LEVELS[:2]:
        fields = [F.lit(code).alias("cod_ticket_type")]
        fields += [F.col(f"{level}_{part}").alias(name) for part, name in names.items()]
        structs.append(F.struct(*fields))
    return raw.select(CLIENT, F.inline(F.array(*structs)))


def type_ticket_count(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Slip count per active client and ticket type, both types always present."""
    return _long_by_type(active_raw(bettor, slip), {"n": "ticket_count"})


def status_counts(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Pending, won and lost counts per active client and ticket type."""
    names = {"pending": "pending_count", "won": "won_count", "lost": "lost_count"}
    return _long_by_type(active_raw(bettor, slip), names)


def type_breakdown(bettor: DataFrame, slip: DataFrame, exact: bool = True) -> DataFrame:
    """All type-line figures: two rows per active client, even for an empty type."""
    raw = active_raw(bettor, slip)
    structs = []
    for level, code in LEVELS[:2]:
        structs.append(F.struct(F.lit(code).alias("cod_ticket_type"), *finish_level(level, "", exact)))
    return raw.select(CLIENT, F.inline(F.array(*structs)))


def client_summary(bettor: DataFrame, slip: DataFrame, exact: bool = True) -> DataFrame:
    """Summary figures per active client from all its slips, not from type lines."""
    raw = active_raw(bettor, slip)
    return raw.select(
        CLIENT,
        finish_stake(F.col("all_stake"), exact).alias("total_stake"),
        finish_mean(F.col("all_odd_sum"), F.col("all_odd_n"), exact).alias("average_odd"),
        finish_payout(F.col("all_payout"), exact).alias("winning_payout"),
    )


def client_measure_rollup(bettor: DataFrame, slip: DataFrame, exact: bool = True) -> DataFrame:
    """Type-line figures plus an all-types subtotal, three rows per active client."""
    raw = active_raw(bettor, slip)
    structs = [F.struct(F.lit(level).alias("level"), *finish_level(level, "", exact)) for level, _ in LEVELS]
    return raw.select(CLIENT, F.inline(F.array(*structs)))


def total_stake(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Total amount staked per active client, unrounded."""
    return client_summary(bettor, slip).select(CLIENT, "total_stake")


def average_odd(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Mean final odd per active client, rounded half-up to two places."""
    return client_summary(bettor, slip).select(CLIENT, "average_odd")


def winning_payout(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Gross payout of won slips per active client, rounded once."""
    return client_summary(bettor, slip).select(CLIENT, "winning_payout")


def report_grand_total(bettor: DataFrame, slip: DataFrame, exact: bool = True) -> DataFrame:
    """Totals over every reported slip: the whole filing in one row.

    Built from the per-client raw aggregates, so the global aggregation sums one
    row per client and the hot client costs nothing extra.
    """
    raw = active_raw(bettor, slip)
    totals = raw.agg(
        F.count(F.lit(1)).alias("client_count"),
        *[F.sum(f"all_{part}").alias(f"all_{part}") for part in RAW_PARTS],
    )
    return totals.select(
        F.col("client_count"),
        F.coalesce(F.col("all_n"), F.lit(0)).alias("ticket_count"),
        F.coalesce(F.col("all_pending"), F.lit(0)).alias("pending_count"),
        F.coalesce(F.col("all_won"), F.lit(0)).alias("won_count"),
        F.coalesce(F.col("all_lost"), F.lit(0)).alias("lost_count"),
        finish_stake(F.col("all_stake"), exact).alias("total_stake"),
        finish_mean(F.col("all_odd_sum"), F.col("all_odd_n"), exact).alias("average_odd"),
        finish_payout(F.col("all_payout"), exact).alias("winning_payout"),
    )


# ---------------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect, over tables named bettor and slip) stating the
# same figures, used to test the DataFrame plans.  The mean is rounded half-up
# in integer hundredths, since DuckDB's decimal division returns a double.


def _sql_level(prefix: str, cond: str | None) -> str:
    where = "" if cond is None else f"{cond} AND "
    case = "" if cond is None else f"CASE WHEN {cond} THEN "
    end = "" if cond is None else " END"
    return f"""
           count(*) FILTER (WHERE {where}TRUE) AS {prefix}_n,
           count(*) FILTER (WHERE {where}cod_ticket_status = 1) AS {prefix}_pending,
           count(*) FILTER (WHERE {where}cod_ticket_status = 2) AS {prefix}_won,
           count(*) FILTER (WHERE {where}cod_ticket_status = 3) AS {prefix}_lost,
           sum({case}num_amount{end}) AS {prefix}_stake,
           sum({case}num_final_odd{end}) AS {prefix}_odd_sum,
           count({case}num_final_odd{end}) AS {prefix}_odd_n,
           sum(CASE WHEN {where}cod_ticket_status = 2 THEN num_amount * num_final_odd END) AS {prefix}_payout"""


def sql_mean(total: str, n: str) -> str:
    return (
        f"CAST(CAST((CAST({total} * 100 AS HUGEINT) * 2 + {n}) // NULLIF(2 * {n}, 0) AS DECIMAL(38,0))"
        f" * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2))"
    )


def sql_figures(prefix: str, out: str = "", statuses: bool = True) -> str:
    counts = f"{prefix}_n AS {out}ticket_count"
    if statuses:
        counts += f", {prefix}_pending AS {out}pending_count, {prefix}_won AS {out}won_count, {prefix}_lost AS {out}lost_count"
    return (
        f"{counts}, CAST({prefix}_stake AS DECIMAL(38,2)) AS {out}total_stake, "
        f"{sql_mean(f'{prefix}_odd_sum', f'{prefix}_odd_n')} AS {out}average_odd, "
        f"CAST(round({prefix}_payout, 2) AS DECIMAL(38,2)) AS {out}winning_payout"
    )


# Per-client raw figures of active clients (client identity once per id).
PER_CLIENT_SQL = f"""
WITH client AS (
    SELECT DISTINCT idt_client, nam_client, num_document FROM bettor
),
raw AS (
    SELECT idt_client,{_sql_level('simple', 'cod_ticket_type = 1')},{_sql_level('multiple', 'cod_ticket_type = 2')},{_sql_level('all', None)}
    FROM slip WHERE idt_client IS NOT NULL GROUP BY idt_client
),
per_client AS (
    SELECT c.idt_client, c.nam_client, c.num_document, r.* EXCLUDE (idt_client)
    FROM client c JOIN raw r ON c.idt_client = r.idt_client
)
"""

CLIENT_METRICS_SQL = (
    PER_CLIENT_SQL
    + f"""
SELECT idt_client, nam_client, num_document, all_n AS ticket_count,
       {sql_figures('simple', 'simple_')},
       {sql_figures('multiple', 'multiple_')},
       CAST(all_stake AS DECIMAL(38,2)) AS total_stake,
       {sql_mean('all_odd_sum', 'all_odd_n')} AS average_odd,
       CAST(round(all_payout, 2) AS DECIMAL(38,2)) AS winning_payout
FROM per_client
"""
)

CLIENT_TICKET_COUNT_SQL = PER_CLIENT_SQL + "SELECT idt_client, nam_client, num_document, all_n AS ticket_count FROM per_client"

TYPE_BREAKDOWN_SQL = (
    PER_CLIENT_SQL
    + f"""
SELECT idt_client, 1 AS cod_ticket_type, {sql_figures('simple')} FROM per_client
UNION ALL
SELECT idt_client, 2 AS cod_ticket_type, {sql_figures('multiple')} FROM per_client
"""
)

TYPE_TICKET_COUNT_SQL = (
    "SELECT idt_client, CAST(cod_ticket_type AS INTEGER) AS cod_ticket_type, ticket_count FROM ("
    + TYPE_BREAKDOWN_SQL
    + ")"
)

STATUS_COUNTS_SQL = (
    "SELECT idt_client, CAST(cod_ticket_type AS INTEGER) AS cod_ticket_type, pending_count, won_count, lost_count FROM ("
    + TYPE_BREAKDOWN_SQL
    + ")"
)

CLIENT_SUMMARY_SQL = (
    PER_CLIENT_SQL
    + f"""
SELECT idt_client, CAST(all_stake AS DECIMAL(38,2)) AS total_stake,
       {sql_mean('all_odd_sum', 'all_odd_n')} AS average_odd,
       CAST(round(all_payout, 2) AS DECIMAL(38,2)) AS winning_payout
FROM per_client
"""
)

TOTAL_STAKE_SQL = "SELECT idt_client, total_stake FROM (" + CLIENT_SUMMARY_SQL + ")"
AVERAGE_ODD_SQL = "SELECT idt_client, average_odd FROM (" + CLIENT_SUMMARY_SQL + ")"
WINNING_PAYOUT_SQL = "SELECT idt_client, winning_payout FROM (" + CLIENT_SUMMARY_SQL + ")"

CLIENT_MEASURE_ROLLUP_SQL = (
    PER_CLIENT_SQL
    + f"""
SELECT idt_client, 'simple' AS level, {sql_figures('simple')} FROM per_client
UNION ALL
SELECT idt_client, 'multiple' AS level, {sql_figures('multiple')} FROM per_client
UNION ALL
SELECT idt_client, 'all' AS level, {sql_figures('all')} FROM per_client
"""
)

REPORT_GRAND_TOTAL_SQL = (
    PER_CLIENT_SQL
    + f"""
SELECT count(*) AS client_count,
       coalesce(sum(all_n), 0) AS ticket_count,
       coalesce(sum(all_pending), 0) AS pending_count,
       coalesce(sum(all_won), 0) AS won_count,
       coalesce(sum(all_lost), 0) AS lost_count,
       CAST(sum(all_stake) AS DECIMAL(38,2)) AS total_stake,
       {sql_mean('sum(all_odd_sum)', 'sum(all_odd_n)')} AS average_odd,
       CAST(round(sum(all_payout), 2) AS DECIMAL(38,2)) AS winning_payout
FROM per_client
"""
)
