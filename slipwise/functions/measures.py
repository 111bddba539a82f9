"""Column expressions for the report's money figures.

Every figure is an exact aggregate over slip rows:

* total stake   -- sum of the non-null stakes, not rounded;
* average odd   -- unweighted mean of the non-null final odds, rounded half-up to
  two places;
* winning payout -- sum of stake x final odd over won slips (gross: the stake is
  not subtracted), rows with a missing factor skipped, rounded half-up once,
  after summing.

Aggregation keeps the *raw* parts (sums and counts) so that partial results can
be combined: across map-side partial aggregation, across streaming micro-batches
and across the levels of a rollup.  ``finish_*`` turns raw parts into figures.
With decimal inputs the arithmetic is exact; with double inputs it reproduces
floating-point behaviour of a job that infers double columns.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from slipwise.schema import LOST, MEASURE, PENDING, WON

AMOUNT = "num_amount"
ODD = "num_final_odd"
STATUS = "cod_ticket_status"
TYPE = "cod_ticket_type"

# Suffixes of the raw aggregate columns kept per level.
RAW_PARTS = ("n", "pending", "won", "lost", "stake", "odd_sum", "odd_n", "payout")


def _when(cond: Column | None, value: Column) -> Column:
    return value if cond is None else F.when(cond, value)


def _count_if(cond: Column | None) -> Column:
    if cond is None:
        return F.count(F.lit(1))
    return F.count_if(cond)


def raw_level_aggregates(prefix: str, cond: Column | None = None) -> list[Column]:
    """Aggregates of one level (a ticket type, or all slips when ``cond`` is None).

    Columns: ``{prefix}_n`` rows, ``_pending``/``_won``/``_lost`` status counts,
    ``_stake`` sum of stakes, ``_odd_sum``/``_odd_n`` parts of the mean odd and
    ``_payout`` the unrounded sum of stake x odd over won rows.
    """
    status = F.col(STATUS)
    amount = F.col(AMOUNT)
    odd = F.col(ODD)

    def both(extra: Column) -> Column:
        return extra if cond is None else (cond & extra)

    return [
        _count_if(cond).alias(f"{prefix}_n"),
        _count_if(both(status == PENDING)).alias(f"{prefix}_pending"),
        _count_if(both(status == WON)).alias(f"{prefix}_won"),
        _count_if(both(status == LOST)).alias(f"{prefix}_lost"),
        F.sum(_when(cond, amount)).alias(f"{prefix}_stake"),
        F.sum(_when(cond, odd)).alias(f"{prefix}_odd_sum"),
        F.count(_when(cond, odd)).alias(f"{prefix}_odd_n"),
        F.sum(F.when(both(status == WON), amount * odd)).alias(f"{prefix}_payout"),
    ]


def merge_raw_parts(prefix: str) -> list[Column]:
    """Aggregates that combine raw parts of one level from several rows."""
    return [F.sum(f"{prefix}_{part}").alias(f"{prefix}_{part}") for part in RAW_PARTS]


def finish_stake(stake: Column, exact: bool = True) -> Column:
    return stake.cast(MEASURE) if exact else stake


def finish_mean(total: Column, n: Column, exact: bool = True) -> Column:
    """Mean rounded half-up to two places; NULL when no value entered it.

    Exact means are computed in whole hundredths.  A decimal quotient would be
    rounded to its own scale first, and then once more.
    """
    if not exact:
        return F.round(F.when(n > 0, total / n), 2)
    twice = n.cast("decimal(20,0)") * 2
    doubled = F.abs(total * 200).cast("decimal(38,0)") + n
    hundredths = F.when(n > 0, (doubled - doubled % twice) / twice).cast("decimal(36,0)")
    return (F.when(total < 0, -hundredths).otherwise(hundredths) * F.lit(Decimal("0.01"))).cast(MEASURE)


def finish_payout(payout: Column, exact: bool = True) -> Column:
    """Rounds the summed payout half-up to two places, once."""
    return F.round(payout, 2).cast(MEASURE) if exact else F.round(payout, 2)


def finish_level(prefix: str, out_prefix: str = "", exact: bool = True, statuses: bool = True) -> list[Column]:
    """Typed figures of one level from its raw parts."""

    def raw(part: str) -> Column:
        return F.col(f"{prefix}_{part}")

    cols = [raw("n").alias(f"{out_prefix}ticket_count")]
    if statuses:
        cols += [
            raw("pending").alias(f"{out_prefix}pending_count"),
            raw("won").alias(f"{out_prefix}won_count"),
            raw("lost").alias(f"{out_prefix}lost_count"),
        ]
    cols += [
        finish_stake(raw("stake"), exact).alias(f"{out_prefix}total_stake"),
        finish_mean(raw("odd_sum"), raw("odd_n"), exact).alias(f"{out_prefix}average_odd"),
        finish_payout(raw("payout"), exact).alias(f"{out_prefix}winning_payout"),
    ]
    return cols


def gross_return(amount: Column | None = None, odd: Column | None = None) -> Column:
    """Stake x final odd of one slip, rounded half-up to two places."""
    amount = F.col(AMOUNT) if amount is None else amount
    odd = F.col(ODD) if odd is None else odd
    return F.round(amount * odd, 2).cast(MEASURE)


# Equivalent SQL (DuckDB dialect) of the per-slip gross return.
MEASURE_ARITHMETIC_SQL = """
SELECT idt_ticket, cod_ticket_status, CAST(round(num_amount * num_final_odd, 2) AS DECIMAL(38,2)) AS gross_return
FROM slip
"""
