"""Leg-level analytics: slips, their legs and the bets on offer they pick.

``slip_leg`` links slips to bets.  One bet (a cup final, say) can appear on a
large share of all legs, so every aggregation by bet is partial on the map
side, and row-level joins to ``wager`` salt the hot bets over many tasks
(:func:`slipwise.operators.skew.skew_join`); Spark still broadcasts the bet
table on its own when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slipwise.operators.skew import hot_keys, skew_join
from slipwise.schema import MEASURE, MULTIPLE, SIMPLE


def distinct_legs(slip_leg: DataFrame) -> DataFrame:
    """One row per leg id (a leg exported twice is the same leg)."""
    return slip_leg.dropDuplicates(["idt_ticket_bet"])


def slip_legs(slip: DataFrame, slip_leg: DataFrame, wager: DataFrame) -> DataFrame:
    """Each leg with its slip and its bet: the client-slip-leg-bet model.

    Inner joins, so legs of missing slips or bets are absent, and repeated rows
    multiply as in any join.
    """
    slips = slip.select("idt_ticket", "idt_client", "cod_ticket_type", "num_final_odd")
    bets = wager.select("idt_bet", "num_odd", "des_bet")
    return (
        skew_join(slip_leg.join(slips, "idt_ticket", "inner"), bets, "idt_bet", "inner", hot=hot_keys(slip_leg, "idt_bet"))
        .select("idt_ticket_bet", "idt_ticket", "idt_bet", "idt_client", "cod_ticket_type", "num_final_odd", "num_odd", "des_bet")
    )


def leg_count_per_slip(slip: DataFrame, slip_leg: DataFrame) -> DataFrame:
    """Number of distinct legs of every slip (0 when it has none)."""
    counts = distinct_legs(slip_leg).groupBy("idt_ticket").agg(F.count(F.lit(1)).alias("leg_count"))
    slips = slip.select("idt_ticket").distinct()
    return slips.join(counts, "idt_ticket", "left").select(
        "idt_ticket", F.coalesce(F.col("leg_count"), F.lit(0)).cast("bigint").alias("leg_count")
    )


def slip_type_leg_check(slip: DataFrame, slip_leg: DataFrame) -> DataFrame:
    """Slips whose type disagrees with their legs: simple needs 1, multiple 2+."""
    types = slip.select("idt_ticket", "cod_ticket_type").dropDuplicates(["idt_ticket"])
    counts = leg_count_per_slip(slip, slip_leg)
    joined = types.join(counts, "idt_ticket", "inner")
    bad = ((F.col("cod_ticket_type") == SIMPLE) & (F.col("leg_count") != 1)) | (
        (F.col("cod_ticket_type") == MULTIPLE) & (F.col("leg_count") < 2)
    )
    return joined.where(bad).select("idt_ticket", "cod_ticket_type", "leg_count")


def orphan_legs(slip: DataFrame, slip_leg: DataFrame, wager: DataFrame) -> DataFrame:
    """Legs pointing to a slip or a bet that does not exist."""
    slips = slip.select("idt_ticket").distinct().withColumn("_slip", F.lit(True))
    bets = wager.select("idt_bet").withColumn("_bet", F.lit(True))
    hot = hot_keys(slip_leg, "idt_bet")
    tagged = skew_join(distinct_legs(slip_leg).join(slips, "idt_ticket", "left"), bets, "idt_bet", "left", hot=hot)
    missing = (
        F.when(F.col("_slip").isNull() & F.col("_bet").isNull(), F.lit("both"))
        .when(F.col("_slip").isNull(), F.lit("slip"))
        .when(F.col("_bet").isNull(), F.lit("bet"))
    )
    return tagged.select("idt_ticket_bet", "idt_ticket", "idt_bet", missing.alias("missing")).where(
        F.col("missing").isNotNull()
    )


def bet_leg_counts(slip_leg: DataFrame, wager: DataFrame) -> DataFrame:
    """Legs and distinct slips per bet on offer; 0 for a bet nobody picked.

    Distinct legs are grouped by (bet, slip) first, which spreads a hot bet over
    its many slips, and then by bet with partial aggregation.
    """
    per_slip = distinct_legs(slip_leg).groupBy("idt_bet", "idt_ticket").agg(F.count(F.lit(1)).alias("_legs"))
    per_bet = per_slip.groupBy("idt_bet").agg(
        F.sum("_legs").alias("leg_count"), F.count(F.lit(1)).alias("slip_count")
    )
    return wager.select("idt_bet", "des_bet").join(per_bet, "idt_bet", "left").select(
        "idt_bet",
        "des_bet",
        F.coalesce(F.col("leg_count"), F.lit(0)).cast("bigint").alias("leg_count"),
        F.coalesce(F.col("slip_count"), F.lit(0)).cast("bigint").alias("slip_count"),
    )


def top_bets_by_legs(slip_leg: DataFrame, wager: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most picked bets by legs, ties broken by the smaller id.

    ``orderBy().limit(k)`` plans as a distributed top-k: each task keeps its
    best ``k`` rows and only those reach the final merge.
    """
    counts = bet_leg_counts(slip_leg, wager)
    top = counts.orderBy(F.col("leg_count").desc(), F.col("idt_bet").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("leg_count").desc(), F.col("idt_bet").asc())).cast("int")
    )
    return ranked.select("rank", "idt_bet", "des_bet", "leg_count")


@F.pandas_udf(MEASURE)
def _big_product_half_up(cents: pd.Series) -> pd.Series:
    """Exact product of odds given in integer hundredths, rounded half-up to two places.

    Used only for slips whose product overflows a 38-digit decimal: Python
    integers have no size limit.
    """
    from decimal import Decimal

    out = []
    for values in cents:
        if values is None:
            out.append(None)
            continue
        product = 1
        for value in values:
            product *= int(value)
        scale = 10 ** (2 * len(values) - 2)  # product / 100**n in hundredths
        out.append(Decimal((2 * product + scale) // (2 * scale)).scaleb(-2))
    return pd.Series(out, dtype=object)


def _rounded_product(cents: F.Column) -> F.Column:
    """Exact product of positive odds in hundredths, rounded half-up, JVM-side.

    The product of n two-place odds is an integer count of 100**-n units; it
    is kept exactly in a 38-digit decimal (NULL on overflow).  Rounding to two
    places keeps all but the last 2n-2 digits and adds one when the first
    dropped digit is 5 or more -- digit arithmetic, so no division can round
    twice.
    """
    product = F.aggregate(
        cents,
        F.lit(1).cast("decimal(38,0)"),
        lambda acc, x: F.try_multiply(acc, x).cast("decimal(38,0)"),
    )
    dropped = (F.size(cents) - 1) * 2
    text = product.cast("string")
    digits = F.lpad(text, F.greatest(F.length(text), dropped + 1), "0")  # lpad also truncates
    kept = F.expr("substring(_digits, 1, length(_digits) - _dropped)")
    first_dropped = F.expr("substring(_digits, length(_digits) - _dropped + 1, 1)")
    return product, digits, dropped, kept, first_dropped


# Bound on the relative error of a double product of at most a few dozen
# two-place odds (each factor and each multiplication adds about 1e-16).
_PRODUCT_RELATIVE_ERROR = 1e-12


def slip_odds_check(slip: DataFrame, slip_leg: DataFrame, wager: DataFrame) -> DataFrame:
    """Slips whose stored final odd differs from the product of their legs' odds.

    A slip is considered when its final odd is set, it has a leg, and every leg
    picks a bet with a current odd.

    Two passes keep this exact and cheap.  A hash aggregate first multiplies
    each slip's odds as doubles; when that product is within 0.005 of the
    stored odd by more than its error bound, the exact product rounds to the
    stored odd and the slip is settled.  Only the remaining candidates collect
    their legs and multiply them exactly (integer hundredths in a 38-digit
    decimal; an Arrow-batched Python helper for products beyond 38 digits).
    """
    slips = slip.select("idt_ticket", "num_final_odd").dropDuplicates(["idt_ticket"]).where(
        F.col("num_final_odd").isNotNull()
    )
    bets = wager.select("idt_bet", "num_odd")
    picks = distinct_legs(slip_leg).select("idt_ticket_bet", "idt_ticket", "idt_bet")
    legs = skew_join(picks, bets, "idt_bet", "left", hot=hot_keys(slip_leg, "idt_bet"))
    approx = legs.groupBy("idt_ticket").agg(
        F.count(F.lit(1)).alias("leg_count"),
        F.count("num_odd").alias("_priced"),
        F.product(F.col("num_odd").cast("double")).alias("_approx"),
    )
    complete = slips.join(approx.where(F.col("_priced") == F.col("leg_count")), "idt_ticket", "inner")
    margin = F.abs(F.col("_approx")) * _PRODUCT_RELATIVE_ERROR + F.lit(1e-9)
    settled = (F.abs(F.col("_approx") - F.col("num_final_odd").cast("double")) + margin) < F.lit(0.005)
    candidates = complete.where(~settled | F.col("_approx").isNull()).select("idt_ticket", "num_final_odd", "leg_count")

    candidate_legs = legs.join(candidates.select("idt_ticket"), "idt_ticket", "left_semi")
    per_slip = candidate_legs.groupBy("idt_ticket").agg(
        F.collect_list((F.col("num_odd") * 100).cast("decimal(38,0)")).alias("_cents")
    )
    product, digits, dropped, kept, first_dropped = _rounded_product(F.col("_cents"))
    staged = per_slip.withColumn("_product", product).withColumn("_dropped", dropped).withColumn("_digits", digits)
    in_range = staged.where(F.col("_product").isNotNull()).withColumn(
        "leg_product",
        ((kept.cast("decimal(38,0)") + F.when(first_dropped >= "5", F.lit(1)).otherwise(F.lit(0))) / 100).cast(MEASURE),
    )
    overflow = staged.where(F.col("_product").isNull()).withColumn("leg_product", _big_product_half_up("_cents"))
    products = in_range.unionByName(overflow).select("idt_ticket", "leg_product")
    joined = candidates.join(products, "idt_ticket", "inner")
    return joined.where(F.col("leg_product") != F.col("num_final_odd")).select(
        "idt_ticket", "num_final_odd", F.col("leg_product").cast(MEASURE), F.col("leg_count").cast("bigint")
    )


# ---------------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) of the leg analytics, used to test the plans.

SLIP_LEGS_SQL = """
SELECT l.idt_ticket_bet, l.idt_ticket, l.idt_bet, s.idt_client, s.cod_ticket_type,
       s.num_final_odd, w.num_odd, w.des_bet
FROM slip_leg l JOIN slip s ON l.idt_ticket = s.idt_ticket JOIN wager w ON l.idt_bet = w.idt_bet
"""

LEG_COUNT_PER_SLIP_SQL = """
SELECT s.idt_ticket, count(DISTINCT l.idt_ticket_bet) AS leg_count
FROM (SELECT DISTINCT idt_ticket FROM slip) s LEFT JOIN slip_leg l ON s.idt_ticket = l.idt_ticket
GROUP BY s.idt_ticket
"""

SLIP_TYPE_LEG_CHECK_SQL = """
WITH counts AS (""" + LEG_COUNT_PER_SLIP_SQL + """),
types AS (SELECT DISTINCT idt_ticket, cod_ticket_type FROM slip)
SELECT t.idt_ticket, t.cod_ticket_type, c.leg_count FROM types t JOIN counts c ON t.idt_ticket = c.idt_ticket
WHERE (t.cod_ticket_type = 1 AND c.leg_count <> 1) OR (t.cod_ticket_type = 2 AND c.leg_count < 2)
"""

ORPHAN_LEGS_SQL = """
WITH legs AS (SELECT DISTINCT idt_ticket_bet, idt_ticket, idt_bet FROM slip_leg),
tagged AS (
    SELECT l.*, l.idt_ticket IN (SELECT idt_ticket FROM slip) AS has_slip,
           l.idt_bet IN (SELECT idt_bet FROM wager) AS has_bet
    FROM legs l
)
SELECT idt_ticket_bet, idt_ticket, idt_bet,
       CASE WHEN NOT has_slip AND NOT has_bet THEN 'both' WHEN NOT has_slip THEN 'slip' ELSE 'bet' END AS missing
FROM tagged WHERE NOT has_slip OR NOT has_bet
"""

BET_LEG_COUNTS_SQL = """
SELECT w.idt_bet, w.des_bet, count(DISTINCT l.idt_ticket_bet) AS leg_count, count(DISTINCT l.idt_ticket) AS slip_count
FROM wager w LEFT JOIN slip_leg l ON w.idt_bet = l.idt_bet
GROUP BY w.idt_bet, w.des_bet
"""

TOP_BETS_BY_LEGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY leg_count DESC, idt_bet) AS INTEGER) AS rank, idt_bet, des_bet, leg_count
FROM (""" + BET_LEG_COUNTS_SQL + """)
ORDER BY leg_count DESC, idt_bet LIMIT 10
"""
