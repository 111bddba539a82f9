"""Accounts that belong together, because they share a tax document or an e-mail address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwise.functions.measures import finish_payout, finish_stake
from slipwise.operators.components import connected_components
from slipwise.operators.selection import CLIENT
from slipwise.operators.skew import skew_join
from slipwise.schema import WON


def account_links(bettor: DataFrame) -> DataFrame:
    """(idt_client, other): each account with the smallest one that has the same value.

    Values are the digits of the tax document and the e-mail in lower case.  One
    link per account and value suffices, however many accounts share it.
    """
    digits = F.regexp_replace("num_document", "[^0-9]", "")
    values = F.array(
        F.when(digits != "", F.concat(F.lit("document "), digits)),
        F.when(F.trim("des_email") != "", F.concat(F.lit("e-mail "), F.lower("des_email"))),
    )
    held = bettor.select(CLIENT, F.explode(values).alias("value")).where("value IS NOT NULL").distinct()
    first = held.groupBy("value").agg(F.min(CLIENT).alias("other"), F.max(CLIENT).alias("last")).where("other < last")
    return skew_join(held, first, "value").where(F.col(CLIENT) != F.col("other")).select(CLIENT, "other")


def linked_accounts(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Each account linked to another, directly or through others, with its group's betting figures.

    A group is named by its smallest account.  Figures cover all slip rows of all its
    accounts, whatever their type and status.
    """
    groups = connected_components(account_links(bettor)).toDF(CLIENT, "idt_group").checkpoint()
    per_client = slip.groupBy(CLIENT).agg(
        F.count(F.lit(1)).alias("slips"),
        F.sum("num_amount").alias("stake"),
        F.sum(F.when(F.col("cod_ticket_status") == WON, F.col("num_amount") * F.col("num_final_odd"))).alias("payout"),
    )
    totals = groups.join(per_client, CLIENT, "left").groupBy("idt_group").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.coalesce(F.sum("slips"), F.lit(0)).alias("ticket_count"),
        finish_stake(F.sum("stake")).alias("total_stake"),
        finish_payout(F.sum("payout")).alias("winning_payout"),
    )
    return skew_join(groups, totals, "idt_group").select(
        CLIENT, "idt_group", "account_count", "ticket_count", "total_stake", "winning_payout"
    )


# ---------------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect), used to test the plan.

LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE held AS (
    SELECT DISTINCT idt_client, 'd' || regexp_replace(num_document, '[^0-9]', '', 'g') AS value
    FROM bettor WHERE regexp_matches(num_document, '[0-9]')
    UNION
    SELECT DISTINCT idt_client, 'e' || lower(des_email) FROM bettor WHERE trim(des_email, ' ') <> ''
), reached(idt_client, other) AS (
    SELECT a.idt_client, b.idt_client FROM held a JOIN held b USING (value) WHERE a.idt_client <> b.idt_client
    UNION
    SELECT r.idt_client, b.idt_client FROM reached r JOIN held a ON a.idt_client = r.other JOIN held b USING (value)
), grouped AS (
    SELECT idt_client, least(idt_client, min(other)) AS idt_group FROM reached GROUP BY idt_client
), figures AS (
    SELECT idt_group, count(s.idt_ticket) AS ticket_count, sum(num_amount) AS total_stake,
           round(sum(CASE WHEN cod_ticket_status = 2 THEN num_amount * num_final_odd END), 2) AS winning_payout
    FROM grouped LEFT JOIN slip s USING (idt_client) GROUP BY idt_group
)
SELECT idt_client, idt_group, count(*) OVER (PARTITION BY idt_group) AS account_count,
       ticket_count, total_stake, winning_payout
FROM grouped JOIN figures USING (idt_group)
"""
