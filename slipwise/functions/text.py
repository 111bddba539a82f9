"""Rendering of report records as pipe-delimited text.

A client's block has four records::

    |idt_client|nam_client|num_document|ticket_count|
    |1|ticket_count|pending|won|lost|stake|odd|payout|      simple tickets
    |2|ticket_count|pending|won|lost|stake|odd|payout|      multiple tickets
    |stake|odd|payout|                                     all tickets

Text fields are copied verbatim and a missing one prints ``null``.  A missing
measure prints ``0``; an exact (decimal) measure prints its two-place value with
one trailing zero removed (``190.00`` -> ``190.0``), never in exponent form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slipwise.schema import DELIMITER


def measure_text(value: Column, exact: bool = True) -> Column:
    """Report text of a money value: ``0`` when NULL.

    Exact values are decimals of scale 2: the plain two-place text minus one
    trailing zero (``0.30`` -> ``0.3``, ``0.00`` -> ``0.0``).  Inexact values are
    doubles and print as Java prints a double (``1.0E7``, ``0.30000000000000004``).
    """
    text = value.cast(T.StringType())
    if exact:
        text = F.regexp_replace(text, "0$", "")
    return F.coalesce(text, F.lit("0"))


def text_field(value: Column) -> Column:
    """A text field as the report prints it: verbatim, ``null`` when missing."""
    return F.coalesce(value.cast(T.StringType()), F.lit("null"))


def record(*fields: Column) -> Column:
    """Frames non-null fields with the delimiter: ``|a|b|c|``."""
    return F.concat_ws(DELIMITER, F.lit(""), *fields, F.lit(""))


def header_line(idt_client: Column, nam_client: Column, num_document: Column, ticket_count: Column) -> Column:
    return record(
        idt_client.cast(T.StringType()),
        text_field(nam_client),
        text_field(num_document),
        ticket_count.cast(T.StringType()),
    )


def type_line(
    ticket_type: int,
    ticket_count: Column,
    pending: Column,
    won: Column,
    lost: Column,
    stake: Column,
    odd: Column,
    payout: Column,
    exact: bool = True,
) -> Column:
    return record(
        F.lit(str(ticket_type)),
        ticket_count.cast(T.StringType()),
        pending.cast(T.StringType()),
        won.cast(T.StringType()),
        lost.cast(T.StringType()),
        measure_text(stake, exact),
        measure_text(odd, exact),
        measure_text(payout, exact),
    )


def summary_line(stake: Column, odd: Column, payout: Column, exact: bool = True) -> Column:
    return record(measure_text(stake, exact), measure_text(odd, exact), measure_text(payout, exact))


def contains_line_breaking_text(value: Column) -> Column:
    """True when a text field would corrupt a pipe-delimited, line-based file."""
    return value.contains(DELIMITER) | value.contains("\n") | value.contains("\r")


# Equivalent SQL (DuckDB dialect) of the money text of each slip's stake.
MEASURE_TEXT_SQL = """
SELECT idt_ticket, coalesce(regexp_replace(CAST(num_amount AS VARCHAR), '0$', ''), '0') AS amount_text
FROM slip
"""
