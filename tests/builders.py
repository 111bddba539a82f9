"""Small tables built in the tests, with the declared export schemas."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from slipwise.schema import BETTOR, SLIP, SLIP_LEG, WAGER

T0 = datetime(2025, 3, 1, 12, 0, 0)


def money(value):
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def bettors(spark, rows):
    """rows: (idt_client, nam_client, num_document)."""
    full = [(c, n, d, money(100), f"c{c}@example.invalid", "unused-hash", T0, T0) for c, n, d in rows]
    return spark.createDataFrame(full, BETTOR)


def slips(spark, rows):
    """rows: (idt_ticket, num_amount, type, status, idt_client, num_final_odd)."""
    full = [(i, money(a), T0, T0, t, s, c, money(o)) for i, a, t, s, c, o in rows]
    return spark.createDataFrame(full, SLIP)


def legs(spark, rows):
    """rows: (idt_ticket_bet, idt_ticket, idt_bet)."""
    return spark.createDataFrame(rows, SLIP_LEG)


def wagers(spark, rows):
    """rows: (idt_bet, num_odd, des_bet)."""
    full = [(b, money(o), 0, T0, T0, d, 1) for b, o, d in rows]
    return spark.createDataFrame(full, WAGER)


# Edge-case clients: a leading-zero document, a non-ASCII name, a client without
# slips, a NULL name, a big stake and a zero stake.
EDGE_CLIENTS = [
    (10, "Bia Amostra", "010.011.012-13"),
    (1, "Ana Exemplo", "001.002.003-04"),
    (2, "João Teste", "01234567890"),
    (3, "Sem Bilhetes", "003.004.005-06"),
    (4, None, "004.005.006-07"),
]

EDGE_SLIPS = [
    (1, 10.25, 1, 2, 1, 1.50),
    (2, 20.25, 1, 2, 1, 2.50),
    (3, 40.50, 2, 1, 1, 8.00),
    (4, 0.10, 1, 3, 2, 2.72),
    (5, 0.20, 1, 1, 2, 15.95),
    (6, 10.00, 3, 2, 4, 2.00),
    (7, None, 1, 4, 4, None),
    (8, 10000000.00, 2, 2, 10, 1.10),
    (9, 0.00, 1, 2, 10, 3.00),
    (10, 5.00, 1, 1, 99, 2.00),
    (11, 5.00, 1, 1, None, 2.00),
]

EDGE_REPORT_EXACT = [
    "|1|Ana Exemplo|001.002.003-04|3|",
    "|1|2|0|2|0|30.5|2.0|66.0|",
    "|2|1|1|0|0|40.5|8.0|0|",
    "|71.0|4.0|66.0|",
    "|2|João Teste|01234567890|2|",
    "|1|2|1|0|1|0.3|9.34|0|",
    "|2|0|0|0|0|0|0|0|",
    "|0.3|9.34|0|",
    "|4|null|004.005.006-07|2|",
    "|1|1|0|0|0|0|0|0|",
    "|2|0|0|0|0|0|0|0|",
    "|10.0|2.0|20.0|",
    "|10|Bia Amostra|010.011.012-13|2|",
    "|1|1|0|1|0|0.0|3.0|0.0|",
    "|2|1|0|1|0|10000000.0|1.1|11000000.0|",
    "|10000000.0|2.05|11000000.0|",
]

EDGE_REPORT_DOUBLE = [
    "|1|Ana Exemplo|001.002.003-04|3|",
    "|1|2|0|2|0|30.5|2.0|66.0|",
    "|2|1|1|0|0|40.5|8.0|0|",
    "|71.0|4.0|66.0|",
    "|2|João Teste|01234567890|2|",
    "|1|2|1|0|1|0.30000000000000004|9.33|0|",
    "|2|0|0|0|0|0|0|0|",
    "|0.30000000000000004|9.33|0|",
    "|4|null|004.005.006-07|2|",
    "|1|1|0|0|0|0|0|0|",
    "|2|0|0|0|0|0|0|0|",
    "|10.0|2.0|20.0|",
    "|10|Bia Amostra|010.011.012-13|2|",
    "|1|1|0|1|0|0.0|3.0|0.0|",
    "|2|1|0|1|0|1.0E7|1.1|1.1E7|",
    "|1.0E7|2.05|1.1E7|",
]


def ordered_lines(report):
    return [r["line"] for r in report.orderBy("idt_client", "line_no").collect()]
