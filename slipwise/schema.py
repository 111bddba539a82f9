"""Declared schemas of the betting database exports and the codes the report uses.

The exports come from four tables of a sports-betting operator: account holders,
betting slips, the legs of each slip and the betting outcomes on offer. Each table
has a name in the operator's database (the *source name*, used by the report's SQL
and by the CSV file names) and a name in this library's storage layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
ODD = T.DecimalType(12, 2)
MEASURE = T.DecimalType(38, 2)

BETTOR = T.StructType(
    [
        T.StructField("idt_client", T.LongType()),
        T.StructField("nam_client", T.StringType()),
        T.StructField("num_document", T.StringType()),
        T.StructField("num_balance", MONEY),
        T.StructField("des_email", T.StringType()),
        T.StructField("num_password", T.StringType()),
        T.StructField("dat_created", T.TimestampNTZType()),
        T.StructField("dat_updated", T.TimestampNTZType()),
    ]
)

SLIP = T.StructType(
    [
        T.StructField("idt_ticket", T.LongType()),
        T.StructField("num_amount", MONEY),
        T.StructField("dat_created", T.TimestampNTZType()),
        T.StructField("dat_updated", T.TimestampNTZType()),
        T.StructField("cod_ticket_type", T.IntegerType()),
        T.StructField("cod_ticket_status", T.IntegerType()),
        T.StructField("idt_client", T.LongType()),
        T.StructField("num_final_odd", ODD),
    ]
)

SLIP_LEG = T.StructType(
    [
        T.StructField("idt_ticket_bet", T.LongType()),
        T.StructField("idt_ticket", T.LongType()),
        T.StructField("idt_bet", T.LongType()),
    ]
)

WAGER = T.StructType(
    [
        T.StructField("idt_bet", T.LongType()),
        T.StructField("num_odd", ODD),
        T.StructField("flg_selected", T.IntegerType()),
        T.StructField("dat_created", T.TimestampNTZType()),
        T.StructField("dat_updated", T.TimestampNTZType()),
        T.StructField("des_bet", T.StringType()),
        T.StructField("cod_bet_status", T.IntegerType()),
    ]
)

INQUIRY = T.StructType(
    [
        T.StructField("idt_inquiry", T.LongType()),
        T.StructField("des_parameters", T.StringType()),
        T.StructField("dat_requested", T.TimestampNTZType()),
    ]
)

SLIP_EXPORT = T.StructType(
    [
        T.StructField("idt_ticket", T.LongType()),
        T.StructField("dat_exported", T.TimestampNTZType()),
    ]
)

# Storage name -> declared schema.
SCHEMAS = {
    "bettor": BETTOR,
    "slip": SLIP,
    "slip_leg": SLIP_LEG,
    "wager": WAGER,
    "inquiry": INQUIRY,
    "slip_export": SLIP_EXPORT,
}

# Storage name -> source name in the operator's database (and CSV file stem).
SOURCE_NAMES = {
    "bettor": "client",
    "slip": "ticket",
    "wager": "bet",
    "slip_leg": "ticket_bet",
}

# The four exports the report job needs, all of them, although only client and
# ticket feed a figure.
REPORT_EXPORTS = ("bettor", "slip", "wager", "slip_leg")

# Ticket type codes.
SIMPLE = 1
MULTIPLE = 2
TICKET_TYPES = {SIMPLE: "simple", MULTIPLE: "multiple"}

# Ticket status codes.
PENDING = 1
WON = 2
LOST = 3
TICKET_STATUSES = {PENDING: "pending", WON: "won", LOST: "lost"}

# Field delimiter of the report file.
DELIMITER = "|"
