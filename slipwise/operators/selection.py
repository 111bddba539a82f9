"""Projections, filters and joins the report is built from.

Clients (``bettor``) and slips (``slip``) meet on ``idt_client``.  A bettor row
exported twice is the same row twice, so client identity is taken once per id;
every slip row counts, repeats included.  Slips with a null or unknown client
are left out of the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwise.operators.skew import skew_join

CLIENT = "idt_client"
CLIENT_FIELDS = ("idt_client", "nam_client", "num_document")
TICKET_FIELDS = ("idt_ticket", "num_amount", "cod_ticket_type", "cod_ticket_status", "num_final_odd")


class NoTransactionsError(LookupError):
    """The client under investigation is unknown or has no slip."""

    def __init__(self, client_id_text: str):
        super().__init__(f"client {client_id_text!r} has no slips to report")
        self.client_id_text = client_id_text


def restrict(df: DataFrame, clients: int | DataFrame | None, salted: bool = False) -> DataFrame:
    """Keeps the rows of one client id, or of the ids in a one-column DataFrame.

    A single id becomes a filter that reaches the scan.  A set of ids becomes
    a semi-join, which Spark broadcasts when the id set is small; ``salted``
    spreads the rows of hot clients over many tasks for the case it is not.
    """
    if clients is None:
        return df
    if isinstance(clients, DataFrame):
        ids = clients.select(F.col(clients.columns[0]).alias(CLIENT))
        if salted:
            return skew_join(df, ids, CLIENT, "left_semi")
        return df.join(ids, CLIENT, "left_semi")
    return df.where(F.col(CLIENT) == F.lit(int(clients)).cast("bigint"))


def report_columns(bettor: DataFrame) -> DataFrame:
    """The only client fields a report may show: id, name and document.

    One row per client id; e-mail, password and balance never leave this step.
    """
    return bettor.select(*CLIENT_FIELDS).dropDuplicates([CLIENT])


def client_tickets(bettor: DataFrame, slip: DataFrame, hot: dict[object, int] | None = None) -> DataFrame:
    """Inner join of clients and their slips with the 3 + 5 report columns.

    Repeated slip rows stay repeated; a repeated bettor row does not multiply.
    The slips of a client owning a large share of all slips are spread over
    many tasks (see :func:`slipwise.operators.skew.skew_join`).
    """
    tickets = slip.select(CLIENT, *TICKET_FIELDS).where(F.col(CLIENT).isNotNull())
    return skew_join(tickets, report_columns(bettor), CLIENT, "inner", hot=hot).select(*CLIENT_FIELDS, *TICKET_FIELDS)


def filter_client(bettor: DataFrame, slip: DataFrame, client_id: int) -> DataFrame:
    """The joined slip rows of one client: the slice an investigation works on.

    Both scans are filtered on the id.  One id has at most one identity row,
    a proven bound, so that side is broadcast and the slips are not shuffled.
    """
    tickets = restrict(slip, client_id).select(CLIENT, *TICKET_FIELDS)
    identity = F.broadcast(report_columns(restrict(bettor, client_id)))
    return tickets.join(identity, CLIENT, "inner").select(*CLIENT_FIELDS, *TICKET_FIELDS)


def filter_ticket_type(slip: DataFrame, ticket_type: int) -> DataFrame:
    """Slips of one ticket type; null and unknown types match no value."""
    return slip.where(F.col("cod_ticket_type") == F.lit(int(ticket_type)))


def filter_ticket_status(slip: DataFrame, status: int) -> DataFrame:
    """Slips of one status; null and unknown statuses match no value."""
    return slip.where(F.col("cod_ticket_status") == F.lit(int(status)))


def active_clients(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Ids of clients with at least one slip: the clients a full report covers.

    Slip ids are made distinct first (map-side, so a client owning a large share
    of all slips costs one row per task), then semi-joined with the clients.
    """
    ids = slip.select(CLIENT).where(F.col(CLIENT).isNotNull()).distinct()
    return ids.join(bettor.select(CLIENT), CLIENT, "left_semi")


def approx_active_clients(bettor: DataFrame, slip: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated number of active clients (HyperLogLog++), hence the report size.

    The slip rows whose client exists are kept by a semi-join, hot clients spread
    by slip id over many tasks, and their ids go straight into the sketch, whose
    relative standard deviation is ``relative_sd``.
    """
    ids = slip.select(CLIENT, "idt_ticket").where(F.col(CLIENT).isNotNull())
    active = skew_join(ids, bettor.select(CLIENT), CLIENT, "left_semi")
    return active.agg(F.approx_count_distinct(CLIENT, relative_sd).cast("double").alias("active_clients"))


def require_activity(bettor: DataFrame, slip: DataFrame, client_id: int, client_id_text: str | None = None) -> DataFrame:
    """Guard of an investigation: one row (idt_client, ticket_count) or an error.

    Raises :class:`NoTransactionsError` naming the id, with the same message
    whether the client is unknown or has no slip.  Runs one small job: both
    scans are filtered on the id.
    """
    counts = (
        restrict(slip, client_id)
        .groupBy(CLIENT)
        .agg(F.count(F.lit(1)).alias("ticket_count"))
        .join(restrict(bettor, client_id).select(CLIENT), CLIENT, "left_semi")
    )
    found = counts.limit(1).collect()
    if not found:
        raise NoTransactionsError(client_id_text if client_id_text is not None else str(client_id))
    row = found[0]
    return bettor.sparkSession.createDataFrame([(row[CLIENT], row["ticket_count"])], "idt_client bigint, ticket_count bigint")


# ---------------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) of the selections, used to test the plans.

REPORT_COLUMNS_SQL = "SELECT DISTINCT idt_client, nam_client, num_document FROM bettor"

FILTER_TICKET_TYPE_SQL = "SELECT * FROM slip WHERE cod_ticket_type = 1"
FILTER_TICKET_STATUS_SQL = "SELECT * FROM slip WHERE cod_ticket_status = 2"

ACTIVE_CLIENTS_SQL = """
SELECT DISTINCT s.idt_client FROM slip s
WHERE s.idt_client IN (SELECT idt_client FROM bettor)
"""

REQUIRE_ACTIVITY_SQL = """
SELECT idt_client, count(*) AS ticket_count FROM slip
WHERE idt_client = 5 AND idt_client IN (SELECT idt_client FROM bettor)
GROUP BY idt_client
"""
