"""The regulatory report: four pipe-delimited lines per active client.

One plan serves every mode::

    slip --groupBy(idt_client) conditional aggregates--+
    bettor --id, name, document, once per id-----------+-- inner join
        -> render header, simple, multiple and summary lines
        -> posexplode into (idt_client, line_no, line)

The number of Spark jobs does not depend on the number of clients, and no
client's rows are collected anywhere.  ``exact=True`` (the default) computes
with the declared decimal columns; ``exact=False`` casts money and odds to
double first, reproducing a job that infers double columns from CSV text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwise.functions.measures import AMOUNT, ODD
from slipwise.functions.text import header_line, summary_line, type_line
from slipwise.operators.metrics import PER_CLIENT_SQL, client_metrics, sql_mean
from slipwise.operators.selection import CLIENT, active_clients, require_activity
from slipwise.schema import MULTIPLE, SIMPLE

LINE_COLUMNS = ("idt_client", "line_no", "line")


def as_double(slip: DataFrame) -> DataFrame:
    """Money and odds as doubles, as a job with inferred CSV types sees them."""
    return slip.withColumn(AMOUNT, F.col(AMOUNT).cast("double")).withColumn(ODD, F.col(ODD).cast("double"))


def _type_line(metrics: DataFrame, code: int, prefix: str, exact: bool):
    c = metrics
    return type_line(
        code,
        c[f"{prefix}ticket_count"],
        c[f"{prefix}pending_count"],
        c[f"{prefix}won_count"],
        c[f"{prefix}lost_count"],
        c[f"{prefix}total_stake"],
        c[f"{prefix}average_odd"],
        c[f"{prefix}winning_payout"],
        exact,
    )


def render_records(metrics: DataFrame, exact: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """(idt_client, header, simple, multiple, summary) from typed client metrics; ``keep`` passes columns on."""
    m = metrics
    return m.select(
        *keep,
        CLIENT,
        header_line(m[CLIENT], m["nam_client"], m["num_document"], m["ticket_count"]).alias("header"),
        _type_line(m, SIMPLE, "simple_", exact).alias("simple"),
        _type_line(m, MULTIPLE, "multiple_", exact).alias("multiple"),
        summary_line(m["total_stake"], m["average_odd"], m["winning_payout"], exact).alias("summary"),
    )


def records(bettor: DataFrame, slip: DataFrame, clients: int | DataFrame | None = None, exact: bool = True) -> DataFrame:
    if not exact:
        slip = as_double(slip)
    return render_records(client_metrics(bettor, slip, clients, exact), exact)


def blocks_to_lines(records_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stacks each client's four records into rows (idt_client, line_no, line), after the columns ``keep``."""
    stacked = records_df.select(
        *keep, CLIENT, F.posexplode(F.array("header", "simple", "multiple", "summary")).alias("pos", "line")
    )
    return stacked.select(*keep, CLIENT, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def header_record(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Header line of each active client: ``|id|name|document|slip count|``."""
    return records(bettor, slip).select(CLIENT, F.col("header").alias("line"))


def type_record(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Simple and multiple lines of each active client, two rows per client."""
    recs = records(bettor, slip)
    return recs.select(
        CLIENT,
        F.inline(
            F.array(
                F.struct(F.lit(SIMPLE).alias("cod_ticket_type"), F.col("simple").alias("line")),
                F.struct(F.lit(MULTIPLE).alias("cod_ticket_type"), F.col("multiple").alias("line")),
            )
        ),
    )


def summary_record(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Summary line of each active client: ``|stake|odd|payout|`` over all slips."""
    return records(bettor, slip).select(CLIENT, F.col("summary").alias("line"))


def client_block(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Each active client's four records as one ordered array."""
    return records(bettor, slip).select(CLIENT, F.array("header", "simple", "multiple", "summary").alias("lines"))


def full_report(bettor: DataFrame, slip: DataFrame, exact: bool = True) -> DataFrame:
    """The report of every active client as rows (idt_client, line_no, line).

    File order is ``idt_client`` ascending, then ``line_no``; the sink sorts.
    """
    return blocks_to_lines(records(bettor, slip, exact=exact))


def full_report_double(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """The full report computed in double precision, as inferred CSV types do."""
    return full_report(bettor, slip, exact=False)


def report_for_clients(bettor: DataFrame, slip: DataFrame, clients: DataFrame, exact: bool = True) -> DataFrame:
    """Report blocks of the client ids in ``clients`` (a one-column DataFrame).

    Both scans are semi-joined with the ids before aggregating.
    """
    return blocks_to_lines(records(bettor, slip, clients, exact))


def parse_client_id(text: str) -> int:
    """The id in a raw client-id text: optional sign, ASCII digits, 64-bit range.

    Leading zeros are allowed (``"005"`` is 5).  Raises ``ValueError`` otherwise.
    """
    body = text[1:] if text[:1] in "+-" else text
    if not body or not body.isascii() or not body.isdigit():
        raise ValueError(f"invalid client id {text!r}")
    digits = body.lstrip("0") or "0"  # Python converts no text of more than a few thousand digits
    value = int(text[: -len(body)] + digits) if len(digits) < 20 else 2**63
    if not -(2**63) <= value < 2**63:
        raise ValueError(f"invalid client id {text!r}: out of 64-bit range")
    return value


def investigation_report(bettor: DataFrame, slip: DataFrame, client_id_text: str, exact: bool = True) -> DataFrame:
    """The four report lines of one client under investigation.

    ``client_id_text`` is the raw id text.  An invalid text raises
    ``ValueError``; an unknown client or one without slips raises
    ``NoTransactionsError`` naming the text.  The check runs one small
    job whose scans are filtered on the id; the returned lines are built by the
    same plan as the full report, restricted to the id.
    """
    client_id = parse_client_id(client_id_text)
    require_activity(bettor, slip, client_id, client_id_text)
    return blocks_to_lines(records(bettor, slip, client_id, exact))


def investigation_metrics(bettor: DataFrame, slip: DataFrame, client_id: int) -> DataFrame:
    """Typed figures of one client under investigation, or an error."""
    require_activity(bettor, slip, client_id)
    return client_metrics(bettor, slip, client_id)


def report_line_count(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Number of lines of the full report, as one row: four for each active client."""
    return active_clients(bettor, slip).agg((F.count(F.lit(1)) * 4).alias("line_count"))


def concat_blocks(*reports: DataFrame) -> DataFrame:
    """Concatenates separately built reports; equal lines all survive."""
    out = reports[0].select(*LINE_COLUMNS)
    for other in reports[1:]:
        out = out.unionByName(other.select(*LINE_COLUMNS))
    return out


def report_order(report: DataFrame) -> DataFrame:
    """Numbers report lines in file order: client id numerically, then line_no."""
    from slipwise.operators.ordering import number_rows

    numbered = number_rows(report.select(*LINE_COLUMNS), [CLIENT, "line_no"])
    return numbered.select("position", *LINE_COLUMNS)


# ---------------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) of the report text, used to test the plans.



def _sql_text(value: str) -> str:
    return f"coalesce(regexp_replace(CAST({value} AS VARCHAR), '0$', ''), '0')"


def _sql_type_line(code: int, p: str) -> str:
    parts = [
        f"'{code}'",
        f"CAST({p}_n AS VARCHAR)",
        f"CAST({p}_pending AS VARCHAR)",
        f"CAST({p}_won AS VARCHAR)",
        f"CAST({p}_lost AS VARCHAR)",
        _sql_text(f"CAST({p}_stake AS DECIMAL(38,2))"),
        _sql_text(sql_mean(f"{p}_odd_sum", f"{p}_odd_n")),
        _sql_text(f"CAST(round({p}_payout, 2) AS DECIMAL(38,2))"),
    ]
    return "'|' || " + " || '|' || ".join(parts) + " || '|'"


_SQL_SUMMARY_LINE = (
    "'|' || "
    + " || '|' || ".join(
        [
            _sql_text("CAST(all_stake AS DECIMAL(38,2))"),
            _sql_text(sql_mean("all_odd_sum", "all_odd_n")),
            _sql_text("CAST(round(all_payout, 2) AS DECIMAL(38,2))"),
        ]
    )
    + " || '|'"
)
_SQL_HEADER_LINE = (
    "'|' || CAST(idt_client AS VARCHAR) || '|' || coalesce(nam_client, 'null') || '|' || "
    "coalesce(num_document, 'null') || '|' || CAST(all_n AS VARCHAR) || '|'"
)

RECORDS_SQL = (
    PER_CLIENT_SQL
    + f""", records AS (
    SELECT idt_client,
           {_SQL_HEADER_LINE} AS header,
           {_sql_type_line(1, 'simple')} AS simple,
           {_sql_type_line(2, 'multiple')} AS multiple,
           {_SQL_SUMMARY_LINE} AS summary
    FROM per_client
)
"""
)

FULL_REPORT_SQL = (
    RECORDS_SQL
    + """
SELECT idt_client, 1 AS line_no, header AS line FROM records
UNION ALL SELECT idt_client, 2, simple FROM records
UNION ALL SELECT idt_client, 3, multiple FROM records
UNION ALL SELECT idt_client, 4, summary FROM records
"""
)

HEADER_RECORD_SQL = RECORDS_SQL + "SELECT idt_client, header AS line FROM records"
SUMMARY_RECORD_SQL = RECORDS_SQL + "SELECT idt_client, summary AS line FROM records"
TYPE_RECORD_SQL = (
    RECORDS_SQL
    + "SELECT idt_client, 1 AS cod_ticket_type, simple AS line FROM records "
    + "UNION ALL SELECT idt_client, 2, multiple FROM records"
)
CLIENT_BLOCK_SQL = RECORDS_SQL + "SELECT idt_client, [header, simple, multiple, summary] AS lines FROM records"
REPORT_LINE_COUNT_SQL = "SELECT count(*) AS line_count FROM (" + FULL_REPORT_SQL + ")"
REPORT_ORDER_SQL = (
    "SELECT row_number() OVER (ORDER BY idt_client, line_no) AS position, idt_client, line_no, line FROM ("
    + FULL_REPORT_SQL
    + ")"
)
INVESTIGATION_REPORT_SQL = "SELECT * FROM (" + FULL_REPORT_SQL + ") WHERE idt_client = 5"
