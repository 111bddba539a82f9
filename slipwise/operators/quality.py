"""Data-quality checks of the exports, run before or beside the report.

The report silently drops or misplaces some rows (slips without a known client,
unknown type or status codes) and passes client text through unchecked.  These
operators make each such case visible, one distributed query each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipwise.functions.text import contains_line_breaking_text
from slipwise.operators.selection import CLIENT, active_clients, report_columns
from slipwise.operators.skew import skew_join
from slipwise.schema import LOST, MULTIPLE, PENDING, SIMPLE, SLIP, WON

KNOWN_TYPES = (SIMPLE, MULTIPLE)
KNOWN_STATUSES = (PENDING, WON, LOST)

# Reasons a slip row is quarantined, in the order they are checked.
QUARANTINE_REASONS = ("null_client", "unknown_client", "unknown_type", "unknown_status", "null_stake", "null_odd")


def _unknown(code: Column, known: tuple[int, ...]) -> Column:
    return code.isNull() | ~code.isin(*known)


def orphan_slips(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Slip rows the report drops: null client or a client no bettor row has.

    A left anti-join: a NULL key never matches, so null-client rows are kept
    too.  The slips of a client owning a large share of all slips are salted
    over many tasks.
    """
    orphans = skew_join(slip, bettor.select(CLIENT).distinct(), CLIENT, "left_anti")
    reason = F.when(F.col(CLIENT).isNull(), F.lit("null_client")).otherwise(F.lit("unknown_client"))
    return orphans.select(*[f.name for f in SLIP.fields], reason.alias("reason"))


def inactive_bettors(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Clients left out of the full report because no slip names them."""
    ids = slip.select(CLIENT).where(F.col(CLIENT).isNotNull()).distinct()
    return (
        bettor.select(CLIENT, "nam_client", "num_document", "dat_created")
        .dropDuplicates([CLIENT])
        .join(ids, CLIENT, "left_anti")
    )


def unknown_codes(slip: DataFrame) -> DataFrame:
    """Slip rows whose type or status code fits no line or bucket of the report."""
    bad = _unknown(F.col("cod_ticket_type"), KNOWN_TYPES) | _unknown(F.col("cod_ticket_status"), KNOWN_STATUSES)
    return slip.where(bad).select("idt_ticket", CLIENT, "cod_ticket_type", "cod_ticket_status")


def _repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys on two or more rows, with row count and count of distinct versions.

    Only ids are counted over all rows.  Rows of the few repeated ones are reduced to
    distinct versions, which spreads a hot key, and then grouped by key.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(key)
    versions = df.join(repeated, key, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("version_count")
    )
    return per_key.where(F.col("row_count") > 1)


def duplicate_bettor_ids(bettor: DataFrame) -> DataFrame:
    """Client ids on more than one bettor row, which would multiply figures."""
    return _repeated_keys(bettor, CLIENT)


def duplicate_slip_rows(slip: DataFrame) -> DataFrame:
    """Slip ids on more than one slip row; the report counts each occurrence."""
    return _repeated_keys(slip, "idt_ticket")


def unsafe_text_fields(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Names or documents of active clients that would corrupt the report file."""
    clients = report_columns(bettor).join(active_clients(bettor, slip), CLIENT, "left_semi")
    fields = F.array(
        F.struct(F.lit("nam_client").alias("field"), F.col("nam_client").alias("value")),
        F.struct(F.lit("num_document").alias("field"), F.col("num_document").alias("value")),
    )
    exploded = clients.select(CLIENT, F.inline(fields))
    return exploded.where(contains_line_breaking_text(F.col("value")))


# Layouts of the national tax document (\A and \z: no line break may follow).
FORMATTED_DOCUMENT = r"\A[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\z"
DIGITS_DOCUMENT = r"\A[0-9]{11}\z"


def document_format(document: Column) -> Column:
    """'formatted', 'digits', 'missing' or 'other'; check digits are not verified."""
    return (
        F.when(document.isNull() | (document == ""), F.lit("missing"))
        .when(document.rlike(FORMATTED_DOCUMENT), F.lit("formatted"))
        .when(document.rlike(DIGITS_DOCUMENT), F.lit("digits"))
        .otherwise(F.lit("other"))
    )


def document_format_check(bettor: DataFrame) -> DataFrame:
    """Layout of each client's tax document, which the report passes through."""
    clients = bettor.select(CLIENT, "num_document").dropDuplicates([CLIENT])
    return clients.select(CLIENT, "num_document", document_format(F.col("num_document")).alias("doc_format"))


def quarantine_reasons(known_client: Column) -> Column:
    """Array of the reasons that apply to a slip row (empty when none)."""
    client = F.col(CLIENT)
    checks = [
        ("null_client", client.isNull()),
        ("unknown_client", client.isNotNull() & known_client.isNull()),
        ("unknown_type", _unknown(F.col("cod_ticket_type"), KNOWN_TYPES)),
        ("unknown_status", _unknown(F.col("cod_ticket_status"), KNOWN_STATUSES)),
        ("null_stake", F.col("num_amount").isNull()),
        ("null_odd", F.col("num_final_odd").isNull()),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda reason: reason.isNotNull()
    )


def known_clients(bettor: DataFrame) -> DataFrame:
    """Distinct client ids flagged as known, to left-join slips against."""
    return bettor.select(CLIENT).distinct().withColumn("_known", F.lit(True))


def flag_slips(slips: DataFrame, known: DataFrame, salted: bool = True) -> DataFrame:
    """(idt_ticket, idt_client, reason) for each slip row and reason that applies.

    ``salted`` spreads hot clients over many tasks; a stream, whose batches
    are bounded, joins plainly.
    """
    if salted:
        tagged = skew_join(slips, known, CLIENT, "left")
    else:
        tagged = slips.join(known, CLIENT, "left")
    return tagged.select(
        "idt_ticket", CLIENT, F.explode(quarantine_reasons(F.col("_known"))).alias("reason")
    )


def slip_quarantine(bettor: DataFrame, slip: DataFrame) -> DataFrame:
    """Slip rows the report would drop or misplace, one row per reason."""
    return flag_slips(slip, known_clients(bettor))


def write_quarantine(bettor: DataFrame, slip: DataFrame, uri: str, fmt: str = "parquet") -> None:
    """Writes the quarantined rows with their reasons as a table at ``uri``.

    The report itself does not change: it reads the exports, not this table.
    """
    slip_quarantine(bettor, slip).write.mode("overwrite").format(fmt).save(uri)


# ---------------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) of the checks, used to test the plans.

ORPHAN_SLIPS_SQL = """
SELECT s.*, CASE WHEN s.idt_client IS NULL THEN 'null_client' ELSE 'unknown_client' END AS reason
FROM slip s
WHERE s.idt_client IS NULL OR s.idt_client NOT IN (SELECT idt_client FROM bettor)
"""

INACTIVE_BETTORS_SQL = """
SELECT DISTINCT idt_client, nam_client, num_document, dat_created FROM bettor
WHERE idt_client NOT IN (SELECT idt_client FROM slip WHERE idt_client IS NOT NULL)
"""

UNKNOWN_CODES_SQL = """
SELECT idt_ticket, idt_client, cod_ticket_type, cod_ticket_status FROM slip
WHERE cod_ticket_type IS NULL OR cod_ticket_type NOT IN (1, 2)
   OR cod_ticket_status IS NULL OR cod_ticket_status NOT IN (1, 2, 3)
"""

DUPLICATE_BETTOR_IDS_SQL = """
SELECT idt_client, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bettor b2 WHERE b2.idt_client = b.idt_client)) AS version_count
FROM bettor b GROUP BY idt_client HAVING count(*) > 1
"""

DUPLICATE_SLIP_ROWS_SQL = """
SELECT idt_ticket, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM slip s2 WHERE s2.idt_ticket = s.idt_ticket)) AS version_count
FROM slip s GROUP BY idt_ticket HAVING count(*) > 1
"""

UNSAFE_TEXT_FIELDS_SQL = """
WITH active AS (
    SELECT DISTINCT b.idt_client, b.nam_client, b.num_document FROM bettor b
    WHERE b.idt_client IN (SELECT idt_client FROM slip)
)
SELECT idt_client, 'nam_client' AS field, nam_client AS value FROM active
WHERE nam_client LIKE '%|%' OR nam_client LIKE '%' || chr(10) || '%' OR nam_client LIKE '%' || chr(13) || '%'
UNION ALL
SELECT idt_client, 'num_document', num_document FROM active
WHERE num_document LIKE '%|%' OR num_document LIKE '%' || chr(10) || '%' OR num_document LIKE '%' || chr(13) || '%'
"""

DOCUMENT_FORMAT_CHECK_SQL = """
SELECT DISTINCT idt_client, num_document,
       CASE WHEN num_document IS NULL OR num_document = '' THEN 'missing'
            WHEN regexp_full_match(num_document, '[0-9]{3}\\.[0-9]{3}\\.[0-9]{3}-[0-9]{2}') THEN 'formatted'
            WHEN regexp_full_match(num_document, '[0-9]{11}') THEN 'digits'
            ELSE 'other' END AS doc_format
FROM bettor
"""

SLIP_QUARANTINE_SQL = """
WITH flagged AS (
    SELECT s.idt_ticket, s.idt_client,
           s.idt_client IS NULL AS null_client,
           s.idt_client IS NOT NULL AND s.idt_client NOT IN (SELECT idt_client FROM bettor) AS unknown_client,
           s.cod_ticket_type IS NULL OR s.cod_ticket_type NOT IN (1, 2) AS unknown_type,
           s.cod_ticket_status IS NULL OR s.cod_ticket_status NOT IN (1, 2, 3) AS unknown_status,
           s.num_amount IS NULL AS null_stake,
           s.num_final_odd IS NULL AS null_odd
    FROM slip s
)
SELECT idt_ticket, idt_client, 'null_client' AS reason FROM flagged WHERE null_client
UNION ALL SELECT idt_ticket, idt_client, 'unknown_client' FROM flagged WHERE unknown_client
UNION ALL SELECT idt_ticket, idt_client, 'unknown_type' FROM flagged WHERE unknown_type
UNION ALL SELECT idt_ticket, idt_client, 'unknown_status' FROM flagged WHERE unknown_status
UNION ALL SELECT idt_ticket, idt_client, 'null_stake' FROM flagged WHERE null_stake
UNION ALL SELECT idt_ticket, idt_client, 'null_odd' FROM flagged WHERE null_odd
"""
