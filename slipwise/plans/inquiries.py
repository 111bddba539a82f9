"""Resolving the job's raw parameter text into a report mode.

A regulator's request carries the job's parameter text, a JSON object with at
most the key ``investigationClientIdt``:

* ``{}``, a missing key or a JSON null      -> mode ``full``;
* a string or number                        -> its text is the client id;
* anything else (bad or truncated JSON, other keys, an object or array value)
                                            -> error ``invalid_parameters``.

An id text must be an optional sign and ASCII digits (leading zeros allowed)
within 64-bit range, else error ``invalid_client_id``; an id that is not an
active client gives error ``no_transactions``; otherwise mode ``client``.

The rules are column expressions, so a table of requests resolves in one
distributed query; the activity check is a join with the slips of just the
requested ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipwise.operators.selection import CLIENT
from slipwise.operators.skew import skew_join
from slipwise.plans.report import report_for_clients
from slipwise.sources.storage import checkpoint_dir

ID_KEY = "investigationClientIdt"

# The whole accepted grammar: an object with no key or with the one allowed key
# bound to a JSON string, number, null or boolean; white space anywhere JSON
# allows it.  Nested values, other or repeated keys and trailing text all fail.
# Possessive repeats keep the match from growing the stack with a long text.
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_JSON_SCALAR = rf"(?:{_JSON_STRING}|{_JSON_NUMBER}|null|true|false)"
PARAMETERS_GRAMMAR = rf'\A[ \t\r\n]*\{{[ \t\r\n]*(?:"{ID_KEY}"[ \t\r\n]*:[ \t\r\n]*{_JSON_SCALAR}[ \t\r\n]*)?\}}[ \t\r\n]*\z'
CLIENT_ID_TEXT = r"\A[+-]?[0-9]+\z"

RESOLUTION_COLUMNS = ("mode", "idt_client", "error", "id_text")


def parse_parameters(text: Column) -> Column:
    """Struct(valid, id_text) for raw parameter text.

    ``id_text`` is the id as written (a JSON string decoded, a number as its
    text) or NULL for the full report.
    """
    valid = text.isNotNull() & text.rlike(PARAMETERS_GRAMMAR)
    decoded = F.from_json(text, "map<string,string>", {"allowSingleQuotes": "false"})
    id_text = F.when(valid, decoded[ID_KEY])
    return F.struct((valid & decoded.isNotNull()).alias("valid"), id_text.alias("id_text"))


def resolve_syntax(text: Column) -> Column:
    """Struct(mode, idt_client, error, id_text) before the activity check.

    ``mode`` is ``full``, ``client`` (a well-formed id, not yet checked) or
    ``error``.
    """
    parsed = parse_parameters(text)
    id_text = parsed["id_text"]
    well_formed = id_text.rlike(CLIENT_ID_TEXT)
    client_id = F.when(well_formed, id_text.try_cast("bigint"))
    mode = (
        F.when(~parsed["valid"], F.lit("error"))
        .when(id_text.isNull(), F.lit("full"))
        .when(client_id.isNull(), F.lit("error"))
        .otherwise(F.lit("client"))
    )
    error = F.when(~parsed["valid"], F.lit("invalid_parameters")).when(
        id_text.isNotNull() & client_id.isNull(), F.lit("invalid_client_id")
    )
    return F.struct(
        mode.alias("mode"),
        F.when(mode == "client", client_id).alias("idt_client"),
        error.alias("error"),
        id_text.alias("id_text"),
    )


def _active_among(bettor: DataFrame, slip: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidate ids (column idt_client) that are active clients.

    Slip ids are made distinct first, map-side, so a client owning a large
    share of all slips is one row per task before the semi-join.
    """
    ids = candidates.select(CLIENT).where(F.col(CLIENT).isNotNull()).distinct()
    slip_ids = slip.select(CLIENT).where(F.col(CLIENT).isNotNull()).distinct()
    with_slips = ids.join(slip_ids, CLIENT, "left_semi")
    return with_slips.join(bettor.select(CLIENT), CLIENT, "left_semi").withColumn("_active", F.lit(True))


def resolve_requests(
    bettor: DataFrame,
    slip: DataFrame,
    requests: DataFrame,
    text_col: str = "des_parameters",
    active_ids: DataFrame | None = None,
) -> DataFrame:
    """Adds mode, idt_client, error and id_text to each request row.

    ``active_ids`` (one column of active client ids), when given, replaces
    the lookup in the slips: a stream of requests computes it once.
    """
    syntax = requests.withColumn("_r", resolve_syntax(F.col(text_col))).select(
        "*", *[F.col("_r")[name].alias(f"_{name}") for name in RESOLUTION_COLUMNS]
    ).drop("_r")
    candidates = syntax.select(F.col("_idt_client").alias(CLIENT))
    if active_ids is None:
        active = _active_among(bettor, slip, candidates)
    else:
        ids = candidates.where(F.col(CLIENT).isNotNull()).distinct()
        active = ids.join(active_ids.select(F.col(active_ids.columns[0]).alias(CLIENT)), CLIENT, "left_semi").withColumn(
            "_active", F.lit(True)
        )
    # Many requests may name the same (hot) client: salted, so they spread.
    checked = skew_join(syntax, active.select(F.col(CLIENT).alias("_idt_client"), "_active"), "_idt_client", "left")
    inactive = (F.col("_mode") == "client") & F.col("_active").isNull()
    return checked.select(
        *[F.col(c) for c in requests.columns],
        F.when(inactive, F.lit("error")).otherwise(F.col("_mode")).alias("mode"),
        F.when(~inactive, F.col("_idt_client")).alias("idt_client"),
        F.when(inactive, F.lit("no_transactions")).otherwise(F.col("_error")).alias("error"),
        F.col("_id_text").alias("id_text"),
    )


def inquiry_resolution(bettor: DataFrame, slip: DataFrame, inquiry: DataFrame) -> DataFrame:
    """Mode, client and error of every regulator inquiry."""
    resolved = resolve_requests(bettor, slip, inquiry)
    return resolved.select("idt_inquiry", "mode", CLIENT, "error")


def resolve_text(spark: SparkSession, text: str | None) -> dict:
    """Resolves one parameter text (syntax only) with the same rules as a table."""
    df = spark.createDataFrame([(text,)], "des_parameters string")
    row = df.select(resolve_syntax(F.col("des_parameters")).alias("r")).select("r.*").first()
    return row.asDict()


def batch_investigation_reports(
    bettor: DataFrame,
    slip: DataFrame,
    inquiry: DataFrame,
    errors_uri: str | None = None,
) -> DataFrame:
    """One report block per inquiry naming an active client, in one run.

    Inquiries naming the same client each get their own block.  Failed
    inquiries (mode ``error``) are written with their idt_inquiry and error to
    ``errors_uri`` when given.
    """
    checkpoint_dir(inquiry.sparkSession)
    resolved = resolve_requests(bettor, slip, inquiry).checkpoint()
    if errors_uri is not None:
        failures = resolved.where(F.col("mode") == "error").select("idt_inquiry", "des_parameters", "error")
        failures.write.mode("overwrite").parquet(errors_uri)
    wanted = resolved.where(F.col("mode") == "client").select("idt_inquiry", CLIENT)
    blocks = report_for_clients(bettor, slip, wanted.select(CLIENT).distinct())
    return skew_join(wanted, blocks, CLIENT, "inner").select("idt_inquiry", CLIENT, "line_no", "line")
