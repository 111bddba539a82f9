"""The report job: parameters in, one published report file out.

``run`` reproduces the operator's batch job end to end:

1. resolve the raw parameter text (``{}`` -> full report, otherwise one
   client under investigation), failing on bad parameters before any read;
2. load all four exports -- clients, slips, bets and legs -- failing, before
   anything is built, when one is missing;
3. build the full or the investigation report with one plan;
4. write it as one ordered text file and publish it under the caller's file
   name, replacing only that file;
5. log and return the number of lines.

Nothing is written when any step fails, and an earlier report stays in place.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from slipwise.operators.selection import NoTransactionsError
from slipwise.plans.inquiries import resolve_text
from slipwise.plans.report import full_report, investigation_report
from slipwise.sinks.text import publish_rows
from slipwise.sources.csv import load_csv_exports
from slipwise.sources.tables import Exports, load_tables, register_tables

log = logging.getLogger(__name__)

DEFAULT_FILE_NAME = "report.txt"


class InvalidParametersError(ValueError):
    """The parameter text is not a valid request."""


class UnsafeExportError(ValueError):
    """Strict mode found data the report cannot carry faithfully."""


def check_exports(exports: Exports) -> None:
    """Raises :class:`UnsafeExportError` before anything is written when a client id
    has two different versions (its figures would be multiplied) or an active
    client's name or document holds a pipe or line break (the record would break).

    Two small jobs, each stopping at the first offending row.
    """
    from pyspark.sql import functions as F

    from slipwise.operators.quality import duplicate_bettor_ids, unsafe_text_fields

    clashing = duplicate_bettor_ids(exports.bettor).where(F.col("version_count") > 1).limit(1).collect()
    if clashing:
        raise UnsafeExportError(f"client id {clashing[0]['idt_client']} has {clashing[0]['version_count']} different versions")
    unsafe = unsafe_text_fields(exports.bettor, exports.slip).limit(1).collect()
    if unsafe:
        raise UnsafeExportError(f"client {unsafe[0]['idt_client']}: {unsafe[0]['field']} holds a pipe or line break")


@dataclass
class JobResult:
    mode: str
    client_id: int | None
    line_count: int
    target: str
    report: DataFrame


def load_exports(spark: SparkSession, input_root: str, fmt: str = "parquet") -> Exports:
    if fmt == "csv":
        return load_csv_exports(spark, input_root)
    return load_tables(spark, input_root, fmt=fmt)


def resolve_parameters(spark: SparkSession, parameters: str | None) -> dict:
    """Mode and id of the raw parameter text; raises on invalid parameters."""
    resolved = resolve_text(spark, "{}" if parameters is None else parameters)
    if resolved["mode"] == "error":
        raise InvalidParametersError(f"{resolved['error']}: parameters {parameters!r}, client id {resolved['id_text']!r}")
    return resolved


def build_report(exports: Exports, resolved: dict, exact: bool = True) -> tuple[str, int | None, DataFrame]:
    """Builds the full or the investigation report chosen by ``resolved``."""
    if resolved["mode"] == "full":
        return "full", None, full_report(exports.bettor, exports.slip, exact)
    report = investigation_report(exports.bettor, exports.slip, resolved["id_text"], exact)
    return "client", resolved["idt_client"], report


def run(
    spark: SparkSession,
    input_root: str,
    output_dir: str,
    parameters: str | None = "{}",
    file_name: str = DEFAULT_FILE_NAME,
    fmt: str = "parquet",
    exact: bool = True,
    strict: bool = False,
) -> JobResult:
    """Runs the report job and publishes ``output_dir/file_name``.

    ``strict`` adds :func:`check_exports` before building: text is otherwise
    copied verbatim and repeated bettor rows are taken once per id.
    """
    resolved = resolve_parameters(spark, parameters)
    exports = load_exports(spark, input_root, fmt)
    register_tables(exports)
    if strict:
        check_exports(exports)
    mode, client_id, report = build_report(exports, resolved, exact)
    report, count = publish_rows(report, output_dir, file_name)
    log.info("report mode=%s client=%s lines=%d", mode, client_id, count)
    return JobResult(mode, client_id, count, f"{output_dir.rstrip('/')}/{file_name}", report)


__all__ = ["InvalidParametersError", "JobResult", "UnsafeExportError", "check_exports", "NoTransactionsError", "build_report", "load_exports", "resolve_parameters", "run"]
