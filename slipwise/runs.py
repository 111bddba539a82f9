"""Ready-to-run entry points: read the exports under a folder, return a result.

Each function takes a ``SparkSession`` and the folder holding the exports
(``bettor``, ``slip``, ``slip_leg``, ``wager`` and ``inquiry`` as Parquet) and
returns the DataFrame of one report, figure set or check.  They are thin: the
work is in :mod:`slipwise.operators` and :mod:`slipwise.plans`.  Functions with
a parameter (a client id, a code) take it as a keyword with the usual value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipwise.operators import accounts as _accounts
from slipwise.operators import behaviour as _behaviour
from slipwise.operators import legs as _legs
from slipwise.operators import metrics as _metrics
from slipwise.operators import periods as _periods
from slipwise.operators import quality as _quality
from slipwise.operators import selection as _selection
from slipwise.plans import evidence as _evidence
from slipwise.plans import filings as _filings
from slipwise.plans import inquiries as _inquiries
from slipwise.plans import report as _report
from slipwise.sinks import text as _sinks
from slipwise.sources import storage as _storage
from slipwise.sources.tables import load_tables, read_table, register_tables, registered_row_counts

HOT_CLIENT = 5  # the shop's counter account, the usual investigation


def _clients_and_slips(spark: SparkSession, root: str):
    t = load_tables(spark, root, names=("bettor", "slip"))
    return t.bettor, t.slip


def _legs_tables(spark: SparkSession, root: str):
    t = load_tables(spark, root, names=("slip", "slip_leg", "wager"))
    return t.slip, t.slip_leg, t.wager


# --- the report and its records ---------------------------------------------------


def _publish(report: DataFrame, output_dir: str | None, file_name: str) -> DataFrame:
    """Publishes a report and returns the rows written, without building them again."""
    output_dir = output_dir or _storage.scratch_dir(report.sparkSession, "reports")
    return _sinks.publish_rows(report, output_dir, file_name)[0]


def full_report(spark: SparkSession, root: str, output_dir: str | None = None, file_name: str = "report.txt") -> DataFrame:
    """Publishes the report of every active client as ``output_dir/file_name`` (a fresh
    scratch folder by default) and returns its lines."""
    return _publish(_report.full_report(*_clients_and_slips(spark, root)), output_dir, file_name)


def full_report_double(spark: SparkSession, root: str) -> DataFrame:
    return _report.full_report_double(*_clients_and_slips(spark, root))


def investigation_report(
    spark: SparkSession,
    root: str,
    client_id_text: str = str(HOT_CLIENT),
    output_dir: str | None = None,
    file_name: str = "investigation.txt",
) -> DataFrame:
    """Publishes the four lines of one client and returns them.

    An invalid id, or one without slips, raises an error and leaves an earlier file.
    """
    report = _report.investigation_report(*_clients_and_slips(spark, root), client_id_text)
    return _publish(report, output_dir, file_name)


def header_record(spark: SparkSession, root: str) -> DataFrame:
    return _report.header_record(*_clients_and_slips(spark, root))


def type_record(spark: SparkSession, root: str) -> DataFrame:
    return _report.type_record(*_clients_and_slips(spark, root))


def summary_record(spark: SparkSession, root: str) -> DataFrame:
    return _report.summary_record(*_clients_and_slips(spark, root))


def client_block(spark: SparkSession, root: str) -> DataFrame:
    return _report.client_block(*_clients_and_slips(spark, root))


def report_line_count(spark: SparkSession, root: str) -> DataFrame:
    return _report.report_line_count(*_clients_and_slips(spark, root))


def report_order(spark: SparkSession, root: str) -> DataFrame:
    return _report.report_order(_report.full_report(*_clients_and_slips(spark, root)))


def text_sink(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Writes the full report into ``folder`` (a fresh scratch folder by default)
    and reads the written file back as (position, line)."""
    folder = folder or _storage.scratch_dir(spark, "text-sink")
    _sinks.write_lines(_report.full_report(*_clients_and_slips(spark, root)), folder)
    (part,) = _sinks.part_files(spark, folder)
    return _sinks.read_lines(spark, _storage.join_uri(folder, part))


def uri_storage(spark: SparkSession, root: str, output_dir: str | None = None, endpoint: str | None = None) -> DataFrame:
    """Loads all four exports and publishes the report through fully qualified URIs.

    The object-store settings (endpoint, path-style access) are applied to the
    session; a plain path is qualified by the default file system first.  The
    published file is read back as (position, line).
    """
    _storage.configure_object_store(spark, endpoint=endpoint, path_style_access=True)
    root_uri = qualify(spark, root)
    output_dir = qualify(spark, output_dir or _storage.scratch_dir(spark, "uri-storage"))
    exports = load_tables(spark, root_uri)
    register_tables(exports)
    _sinks.publish(_report.full_report(exports.bettor, exports.slip), output_dir, "report.txt")
    return _sinks.read_lines(spark, _storage.join_uri(output_dir, "report.txt"))


def qualify(spark: SparkSession, path: str) -> str:
    p = _storage.hadoop_path(spark, path)
    fs = _storage.file_system(spark, path)
    return str(fs.makeQualified(p).toString())


# --- typed figures ----------------------------------------------------------------


def client_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _metrics.client_metrics(*_clients_and_slips(spark, root))


def investigation_metrics(spark: SparkSession, root: str, client_id: int = HOT_CLIENT) -> DataFrame:
    return _report.investigation_metrics(*_clients_and_slips(spark, root), client_id)


def client_ticket_count(spark: SparkSession, root: str) -> DataFrame:
    return _metrics.client_ticket_count(*_clients_and_slips(spark, root))


def type_ticket_count(spark: SparkSession, root: str) -> DataFrame:
    return _metrics.type_ticket_count(*_clients_and_slips(spark, root))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return _metrics.status_counts(*_clients_and_slips(spark, root))


def type_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return _metrics.type_breakdown(*_clients_and_slips(spark, root))


def client_summary(spark: SparkSession, root: str) -> DataFrame:
    return _metrics.client_summary(*_clients_and_slips(spark, root))


def client_measure_rollup(spark: SparkSession, root: str) -> DataFrame:
    return _metrics.client_measure_rollup(*_clients_and_slips(spark, root))


def total_stake(spark: SparkSession, root: str) -> DataFrame:
    return _metrics.total_stake(*_clients_and_slips(spark, root))


def average_odd(spark: SparkSession, root: str) -> DataFrame:
    return _metrics.average_odd(*_clients_and_slips(spark, root))


def winning_payout(spark: SparkSession, root: str) -> DataFrame:
    return _metrics.winning_payout(*_clients_and_slips(spark, root))


def report_grand_total(spark: SparkSession, root: str) -> DataFrame:
    return _metrics.report_grand_total(*_clients_and_slips(spark, root))


def measure_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    from slipwise.functions.measures import gross_return

    slip = read_table(spark, root, "slip")
    return slip.select("idt_ticket", "cod_ticket_status", gross_return().alias("gross_return"))


def measure_text(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import functions as F

    from slipwise.functions.text import measure_text as render

    slip = read_table(spark, root, "slip")
    return slip.select("idt_ticket", render(F.col("num_amount")).alias("amount_text"))


# --- selections and joins ---------------------------------------------------------


def report_columns(spark: SparkSession, root: str) -> DataFrame:
    return _selection.report_columns(read_table(spark, root, "bettor"))


def client_tickets(spark: SparkSession, root: str) -> DataFrame:
    return _selection.client_tickets(*_clients_and_slips(spark, root))


def filter_client(spark: SparkSession, root: str, client_id: int = HOT_CLIENT) -> DataFrame:
    return _selection.filter_client(*_clients_and_slips(spark, root), client_id)


def filter_ticket_type(spark: SparkSession, root: str, ticket_type: int = 1) -> DataFrame:
    return _selection.filter_ticket_type(read_table(spark, root, "slip"), ticket_type)


def filter_ticket_status(spark: SparkSession, root: str, status: int = 2) -> DataFrame:
    return _selection.filter_ticket_status(read_table(spark, root, "slip"), status)


def require_activity(spark: SparkSession, root: str, client_id: int = HOT_CLIENT) -> DataFrame:
    return _selection.require_activity(*_clients_and_slips(spark, root), client_id)


def active_clients(spark: SparkSession, root: str) -> DataFrame:
    return _selection.active_clients(*_clients_and_slips(spark, root))


def approx_active_clients(spark: SparkSession, root: str) -> DataFrame:
    return _selection.approx_active_clients(*_clients_and_slips(spark, root))


def register_tables_counts(spark: SparkSession, root: str) -> DataFrame:
    """Registers the four exports under their source names; row count of each."""
    register_tables(load_tables(spark, root))
    return registered_row_counts(spark)


# --- data quality -----------------------------------------------------------------


def orphan_slips(spark: SparkSession, root: str) -> DataFrame:
    return _quality.orphan_slips(*_clients_and_slips(spark, root))


def inactive_bettors(spark: SparkSession, root: str) -> DataFrame:
    return _quality.inactive_bettors(*_clients_and_slips(spark, root))


def unknown_codes(spark: SparkSession, root: str) -> DataFrame:
    return _quality.unknown_codes(read_table(spark, root, "slip"))


def duplicate_bettor_ids(spark: SparkSession, root: str) -> DataFrame:
    return _quality.duplicate_bettor_ids(read_table(spark, root, "bettor"))


def duplicate_slip_rows(spark: SparkSession, root: str) -> DataFrame:
    return _quality.duplicate_slip_rows(read_table(spark, root, "slip"))


def unsafe_text_fields(spark: SparkSession, root: str) -> DataFrame:
    return _quality.unsafe_text_fields(*_clients_and_slips(spark, root))


def document_format_check(spark: SparkSession, root: str) -> DataFrame:
    return _quality.document_format_check(read_table(spark, root, "bettor"))


def slip_quarantine(spark: SparkSession, root: str, table_uri: str | None = None) -> DataFrame:
    """Writes the quarantine table (to a scratch folder by default) and returns it."""
    bettor, slip = _clients_and_slips(spark, root)
    table_uri = table_uri or _storage.scratch_dir(spark, "slip-quarantine")
    _quality.write_quarantine(bettor, slip, table_uri)
    return spark.read.parquet(table_uri)


# --- legs and bets ----------------------------------------------------------------


def slip_legs(spark: SparkSession, root: str) -> DataFrame:
    return _legs.slip_legs(*_legs_tables(spark, root))


def leg_count_per_slip(spark: SparkSession, root: str) -> DataFrame:
    slip, slip_leg, _ = _legs_tables(spark, root)
    return _legs.leg_count_per_slip(slip, slip_leg)


def slip_odds_check(spark: SparkSession, root: str) -> DataFrame:
    return _legs.slip_odds_check(*_legs_tables(spark, root))


def slip_type_leg_check(spark: SparkSession, root: str) -> DataFrame:
    slip, slip_leg, _ = _legs_tables(spark, root)
    return _legs.slip_type_leg_check(slip, slip_leg)


def orphan_legs(spark: SparkSession, root: str) -> DataFrame:
    return _legs.orphan_legs(*_legs_tables(spark, root))


def bet_leg_counts(spark: SparkSession, root: str) -> DataFrame:
    _, slip_leg, wager = _legs_tables(spark, root)
    return _legs.bet_leg_counts(slip_leg, wager)


def top_bets_by_legs(spark: SparkSession, root: str) -> DataFrame:
    _, slip_leg, wager = _legs_tables(spark, root)
    return _legs.top_bets_by_legs(slip_leg, wager)


# --- periods and filings ----------------------------------------------------------


def monthly_filings(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Publishes each month's original and amended report as files in ``output_dir``
    (a fresh scratch folder by default) and returns their lines."""
    slip_export = read_table(spark, root, "slip_export")
    lines = _filings.monthly_filings(*_clients_and_slips(spark, root), slip_export)
    return _filings.publish_filings(lines, output_dir or _storage.scratch_dir(spark, "filings"))


def client_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    return _periods.client_activity_by_month(*_clients_and_slips(spark, root))


def late_slips(spark: SparkSession, root: str) -> DataFrame:
    return _periods.late_slips(read_table(spark, root, "slip"), read_table(spark, root, "slip_export"))


def daily_liability(spark: SparkSession, root: str) -> DataFrame:
    return _periods.daily_liability(read_table(spark, root, "slip"))


# --- behaviour --------------------------------------------------------------------


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    return _accounts.linked_accounts(*_clients_and_slips(spark, root))


def shared_combinations(spark: SparkSession, root: str) -> DataFrame:
    return _behaviour.shared_combinations(read_table(spark, root, "slip"), read_table(spark, root, "slip_leg"))


def stake_jumps(spark: SparkSession, root: str) -> DataFrame:
    return _behaviour.stake_jumps(read_table(spark, root, "slip"))


def betting_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _behaviour.betting_sessions(read_table(spark, root, "slip"))


# --- inquiries --------------------------------------------------------------------


def inquiry_resolution(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, names=("bettor", "slip", "inquiry"))
    return _inquiries.inquiry_resolution(t.bettor, t.slip, t.inquiry)


def batch_investigation_reports(spark: SparkSession, root: str, errors_uri: str | None = None) -> DataFrame:
    """Report blocks of every inquiry naming an active client; failed inquiries
    are recorded with their error under ``errors_uri`` (scratch by default)."""
    t = load_tables(spark, root, names=("bettor", "slip", "inquiry"))
    errors_uri = errors_uri or _storage.scratch_dir(spark, "inquiry-errors")
    return _inquiries.batch_investigation_reports(t.bettor, t.slip, t.inquiry, errors_uri)


def investigation_evidence(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Writes the slips and bets of every client under inquiry, each client's apart, below
    ``output_dir`` (a fresh scratch folder by default) and returns them."""
    t = load_tables(spark, root, names=("bettor", "slip", "slip_leg", "wager", "inquiry"))
    output_dir = output_dir or _storage.scratch_dir(spark, "evidence")
    _evidence.write_evidence(_evidence.investigation_evidence(t.bettor, t.slip, t.slip_leg, t.wager, t.inquiry), output_dir)
    return _evidence.read_evidence(spark, output_dir)


def report_job(spark: SparkSession, root: str, parameters: str = "{}", output_dir: str | None = None) -> DataFrame:
    """Runs the whole job (full report by default) and returns its report rows."""
    from slipwise.plans.job import run

    output_dir = output_dir or _storage.scratch_dir(spark, "report-job")
    return run(spark, root, output_dir, parameters).report
