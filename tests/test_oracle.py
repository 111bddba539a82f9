"""The DataFrame plans against their equivalent SQL, run by DuckDB, on sample data."""

from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from slipwise import runs
from slipwise.functions import measures, text
from slipwise.operators import accounts, behaviour, legs, metrics, periods, quality, selection
from slipwise.plans import report

TABLES = ("bettor", "slip", "slip_leg", "wager", "inquiry", "slip_export")

PAIRS = {
    "full_report": (runs.full_report, report.FULL_REPORT_SQL),
    "header_record": (runs.header_record, report.HEADER_RECORD_SQL),
    "type_record": (runs.type_record, report.TYPE_RECORD_SQL),
    "summary_record": (runs.summary_record, report.SUMMARY_RECORD_SQL),
    "client_block": (runs.client_block, report.CLIENT_BLOCK_SQL),
    "report_order": (runs.report_order, report.REPORT_ORDER_SQL),
    "report_line_count": (runs.report_line_count, report.REPORT_LINE_COUNT_SQL),
    "investigation_report": (runs.investigation_report, report.INVESTIGATION_REPORT_SQL),
    "client_metrics": (runs.client_metrics, metrics.CLIENT_METRICS_SQL),
    "client_ticket_count": (runs.client_ticket_count, metrics.CLIENT_TICKET_COUNT_SQL),
    "type_ticket_count": (runs.type_ticket_count, metrics.TYPE_TICKET_COUNT_SQL),
    "status_counts": (runs.status_counts, metrics.STATUS_COUNTS_SQL),
    "type_breakdown": (runs.type_breakdown, metrics.TYPE_BREAKDOWN_SQL),
    "client_summary": (runs.client_summary, metrics.CLIENT_SUMMARY_SQL),
    "client_measure_rollup": (runs.client_measure_rollup, metrics.CLIENT_MEASURE_ROLLUP_SQL),
    "report_grand_total": (runs.report_grand_total, metrics.REPORT_GRAND_TOTAL_SQL),
    "measure_arithmetic": (runs.measure_arithmetic, measures.MEASURE_ARITHMETIC_SQL),
    "measure_text": (runs.measure_text, text.MEASURE_TEXT_SQL),
    "filter_ticket_type": (runs.filter_ticket_type, selection.FILTER_TICKET_TYPE_SQL),
    "filter_ticket_status": (runs.filter_ticket_status, selection.FILTER_TICKET_STATUS_SQL),
    "investigation_metrics": (runs.investigation_metrics, f"SELECT * FROM ({metrics.CLIENT_METRICS_SQL}) WHERE idt_client = 5"),
    "active_clients": (runs.active_clients, selection.ACTIVE_CLIENTS_SQL),
    "report_columns": (runs.report_columns, selection.REPORT_COLUMNS_SQL),
    "orphan_slips": (runs.orphan_slips, quality.ORPHAN_SLIPS_SQL),
    "inactive_bettors": (runs.inactive_bettors, quality.INACTIVE_BETTORS_SQL),
    "unknown_codes": (runs.unknown_codes, quality.UNKNOWN_CODES_SQL),
    "duplicate_bettor_ids": (runs.duplicate_bettor_ids, quality.DUPLICATE_BETTOR_IDS_SQL),
    "duplicate_slip_rows": (runs.duplicate_slip_rows, quality.DUPLICATE_SLIP_ROWS_SQL),
    "document_format_check": (runs.document_format_check, quality.DOCUMENT_FORMAT_CHECK_SQL),
    "slip_quarantine": (runs.slip_quarantine, quality.SLIP_QUARANTINE_SQL),
    "slip_legs": (runs.slip_legs, legs.SLIP_LEGS_SQL),
    "leg_count_per_slip": (runs.leg_count_per_slip, legs.LEG_COUNT_PER_SLIP_SQL),
    "slip_type_leg_check": (runs.slip_type_leg_check, legs.SLIP_TYPE_LEG_CHECK_SQL),
    "orphan_legs": (runs.orphan_legs, legs.ORPHAN_LEGS_SQL),
    "bet_leg_counts": (runs.bet_leg_counts, legs.BET_LEG_COUNTS_SQL),
    "top_bets_by_legs": (runs.top_bets_by_legs, legs.TOP_BETS_BY_LEGS_SQL),
    "linked_accounts": (runs.linked_accounts, accounts.LINKED_ACCOUNTS_SQL),
    "client_activity_by_month": (runs.client_activity_by_month, periods.CLIENT_ACTIVITY_BY_MONTH_SQL),
    "late_slips": (runs.late_slips, periods.LATE_SLIPS_SQL),
    "daily_liability": (runs.daily_liability, periods.DAILY_LIABILITY_SQL),
    "betting_sessions": (runs.betting_sessions, behaviour.BETTING_SESSIONS_SQL),
    "stake_jumps": (runs.stake_jumps, behaviour.STAKE_JUMPS_SQL),
    "shared_combinations": (runs.shared_combinations, behaviour.SHARED_COMBINATIONS_SQL),
}


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, list):
        return tuple(value)
    return value


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_plan_matches_sql(spark, data_dir, folder, name):
    fn, sql = PAIRS[name]
    root = f"{data_dir}/{folder}"
    got = Counter(tuple(_norm(v) for v in row) for row in fn(spark, root).collect())
    assert got == _duck(root, sql)
