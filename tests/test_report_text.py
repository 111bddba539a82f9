from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import (
    EDGE_CLIENTS,
    EDGE_REPORT_DOUBLE,
    EDGE_REPORT_EXACT,
    EDGE_SLIPS,
    bettors,
    ordered_lines,
    slips,
)
from slipwise.functions.text import measure_text
from slipwise.plans import report as R


@pytest.fixture(scope="module")
def edge(spark):
    return bettors(spark, EDGE_CLIENTS), slips(spark, EDGE_SLIPS)


def test_full_report_exact_text(edge):
    assert ordered_lines(R.full_report(*edge)) == EDGE_REPORT_EXACT


def test_full_report_double_text(edge):
    assert ordered_lines(R.full_report_double(*edge)) == EDGE_REPORT_DOUBLE


def test_four_lines_per_active_client(edge):
    rows = R.full_report(*edge).groupBy("idt_client").agg(F.count("*").alias("n"), F.collect_set("line_no").alias("nos"))
    got = {r["idt_client"]: (r["n"], sorted(r["nos"])) for r in rows.collect()}
    assert got == {c: (4, [1, 2, 3, 4]) for c in (1, 2, 4, 10)}


def test_sample_job_figures_in_double(spark):
    # Summary lines computed in double precision, one client per rounding case.
    cases = {
        1: ([(1, 2, 15.67, 4.02), (2, 1, 190.00, 17.75)], "|205.67|10.89|62.99|"),
        2: ([(1, 3, 145.83, 3.67)], "|145.83|3.67|0|"),
        3: ([(2, 1, 150.00, 187.18), (2, 1, 23.45, 7.60)], "|173.45|97.39|0|"),
        4: ([(1, 1, 75.31, 2.55), (1, 1, 6.88, 2.74)], "|82.19|2.65|0|"),
        5: ([(2, 2, 324.90, 2.72), (2, 3, 19.99, 15.95)], "|344.89|9.33|883.73|"),
    }
    clients = bettors(spark, [(c, f"Cliente {c}", "000.000.000-00") for c in cases])
    rows, tid = [], 0
    for client, (tickets, _) in cases.items():
        for t, s, a, o in tickets:
            tid += 1
            rows.append((tid, a, t, s, client, o))
    report = R.full_report_double(clients, slips(spark, rows))
    summaries = {r["idt_client"]: r["line"] for r in report.where("line_no = 4").collect()}
    assert summaries == {c: expected for c, (_, expected) in cases.items()}


def test_header_verbatim_text(spark):
    # Odd names made up for the test: padding, doubled spaces, a pipe, decomposed accents.
    names = [(1, "  Ana  Lima ", "001.002.003-04"), (2, "JOÃO|X", None), (3, "", "")]
    b = bettors(spark, names)
    s = slips(spark, [(1, 1.0, 1, 1, 1, 1.5), (2, 1.0, 1, 1, 2, 1.5), (3, 1.0, 1, 1, 3, 1.5)])
    got = {r["idt_client"]: r["line"] for r in R.header_record(b, s).collect()}
    assert got == {1: "|1|  Ana  Lima |001.002.003-04|1|", 2: "|2|JOÃO|X|null|1|", 3: "|3|||1|"}


def test_measure_text_rules(spark):
    values = [("190.00",), ("0.30",), ("0.00",), ("15.67",), ("10000000.00",), ("-2.50",), (None,)]
    df = spark.createDataFrame(values, "v string").select(F.col("v").cast("decimal(18,2)").alias("v"))
    got = [r[0] for r in df.select(measure_text(F.col("v"))).collect()]
    assert got == ["190.0", "0.3", "0.0", "15.67", "10000000.0", "-2.5", "0"]


def test_summary_law_not_from_type_lines(spark):
    # Mean of all odds, not the mean of the two type means.
    b = bettors(spark, [(1, "A", "1")])
    s = slips(spark, [(1, 20.50, 1, 2, 1, 3.10), (2, 100.00, 2, 1, 1, 6.25), (3, 1.00, 2, 1, 1, 6.25)])
    got = {r["idt_client"]: r["line"] for r in R.summary_record(b, s).collect()}
    assert got == {1: "|121.5|5.2|63.55|"}


def test_half_up_rounding_of_mean(spark):
    b = bettors(spark, [(1, "A", "1"), (2, "B", "2")])
    s = slips(spark, [(1, 1, 1, 1, 1, 2.72), (2, 1, 1, 1, 1, 15.95), (3, 1, 1, 1, 2, 2.55), (4, 1, 1, 1, 2, 2.74)])
    from slipwise.operators.metrics import average_odd

    got = {r["idt_client"]: r["average_odd"] for r in average_odd(b, s).collect()}
    assert got == {1: Decimal("9.34"), 2: Decimal("2.65")}


def test_payout_rounded_once_after_sum(spark):
    # Three won slips of 0.125 each: rounding each would give 0.39, once gives 0.38.
    b = bettors(spark, [(1, "A", "1")])
    s = slips(spark, [(i, 0.05, 1, 2, 1, 2.50) for i in range(1, 4)])
    from slipwise.operators.metrics import winning_payout

    assert winning_payout(b, s).collect()[0]["winning_payout"] == Decimal("0.38")


def test_investigation_equals_full_report_restricted(edge):
    full = ordered_lines(R.full_report(*edge).where("idt_client = 10"))
    assert ordered_lines(R.investigation_report(*edge, "+0010")) == full


@pytest.mark.parametrize("text", ["3", "99", "12345"])
def test_investigation_of_inactive_client_fails_naming_it(edge, text):
    from slipwise.operators.selection import NoTransactionsError

    with pytest.raises(NoTransactionsError, match=f"'{text}'"):
        R.investigation_report(*edge, text)


@pytest.mark.parametrize("text", ["", "abc", " 1", "1.0", "99999999999999999999"])
def test_investigation_of_invalid_id_fails(edge, text):
    with pytest.raises(ValueError):
        R.investigation_report(*edge, text)


def test_repeated_rows(spark):
    # A bettor row exported twice counts once; a slip row exported twice counts twice.
    b = bettors(spark, [(1, "A", "1"), (1, "A", "1")])
    s = slips(spark, [(1, 10.00, 1, 2, 1, 2.00), (1, 10.00, 1, 2, 1, 2.00)])
    assert ordered_lines(R.full_report(b, s)) == ["|1|A|1|2|", "|1|2|0|2|0|20.0|2.0|40.0|", "|2|0|0|0|0|0|0|0|", "|20.0|2.0|40.0|"]


def test_empty_report_when_no_active_client(spark):
    b = bettors(spark, [(1, "A", "1")])
    s = slips(spark, [(1, 10.00, 1, 2, 7, 2.00)])
    assert R.full_report(b, s).count() == 0


def test_client_block_matches_lines(edge):
    blocks = {r["idt_client"]: r["lines"] for r in R.client_block(*edge).collect()}
    assert blocks[1] == EDGE_REPORT_EXACT[0:4]
    assert blocks[10] == EDGE_REPORT_EXACT[12:16]
