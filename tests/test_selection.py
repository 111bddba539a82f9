"""Joins, filters and loading against rows written by hand."""

from decimal import Decimal

from builders import EDGE_CLIENTS, EDGE_SLIPS, bettors, slips

from slipwise import runs
from slipwise.operators import selection
from slipwise.plans.report import concat_blocks, full_report
from slipwise.schema import SOURCE_NAMES

ANA, BIA = (1, "Ana Exemplo", "001.002.003-04"), (10, "Bia Amostra", "010.011.012-13")
ANAS_SLIPS = [
    (*ANA, 1, Decimal("10.25"), 1, 2, Decimal("1.50")),
    (*ANA, 2, Decimal("20.25"), 1, 2, Decimal("2.50")),
    (*ANA, 3, Decimal("40.50"), 2, 1, Decimal("8.00")),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_client_tickets_join_identity_and_slips(spark):
    bettor, slip = bettors(spark, [*EDGE_CLIENTS, EDGE_CLIENTS[0]]), slips(spark, [*EDGE_SLIPS, EDGE_SLIPS[8]])
    joined = rows(selection.client_tickets(bettor, slip))
    # Slip 9 stands twice in the export, client 10 too; slips 10 and 11 have no known client.
    assert [r[3] for r in sorted(joined, key=lambda r: r[3])] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 9]
    assert [r for r in joined if r[0] == 1] == ANAS_SLIPS
    assert [r for r in joined if r[3] == 9] == [(*BIA, 9, Decimal("0.00"), 1, 2, Decimal("3.00"))] * 2
    assert [r for r in joined if r[3] == 7] == [(4, None, "004.005.006-07", 7, None, 1, 4, None)]


def test_filters_keep_the_rows_of_one_value(spark):
    bettor, slip = bettors(spark, EDGE_CLIENTS), slips(spark, [*EDGE_SLIPS, (12, 1.0, None, None, 1, 2.0)])
    assert rows(selection.filter_client(bettor, slips(spark, EDGE_SLIPS), 1)) == ANAS_SLIPS
    assert rows(selection.filter_client(bettor, slip, 3)) == []
    assert sorted(r["idt_ticket"] for r in selection.filter_ticket_type(slip, 2).collect()) == [3, 8]
    assert sorted(r["idt_ticket"] for r in selection.filter_ticket_status(slip, 3).collect()) == [4]
    assert selection.filter_ticket_status(slip, 2).columns == slip.columns


def test_concatenated_reports_keep_equal_lines(spark):
    report = full_report(bettors(spark, EDGE_CLIENTS), slips(spark, EDGE_SLIPS))
    assert rows(concat_blocks(report, report.where("idt_client = 1"))) == sorted(rows(report) + rows(report.where("idt_client = 1")), key=repr)


def test_exports_are_registered_and_read_through_uris(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    counts = {source: spark.read.parquet(f"{root}/{name}.parquet").count() for name, source in SOURCE_NAMES.items()}
    assert dict(rows(runs.register_tables_counts(spark, root))) == counts
    assert spark.sql("SELECT sum(num_amount) FROM ticket").first() == spark.read.parquet(f"{root}/slip.parquet").selectExpr("sum(num_amount)").first()
    report = runs.full_report(spark, root).orderBy("idt_client", "line_no").collect()
    published = runs.uri_storage(spark, f"file:{root}", f"file:{scratch}").orderBy("position").collect()
    assert [r["line"] for r in published] == [r["line"] for r in report]
