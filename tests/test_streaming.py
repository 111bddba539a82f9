from collections import Counter

from pyspark.sql import functions as F

from builders import bettors, slips
from slipwise.operators.metrics import client_metrics
from slipwise.operators.quality import slip_quarantine
from slipwise.plans.report import full_report
from slipwise.streaming.checks import start_slip_quarantine
from slipwise.streaming.metrics import metrics_table_view, read_slip_stream, start_client_metrics, start_full_report

CLIENTS = [(1, "Ana", "001"), (2, "Bia", "002"), (5, "Loja", "005")]
SLIPS = [
    (1, 10.25, 1, 2, 1, 1.50),
    (2, 20.25, 1, 2, 1, 2.50),
    (3, 40.50, 2, 1, 5, 8.00),
    (3, 40.50, 2, 1, 5, 8.00),
    (4, 0.10, 1, 3, 2, 2.72),
    (5, 0.20, 1, 1, 2, 15.95),
    (6, None, 3, 4, 5, None),
    (7, 5.00, 1, 2, None, 2.00),
    (8, 7.77, 2, 2, 9, 3.00),
    (9, 1.05, 2, 2, 5, 1.10),
]


def _land(spark, folder, rows, piece):
    slips(spark, rows).coalesce(1).write.parquet(f"{folder}/arrival-{piece:03d}")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_metrics_survive_restart(spark, scratch):
    b = bettors(spark, CLIENTS)
    source, table, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"
    _land(spark, source, SLIPS[:3], 0)
    _land(spark, source, SLIPS[3:5], 1)
    start_client_metrics(read_slip_stream(spark, f"{source}/*", 1), table, ckpt).awaitTermination()
    # The stream stops; more rows land; a new run resumes from the saved progress.
    _land(spark, source, SLIPS[5:8], 2)
    _land(spark, source, SLIPS[8:], 3)
    start_client_metrics(read_slip_stream(spark, f"{source}/*", 2), table, ckpt).awaitTermination()
    assert _rows(metrics_table_view(spark, table, b)) == _rows(client_metrics(b, slips(spark, SLIPS)))


def test_live_report_is_always_complete(spark, scratch):
    b = bettors(spark, CLIENTS)
    source, out = f"{scratch}/src", f"{scratch}/out"
    for piece, start in enumerate(range(0, len(SLIPS), 3)):
        _land(spark, source, SLIPS[start : start + 3], piece)
    start_full_report(read_slip_stream(spark, f"{source}/*", 1), b, f"{scratch}/t", f"{scratch}/c", out, "report.txt").awaitTermination()
    with open(f"{out}/report.txt", encoding="utf-8") as fh:
        published = fh.read().splitlines()
    expected = [r["line"] for r in full_report(b, slips(spark, SLIPS)).orderBy("idt_client", "line_no").collect()]
    assert published == expected


def test_quarantine_stream_exactly_once(spark, scratch):
    b = bettors(spark, CLIENTS)
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, source, SLIPS[:5], 0)
    start_slip_quarantine(read_slip_stream(spark, f"{source}/*", 1), b, out, ckpt).awaitTermination()
    _land(spark, source, SLIPS[5:], 1)
    start_slip_quarantine(read_slip_stream(spark, f"{source}/*", 1), b, out, ckpt).awaitTermination()
    got = _rows(spark.read.parquet(out).select("idt_ticket", "idt_client", "reason"))
    assert got == _rows(slip_quarantine(b, slips(spark, SLIPS)))


def test_only_slips_without_a_client_give_an_empty_report(spark, scratch):
    b = bettors(spark, CLIENTS)
    source, out = f"{scratch}/src", f"{scratch}/out"
    _land(spark, source, [(7, 5.00, 1, 2, None, 2.00)], 0)
    start_full_report(read_slip_stream(spark, f"{source}/*", 1), b, f"{scratch}/t", f"{scratch}/c", out, "report.txt").awaitTermination()
    with open(f"{out}/report.txt", encoding="utf-8") as fh:
        assert fh.read() == ""
    assert metrics_table_view(spark, f"{scratch}/t", b).count() == 0
