"""Monthly filings and the loading of report files."""

import datetime
import os
from collections import Counter

import duckdb
import pytest

from slipwise import runs
from slipwise.plans import filings, report_load
from slipwise.plans.report import FULL_REPORT_SQL
from slipwise.sinks import text as sinks
from slipwise.sources.storage import list_files


def filing_sql(month, version):
    """The report's own statement over the slips of one month and version."""
    exported = f"SELECT idt_ticket FROM slip_export WHERE dat_exported >= DATE '{month}' + INTERVAL 1 MONTH + INTERVAL 5 DAYS"
    kept = f"SELECT * FROM all_slips WHERE date_trunc('month', dat_created) = DATE '{month}'"
    if version == "original":
        kept += f" AND idt_ticket NOT IN ({exported})"
    else:
        kept += f" AND idt_client IN (SELECT idt_client FROM ({kept}) WHERE idt_ticket IN ({exported}))"
    return f"WITH slip AS ({kept}) SELECT idt_client, line_no, line FROM ({FULL_REPORT_SQL})"


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_filings_equal_the_report_of_their_slips(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for view, table in (("bettor", "bettor"), ("all_slips", "slip"), ("slip_export", "slip_export")):
        con.execute(f"CREATE VIEW {view} AS FROM read_parquet('{root}/{table}.parquet')")
    rows = runs.monthly_filings(spark, root, scratch).collect()
    found = {}
    for row in rows:
        found.setdefault((row["month"], row["version"]), []).append((row["idt_client"], row["line_no"], row["line"]))
    months = [m for (m,) in con.execute("SELECT DISTINCT CAST(date_trunc('month', dat_created) AS DATE) FROM all_slips").fetchall()]
    names = set()
    for month in months:
        for version in filings.FILING_VERSIONS:
            wanted = con.execute(filing_sql(month, version)).fetchall()
            assert Counter(found.pop((month, version), [])) == Counter(wanted)
            if wanted:
                names.add(f"{month:%Y-%m}-{version}.txt")
                with open(f"{scratch}/{month:%Y-%m}-{version}.txt", encoding="utf-8", newline="\n") as file:
                    assert file.read() == "".join(line + "\n" for _, _, line in sorted(wanted))
    assert not found
    assert {n for n in os.listdir(scratch) if not n.startswith(".")} == names  # no staging files
    assert any(name.endswith("amended.txt") for name in names)


def test_a_failed_filing_replaces_no_file(spark, scratch, monkeypatch):
    may, june = datetime.date(2025, 5, 1), datetime.date(2025, 6, 1)
    schema = "month date, version string, idt_client long, line_no int, line string"
    old = spark.createDataFrame([(may, "original", 1, 1, "old"), (june, "original", 1, 1, "old")], schema)
    filings.publish_filings(old, scratch)
    new = old.replace("old", "new", subset=["line"])
    real = sinks.stage

    def fail_in_june(lines, output_dir, name, order):
        if name.startswith("2025-06"):
            raise OSError("made up: the disk is full")
        return real(lines, output_dir, name, order)

    monkeypatch.setattr(sinks, "stage", fail_in_june)
    with pytest.raises(OSError, match="disk is full"):
        filings.publish_filings(new, scratch)
    assert [r.value for r in spark.read.text(scratch).collect()] == ["old", "old"]
    monkeypatch.undo()
    filings.publish_filings(new, scratch)
    assert [r.value for r in spark.read.text(scratch).collect()] == ["new", "new"]
    assert not [name for name in os.listdir(scratch) if name.startswith("_staging")]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_a_loaded_report_equals_the_figures_it_was_made_from(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    runs.full_report(spark, root, scratch, "report.txt")
    loaded = report_load.load_report(spark, f"{scratch}/report.txt", f"{scratch}/others")
    metrics = runs.client_metrics(spark, root)
    assert loaded.dtypes == metrics.dtypes
    unsafe = metrics.where("contains(concat_ws('', nam_client, num_document), '|') OR nam_client = 'null' OR num_document = 'null'")
    assert Counter(loaded.collect()) == Counter(metrics.collect()) - Counter(unsafe.collect())
    assert spark.read.parquet(f"{scratch}/others").count() == 4 * unsafe.count()


def test_blocks_are_told_from_other_lines(spark):
    block = ["|5|null|a b|3|", "|1|2|0|1|1|0.0|1.5|0|", "|2|1|1|0|0|0|0|0|", "|10.25|1.5|0|"]
    lines = ["|5|x|", *block, "|6|Ann|Lee|1|1|", *block[1:], block[0], *block, "", "|", "|7|broken", "name|1|2|", block[2], "|8|\r|d|1|", *block[1:]]
    table = spark.createDataFrame(list(enumerate(lines, 1)), "position long, line string").repartition(4)
    figures, others = report_load.parse_report(table)
    rows = sorted(figures.collect(), key=lambda r: r["idt_client"])
    assert [(r["idt_client"], r["nam_client"], r["num_document"], r["ticket_count"]) for r in rows] == [(5, None, "a b", 3)] * 2 + [(8, "\r", "d", 1)]
    first = rows[0].asDict()
    assert [str(first[c]) for c in ("simple_total_stake", "simple_winning_payout", "multiple_ticket_count", "total_stake")] == ["0.00", "None", "1", "10.25"]
    assert {r["position"] for r in others.collect()} == {1, 6, 7, 8, 9, 10, 15, 16, 17, 18, 19}


def test_an_interrupted_publish_always_leaves_a_readable_report(spark, scratch, monkeypatch):
    """The move onto the target is stopped after each of its steps in turn."""
    def lines(text):
        return spark.createDataFrame([(1, 1, text * 50)], "idt_client long, line_no int, line string")

    def stopped(*_):
        raise KeyboardInterrupt

    for step in ("remove", "replace", "rmtree"):
        name = f"{step}.txt"
        sinks.publish(lines("old"), scratch, name)
        open(f"{scratch}/.{name}.crc", "wb").write(b"crc\0\0\0\2\0\0\0\0\0")  # made up: another file's checksum
        os.remove(f"{scratch}/.{name}.crc") if step == "rmtree" else None
        with monkeypatch.context() as patch:
            if step == "rmtree":
                patch.setattr(sinks, "delete_path", stopped)
            else:
                real = getattr(os, step)
                patch.setattr(os, step, lambda *a, real=real: (real(*a), stopped()))
            try:
                sinks.publish(lines("new"), scratch, name)
            except KeyboardInterrupt:
                pass
        assert spark.read.text(f"{scratch}/{name}").first()[0] in ("old" * 50, "new" * 50)
        sinks.publish(lines("next"), scratch, name)
        assert spark.read.text(f"{scratch}/{name}").first()[0] == "next" * 50
        assert name in dict(list_files(spark, scratch))
