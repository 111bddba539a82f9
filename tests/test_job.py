import os

import pytest

from builders import EDGE_CLIENTS, EDGE_REPORT_EXACT, EDGE_SLIPS, bettors, legs, slips, wagers
from slipwise import runs
from slipwise.operators.selection import NoTransactionsError
from slipwise.plans.job import InvalidParametersError, run


def _write_exports(spark, folder, names=("bettor", "slip", "wager", "slip_leg")):
    tables = {
        "bettor": lambda: bettors(spark, EDGE_CLIENTS),
        "slip": lambda: slips(spark, EDGE_SLIPS),
        "wager": lambda: wagers(spark, [(1, 2.5, "Final")]),
        "slip_leg": lambda: legs(spark, [(1, 1, 1)]),
    }
    for name in names:
        tables[name]().write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def exports_dir(spark, scratch):
    return _write_exports(spark, f"{scratch}/in")


def _read(path):
    with open(path, encoding="utf-8") as fh:
        return fh.read().splitlines()


def test_full_and_investigation_runs(spark, exports_dir, scratch):
    out = f"{scratch}/out"
    result = run(spark, exports_dir, out, "{}", "report.txt")
    assert result.mode == "full" and result.line_count == 16
    assert _read(f"{out}/report.txt") == EDGE_REPORT_EXACT
    result = run(spark, exports_dir, out, '{"investigationClientIdt":"010"}', "client.txt")
    assert result.mode == "client" and _read(f"{out}/client.txt") == EDGE_REPORT_EXACT[12:16]
    assert _read(f"{out}/report.txt") == EDGE_REPORT_EXACT


@pytest.mark.parametrize(
    "parameters, error",
    [
        ('{"investigationClientIdt":"3"}', NoTransactionsError),
        ('{"investigationClientIdt":"abc"}', InvalidParametersError),
        ('{"investigationClientIdt":"1"', InvalidParametersError),
    ],
)
def test_errors_write_nothing(spark, exports_dir, scratch, parameters, error):
    out = f"{scratch}/out"
    os.makedirs(out)
    with open(f"{out}/report.txt", "w") as fh:
        fh.write("previous\n")
    with pytest.raises(error):
        run(spark, exports_dir, out, parameters, "report.txt")
    assert _read(f"{out}/report.txt") == ["previous"]
    assert sorted(os.listdir(out)) == ["report.txt"]


def test_missing_table_fails_before_building(spark, scratch):
    partial = _write_exports(spark, f"{scratch}/partial", names=("bettor", "slip", "wager"))
    with pytest.raises(FileNotFoundError, match="slip_leg"):
        run(spark, partial, f"{scratch}/out", "{}")
    assert not os.path.exists(f"{scratch}/out")


def test_command_line_exit_codes(spark, exports_dir, scratch):
    from slipwise.__main__ import main
    from slipwise.session import RECOMMENDED_CONF

    # The command line applies its settings to the running session; put them back after.
    previous = {key: spark.conf.get(key, None) for key in RECOMMENDED_CONF}
    try:
        out = f"{scratch}/cli"
        assert main(["--input", exports_dir, "--output", out, "--file-name", "r.txt"]) == 0
        assert _read(f"{out}/r.txt") == EDGE_REPORT_EXACT
        assert main(["--input", exports_dir, "--output", out, "--parameters", '{"investigationClientIdt":"x"}']) == 2
        assert main(["--input", exports_dir, "--output", out, "--parameters", '{"investigationClientIdt":"3"}']) == 3
        assert main(["--input", f"{scratch}/nowhere", "--output", out]) == 4
        assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == ["r.txt"]
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_strict_mode_refuses_unsafe_text(spark, scratch):
    from slipwise.plans.job import UnsafeExportError

    folder = f"{scratch}/unsafe"
    # A made-up client name holding a pipe.
    bettors(spark, [(1, "Ana|Lima", "001")]).write.parquet(f"{folder}/bettor.parquet")
    slips(spark, [(1, 10.0, 1, 2, 1, 2.0)]).write.parquet(f"{folder}/slip.parquet")
    wagers(spark, [(1, 2.5, "Final")]).write.parquet(f"{folder}/wager.parquet")
    legs(spark, [(1, 1, 1)]).write.parquet(f"{folder}/slip_leg.parquet")
    assert run(spark, folder, f"{scratch}/lenient", "{}").line_count == 4
    with pytest.raises(UnsafeExportError, match="nam_client"):
        run(spark, folder, f"{scratch}/strict", "{}", strict=True)
    assert not os.path.exists(f"{scratch}/strict")


def test_report_queries_publish_what_they_return(spark, exports_dir, scratch):
    out = f"{scratch}/out"
    os.makedirs(out)
    with open(f"{out}/other.txt", "w") as fh:
        fh.write("untouched\n")
    rows = runs.full_report(spark, exports_dir, out, "full.txt").orderBy("idt_client", "line_no").collect()
    assert _read(f"{out}/full.txt") == [r["line"] for r in rows] == EDGE_REPORT_EXACT
    rows = runs.investigation_report(spark, exports_dir, "010", out, "one.txt").collect()
    assert _read(f"{out}/one.txt") == EDGE_REPORT_EXACT[12:16] and len(rows) == 4
    with pytest.raises(NoTransactionsError, match="'3'"):
        runs.investigation_report(spark, exports_dir, "3", out, "one.txt")
    assert _read(f"{out}/one.txt") == EDGE_REPORT_EXACT[12:16] and _read(f"{out}/other.txt") == ["untouched"]
    assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == ["full.txt", "one.txt", "other.txt"]
