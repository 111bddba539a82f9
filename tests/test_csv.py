import os

import pytest

from builders import EDGE_CLIENTS, EDGE_REPORT_DOUBLE, EDGE_SLIPS, bettors, legs, slips, wagers
from slipwise.plans import job
from slipwise.schema import SLIP
from slipwise.sources.csv import load_csv_exports, read_csv


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_read_csv_binds_by_name_and_keeps_text(spark, scratch):
    # Made-up export: reversed upper-case header, null as empty, a quoted field
    # with comma, quote and line break, an empty text, leading zeros.
    _write(
        f"{scratch}/client.csv",
        "DAT_UPDATED,DAT_CREATED,NUM_PASSWORD,DES_EMAIL,NUM_BALANCE,NUM_DOCUMENT,NAM_CLIENT,IDT_CLIENT\n"
        '2025-03-01 10:00:00.000001,2025-03-01 10:00:00.000000,x,,12.30,01234567890,"Ana, ""A""\nLima",7\n'
        '2025-03-01 10:00:00.000001,2025-03-01 10:00:00.000000,x,"",,,"",8\n'
        '2025-03-01 10:00:00.000001,2025-03-01 10:00:00.000000,x,,,  0012 ,"  Padded  Name ",9\n',
    )
    from slipwise.schema import BETTOR

    rows = read_csv(spark, f"{scratch}/client.csv", BETTOR).orderBy("idt_client").collect()
    assert rows[0]["nam_client"] == 'Ana, "A"\nLima'
    assert rows[0]["num_document"] == "01234567890"
    assert str(rows[0]["num_balance"]) == "12.30"
    assert rows[0]["des_email"] is None
    assert rows[1]["nam_client"] == "" and rows[1]["des_email"] == "" and rows[1]["num_document"] is None
    assert rows[0]["dat_updated"].microsecond == 1
    assert rows[2]["nam_client"] == "  Padded  Name " and rows[2]["num_document"] == "  0012 "


def test_header_only_file_gives_no_rows(spark, scratch):
    _write(f"{scratch}/ticket.csv", ",".join(f.name.upper() for f in SLIP.fields) + "\n")
    assert read_csv(spark, f"{scratch}/ticket.csv", SLIP).count() == 0


def test_malformed_number_fails(spark, scratch):
    _write(f"{scratch}/ticket.csv", "IDT_TICKET,NUM_AMOUNT\nabc,1.00\n")
    from pyspark.sql import types as T

    schema = T.StructType([SLIP["idt_ticket"], SLIP["num_amount"]])
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/ticket.csv", schema).collect()


def _write_exports(spark, folder, names=("client", "ticket", "bet", "ticket_bet")):
    tables = {
        "client": bettors(spark, EDGE_CLIENTS + [(11, "  Padded  Name ", " 011 ")]),
        "ticket": slips(spark, EDGE_SLIPS),
        "bet": wagers(spark, [(1, 2.5, "Final"), (2, 1.5, "Semi")]),
        "ticket_bet": legs(spark, [(1, 1, 1), (2, 2, 2)]),
    }
    for name in names:
        df = tables[name]
        (
            df.select([df[c].alias(c.upper()) for c in reversed(df.columns)])
            .write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .csv(f"{folder}/{name}.csv")
        )
    return tables


def test_load_exports_round_trip(spark, scratch):
    tables = _write_exports(spark, scratch)
    loaded = load_csv_exports(spark, scratch)
    assert sorted(loaded.slip.collect()) == sorted(tables["ticket"].collect())
    assert sorted(loaded.bettor.collect()) == sorted(tables["client"].collect())


def test_missing_export_fails_naming_it(spark, scratch):
    _write_exports(spark, scratch, names=("client", "ticket", "bet"))
    with pytest.raises(FileNotFoundError, match="ticket_bet.csv"):
        load_csv_exports(spark, scratch)


def test_large_slip_export_is_read_by_several_tasks(spark, scratch):
    _write_exports(spark, scratch, names=("client", "bet", "ticket_bet"))
    rows = "".join(f"{i},1.00\n" for i in range(50_000))
    _write(f"{scratch}/ticket.csv", ",".join(f.name for f in SLIP.fields[:2]) + ",dat_created,dat_updated,cod_ticket_type,cod_ticket_status,idt_client,num_final_odd\n" + rows.replace("\n", ",,,1,2,1,2.00\n"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        slip = load_csv_exports(spark, scratch).slip
        assert slip.rdd.getNumPartitions() > 2 and slip.count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_exports_become_the_published_report(spark, scratch):
    _write_exports(spark, scratch)
    job.run(spark, scratch, f"{scratch}/out", "{}", "report.txt", fmt="csv", exact=False)
    with open(f"{scratch}/out/report.txt", encoding="utf-8") as fh:
        assert fh.read().splitlines() == EDGE_REPORT_DOUBLE
