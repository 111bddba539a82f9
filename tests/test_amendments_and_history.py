"""Amendments and slip histories kept by streams, and the evidence of investigations."""

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from slipwise import runs
from slipwise.plans.evidence import EVIDENCE, read_evidence, write_evidence
from slipwise.plans.report import FULL_REPORT_SQL, full_report
from slipwise.sources.tables import load_tables
from slipwise.streaming.amendments import read_amendments, read_export_stream, start_amendments


def tables(root, *names):
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS FROM read_parquet('{root}/{name}.parquet')")
    return con


def amendments_by_sql(root):
    """The report's own statement, over what was exported by each late export in turn."""
    con = tables(root, "bettor", "slip_export")
    con.execute(f"""CREATE TABLE dated AS SELECT s.*, dat_exported, CAST(date_trunc('month', dat_created) AS DATE) AS month
        FROM read_parquet('{root}/slip.parquet') s JOIN slip_export USING (idt_ticket)""")
    late = con.execute("""SELECT DISTINCT month, idt_client, dat_exported FROM dated
        WHERE dat_exported >= month + INTERVAL 1 MONTH + INTERVAL 5 DAYS AND idt_client IN (SELECT idt_client FROM bettor)
        ORDER BY ALL""").fetchall()
    numbers, rows = Counter(), []
    for month, client, exported in late:
        numbers[month, client] += 1
        kept = f"SELECT * FROM dated WHERE month = DATE '{month}' AND idt_client = {client} AND dat_exported <= TIMESTAMP '{exported}'"
        for line_no, line in con.execute(f"WITH slip AS ({kept}) SELECT line_no, line FROM ({FULL_REPORT_SQL})").fetchall():
            rows.append((month, client, numbers[month, client], exported, line_no, line))
    return Counter(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_amendments_do_not_depend_on_arrival(spark, data_dir, scratch, folder):
    """Latest exports arrive first, and the stream is restarted between two files."""
    root = f"{data_dir}/{folder}"
    t = load_tables(spark, root, names=("bettor", "slip", "slip_export"))
    middle = t.slip_export.selectExpr("percentile_approx(cast(dat_exported AS timestamp), 0.5)").first()[0]
    parts = (t.slip_export.where(f"dat_exported {sign} timestamp_ntz'{middle}'") for sign in (">", "<="))
    for number, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch}/exports/{number}")
        stream = read_export_stream(spark, f"{scratch}/exports/*", 1)
        start_amendments(stream, t.bettor, t.slip, f"{scratch}/table", f"{scratch}/progress").awaitTermination()
    wanted = amendments_by_sql(root)
    assert wanted
    assert Counter(map(tuple, read_amendments(spark, f"{scratch}/table").collect())) == wanted


EVIDENCE_SQL = """
WITH leg AS (
    SELECT idt_ticket, list({'idt_ticket_bet': idt_ticket_bet, 'idt_bet': idt_bet, 'des_bet': des_bet, 'num_odd': num_odd}
                            ORDER BY idt_ticket_bet) AS legs
    FROM (SELECT DISTINCT * FROM slip_leg) LEFT JOIN wager USING (idt_bet) GROUP BY idt_ticket
)
SELECT idt_client, idt_ticket, any_value(dat_created), any_value(cod_ticket_type), any_value(cod_ticket_status),
       any_value(num_amount), any_value(num_final_odd), count(*), coalesce(any_value(legs), [])
FROM slip LEFT JOIN leg USING (idt_ticket) WHERE idt_client IN (SELECT unnest(?)) GROUP BY idt_client, idt_ticket
"""


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_evidence_of_each_client_lies_apart(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    named = sorted({r["idt_client"] for r in runs.inquiry_resolution(spark, root).where("mode = 'client'").collect()})
    con = tables(root, "slip", "slip_leg", "wager")
    wanted = sorted((*row[:-1], [tuple(leg.values()) for leg in row[-1]]) for row in con.execute(EVIDENCE_SQL, [named]).fetchall())
    rows = runs.investigation_evidence(spark, root, scratch).collect()
    assert sorted(((*row[:-1], [tuple(leg) for leg in row[-1]]) for row in rows), key=lambda r: r[:2]) == wanted
    assert {n for n in os.listdir(f"{scratch}/run-000001") if "=" in n} == {f"idt_client={c}" for c in named}
    os.makedirs(f"{scratch}/run-000002/idt_client=5")  # made up: what a run leaves that was stopped early
    assert read_evidence(spark, scratch).count() == len(rows)
    runs.investigation_evidence(spark, root, scratch)
    assert os.path.exists(f"{scratch}/run-000003/_SUCCESS")


def test_small_clients_beside_a_large_one_are_written_by_several_tasks(spark, scratch):
    slips = spark.range(5_000).selectExpr("if(id < 4936, 5, id) AS idt_client", "id AS idt_ticket", "1L AS row_count")
    known = ("idt_client", "idt_ticket", "row_count")
    empty = spark.createDataFrame([], EVIDENCE)
    evidence = slips.select(*[F.col(f.name) if f.name in known else F.lit(None).cast(f.dataType).alias(f.name) for f in empty.schema])
    folder = write_evidence(evidence, scratch, file_rows=1_000)
    rows = read_evidence(spark, scratch).select("idt_client", F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1).alias("task"))
    files = rows.groupBy("idt_client").agg(F.collect_set("task").alias("tasks"), F.count("*").alias("n"))
    found = {r["idt_client"]: (r["tasks"], r["n"]) for r in files.collect()}
    large, n = found.pop(5)
    assert folder.endswith("run-000001") and n == 4_936 and len(large) > 1
    assert len(found) == 64 and all(len(tasks) == n == 1 for tasks, n in found.values())
    assert len({tasks[0] for tasks, _ in found.values()}) >= 6  # of 8
