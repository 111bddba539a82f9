import os

import pytest
from pyspark.sql import functions as F

from slipwise.operators.ordering import number_rows
from slipwise.sinks.text import promote, publish, read_lines, stage, write_lines


def _lines(spark, n_clients, partitions=7):
    df = spark.range(1, n_clients + 1).select(F.col("id").alias("idt_client"))
    df = df.select("idt_client", F.explode(F.array(*[F.lit(i) for i in (1, 2, 3, 4)])).alias("line_no"))
    df = df.withColumn("line", F.format_string("|%d|%d|", "idt_client", "line_no"))
    return df.repartition(partitions)


def _read(path):
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def test_write_lines_one_ordered_file(spark, scratch):
    folder = f"{scratch}/out"
    count = write_lines(_lines(spark, 250), folder)
    parts = [n for n in os.listdir(folder) if n.startswith("part-")]
    assert count == 1000 and len(parts) == 1
    text = _read(f"{folder}/{parts[0]}")
    expected = "".join(f"|{c}|{n}|\n" for c in range(1, 251) for n in (1, 2, 3, 4))
    assert text == expected
    write_lines(_lines(spark, 3), folder)  # writing again replaces the folder's contents
    parts = [n for n in os.listdir(folder) if n.startswith("part-")]
    assert len(parts) == 1 and _read(f"{folder}/{parts[0]}").count("\n") == 12


def test_publish_replaces_only_target(spark, scratch):
    with open(f"{scratch}/other.txt", "w") as fh:
        fh.write("a\nb\nc\n")
    with open(f"{scratch}/report.txt", "w") as fh:
        fh.write("old\n")
    assert publish(_lines(spark, 2), scratch, "report.txt") == 8
    visible = sorted(n for n in os.listdir(scratch) if not n.startswith("."))
    assert visible == ["other.txt", "report.txt"]
    assert _read(f"{scratch}/other.txt") == "a\nb\nc\n"
    assert _read(f"{scratch}/report.txt").splitlines()[0] == "|1|1|"


def test_stopped_run_keeps_old_report_and_rerun_cleans_up(spark, scratch):
    with open(f"{scratch}/report.txt", "w") as fh:
        fh.write("old\n")
    stage(_lines(spark, 2), scratch, "report.txt")  # stopped before publishing
    assert _read(f"{scratch}/report.txt") == "old\n"
    publish(_lines(spark, 3), scratch, "report.txt")
    assert _read(f"{scratch}/report.txt").count("\n") == 12
    assert sorted(n for n in os.listdir(scratch) if not n.startswith(".")) == ["report.txt"]


def test_failed_build_keeps_old_report(spark, scratch):
    with open(f"{scratch}/report.txt", "w") as fh:
        fh.write("old\n")
    bad = _lines(spark, 2).withColumn("line", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(Exception):
        publish(bad, scratch, "report.txt")
    assert _read(f"{scratch}/report.txt") == "old\n"


def test_empty_report_is_an_empty_file(spark, scratch):
    empty = _lines(spark, 2).where("false")
    assert publish(empty, scratch, "report.txt") == 0
    assert _read(f"{scratch}/report.txt") == ""


def test_read_lines_positions(spark, scratch):
    path = f"{scratch}/file.txt"
    lines = [f"line {i}" for i in range(5000)] + ["line 1", ""]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, path).orderBy("position").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["line"] for r in got] == lines
    assert [r["position"] for r in got] == list(range(1, len(lines) + 1))


def test_number_rows_computes_its_input_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def pass_on(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    df = spark.range(100, numPartitions=3).selectExpr("100 - id AS k", "IF(id % 9 = 0, NULL, 'x') AS line")
    rows = number_rows(df.mapInArrow(pass_on, df.schema), ["k"]).orderBy("position").collect()
    assert [(r["position"], r["k"], r["line"]) for r in rows] == [(k, k, None if (100 - k) % 9 == 0 else "x") for k in range(1, 101)]
    assert computed.value == 100


def test_number_rows_matches_sorted_order(spark):
    df = spark.range(0, 3000).select(((F.col("id") * 7919) % 3001).alias("k")).repartition(9)
    got = [(r["position"], r["k"]) for r in number_rows(df, ["k"]).orderBy("position").collect()]
    keys = sorted(r["k"] for r in df.collect())
    assert got == list(enumerate(keys, start=1))


def test_write_lines_without_presort_keeps_order(spark, scratch):
    folder = f"{scratch}/plain"
    assert write_lines(_lines(spark, 60), folder, presort=False) == 240
    (part,) = [n for n in os.listdir(folder) if n.startswith("part-")]
    assert _read(f"{folder}/{part}") == "".join(f"|{c}|{n}|\n" for c in range(1, 61) for n in (1, 2, 3, 4))


def test_lines_that_lie_in_ranges_are_built_once(spark, scratch):
    built = spark.sparkContext.accumulator(0)
    text = F.udf(lambda n: built.add(1) or str(n))
    clients = spark.range(100, 0, -1).repartitionByRange(3, "id")
    lines = clients.select(F.col("id").alias("idt_client"), F.lit(1).alias("line_no"), text("id").alias("line"))
    assert publish(lines, scratch, "report.txt", in_ranges=True) == 100
    assert built.value == 100
    with open(f"{scratch}/report.txt") as file:
        assert file.read().split() == [str(n) for n in range(1, 101)]
