"""Results that must not change with the number of rows or the length of a text."""

import os
import threading
from decimal import Decimal

from pyspark.sql import functions as F

from slipwise.functions.measures import finish_mean
from slipwise.operators.skew import skew_join
from slipwise.plans.inquiries import resolve_syntax
from slipwise.sources.storage import replace_file


def test_mean_of_millions_is_rounded_once(spark):
    row = spark.sql("SELECT CAST(4010002.00 AS DECIMAL(38,2)) total, 2000001L n UNION ALL SELECT 2.01, 2L UNION ALL SELECT NULL, 0L")
    means = [r[0] for r in row.select(finish_mean(F.col("total"), F.col("n"))).collect()]
    assert means == [Decimal("2.00"), Decimal("1.01"), None]


def test_long_parameter_text_is_an_error_not_a_crash(spark):
    text = '{"investigationClientIdt":"' + "x" * 300_000 + '"}'  # made up for the test
    found = spark.createDataFrame([(text,)], "text string").select(resolve_syntax(F.col("text")).alias("r")).first()["r"]
    assert (found["mode"], found["error"]) == ("error", "invalid_client_id")


def test_null_keys_reach_several_tasks(spark):
    big = spark.range(4000).select(F.lit(None).cast("long").alias("k"), "id")
    small = spark.range(5).withColumnRenamed("id", "k")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small partitions would be merged
    try:
        joined = skew_join(big, small.hint("merge"), "k", "left_anti")
        assert joined.count() == 4000
        assert joined.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_readers_always_find_a_published_file(spark, scratch):
    target, missing, done = os.path.join(scratch, "report.txt"), [], threading.Event()
    with open(target, "w") as out:
        out.write("old")

    def poll():
        while not done.is_set():
            if not os.path.exists(target):
                missing.append(1)

    reader = threading.Thread(target=poll)
    reader.start()
    for i in range(30):
        staged = os.path.join(scratch, f"staged-{i}")
        with open(staged, "w") as out:
            out.write(str(i))
        replace_file(spark, f"file://{staged}", f"file://{target}")
    done.set()
    reader.join()
    assert not missing and open(target).read() == "29"
