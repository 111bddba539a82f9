"""Plan shape: one scan per table, no Python in the report, filters at the scan."""

from slipwise.plans.report import full_report, records
from slipwise.sources.tables import load_tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_full_report_scans_each_table_once_without_python(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001", names=("bettor", "slip"))
    plan = _plan(full_report(t.bettor, t.slip))
    assert plan.count("slip.parquet") == 1 and plan.count("bettor.parquet") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_investigation_filter_reaches_both_scans(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001", names=("bettor", "slip"))
    plan = _formatted(records(t.bettor, t.slip, 5))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 2 and all("EqualTo(idt_client,5)" in line for line in pushed)


def test_exact_results_do_not_depend_on_partitioning(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01", names=("bettor", "slip"))
    one = sorted(full_report(t.bettor, t.slip).collect())
    other = sorted(full_report(t.bettor.repartition(3), t.slip.repartition(13, "idt_ticket")).collect())
    assert one == other


def test_skew_join_spreads_a_hot_key_and_equals_the_plain_join(spark):
    from collections import Counter

    from pyspark.sql import functions as F

    from slipwise.operators.skew import hot_keys, skew_join

    # A third of the big side's rows share key 5; a NULL key and an unmatched key too.
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(5)).when(F.col("id") == 1, F.lit(None)).otherwise(F.col("id") % 50 + 100).alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.range(100, 140).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w")).union(
        spark.createDataFrame([(5, 50)], "k long, w long")
    )
    assert hot_keys(big, "k", 20) == {5: 7}
    for how in ("inner", "left", "left_semi", "left_anti"):
        salted = skew_join(big, small, "k", how, partitions=20)
        assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, big.join(small, "k", how).collect()))
    # With shuffles kept as planned (no broadcast, no coalescing), the hot key
    # reaches several join tasks instead of one.
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        spread = skew_join(big, small, "k", "inner", hot={5: 8}).where("k = 5")
        tasks = spread.select(F.spark_partition_id().alias("p")).distinct().count()
        plain = big.join(small, "k").where("k = 5").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert plain == 1 and tasks > 1
