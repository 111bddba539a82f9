from slipwise.operators.diff import report_diff, report_diff_positional


def _report(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "position bigint, line string")


def test_set_diff(spark):
    left = _report(spark, ["a", "b", "b", "c"])
    right = _report(spark, ["b", "d", "a", "A"])
    got = sorted(tuple(r) for r in report_diff(left, right).collect())
    assert got == [("left", 4, "c"), ("right", 2, "d"), ("right", 4, "A")]


def test_set_diff_keeps_lines_without_text_and_every_repeat(spark):
    left = _report(spark, [None, "a", "", "b", "b", "c"])
    right = _report(spark, ["a", None, "a", "d", "d", ""])
    got = sorted(tuple(r) for r in report_diff(left, right).collect())
    assert got == [("left", 1, None), ("left", 4, "b"), ("left", 5, "b"), ("left", 6, "c"), ("right", 2, None), ("right", 4, "d"), ("right", 5, "d")]
    empty = left.where("false")
    assert report_diff(left, empty).count() == 6 and report_diff(empty, empty).count() == 0


def test_set_diff_joins_both_reports_at_once(spark):
    plan = report_diff(_report(spark, ["a"]), _report(spark, ["b"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftAnti") == 1


def test_positional_diff(spark):
    left = _report(spark, ["a", "b", "c"])
    right = _report(spark, ["a", "c", "b", "d"])
    got = sorted(tuple(r) for r in report_diff_positional(left, right).collect())
    assert got == [(2, "b", "c"), (3, "c", "b"), (4, None, "d")]
