"""Picking documents by a long list of ids."""

import pytest

from slipwise.llm.text import semi_join


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_many_ids_give_the_plain_join_without_a_broadcast_of_them(spark, how):
    docs = spark.createDataFrame([("a", i % 900 if i % 10 else None) for i in range(2000)], "text string, doc_id long")
    ids = spark.range(0, 2000, 3).toDF("doc_id").checkpoint()
    found = semi_join(docs, ids, how, most=100)
    assert found.columns == docs.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, docs.join(ids, "doc_id", how).select(docs.columns).collect()))


def test_driver_holds_no_more_for_more_ids(spark):
    docs = spark.range(0, 400_000).selectExpr("id AS doc_id", "'x' AS text")
    kept = semi_join(docs, docs.where("doc_id % 2 = 0").select("doc_id").checkpoint())
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    hinted = [line for line in plan.splitlines() if "strategy=broadcast" in line]
    assert len(hinted) == 1 and "_row" in hinted[0]
