import pytest
from pyspark.sql import functions as F

from builders import bettors, slips
from slipwise.plans.inquiries import batch_investigation_reports, inquiry_resolution, resolve_syntax

CASES = [
    ("{}", "full", None, None),
    ("{ }", "full", None, None),
    ('{"investigationClientIdt":null}', "full", None, None),
    ('{"investigationClientIdt":"5"}', "client", 5, None),
    ('{"investigationClientIdt":"0001473"}', "client", 1473, None),
    ('{ "investigationClientIdt" : "+1163" }', "client", 1163, None),
    ('{"investigationClientIdt":-7}', "client", -7, None),
    ('{"investigationClientIdt":99999}', "client", 99999, None),
    ('{"investigationClientIdt":""}', "error", None, "invalid_client_id"),
    ('{"investigationClientIdt":" 12"}', "error", None, "invalid_client_id"),
    ('{"investigationClientIdt":"12\\n"}', "error", None, "invalid_client_id"),
    ('{"investigationClientIdt":"cliente-447"}', "error", None, "invalid_client_id"),
    ('{"investigationClientIdt":"9223372036854775808"}', "error", None, "invalid_client_id"),
    ('{"investigationClientIdt":true}', "error", None, "invalid_client_id"),
    ('{"investigationClientIdt":1.5}', "error", None, "invalid_client_id"),
    ('{"investigationClientIdt":"175"', "error", None, "invalid_parameters"),
    ('{"investigationClientIdt":"1","motivo":"x"}', "error", None, "invalid_parameters"),
    ('{"investigationClientIdt":"1"} trailing', "error", None, "invalid_parameters"),
    ('{"investigationClientIdt":{"a":1}}', "error", None, "invalid_parameters"),
    ("{'investigationClientIdt':'1'}", "error", None, "invalid_parameters"),
    ("[1]", "error", None, "invalid_parameters"),
    ("", "error", None, "invalid_parameters"),
]


def test_parameter_syntax(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "p string")
    got = [tuple(r) for r in df.select(resolve_syntax(F.col("p")).alias("r")).select("r.mode", "r.idt_client", "r.error").collect()]
    assert got == [c[1:] for c in CASES]


def test_inquiry_resolution_checks_activity(spark):
    b = bettors(spark, [(5, "Loja", "1"), (7, "Sem", "2")])
    s = slips(spark, [(1, 1.0, 1, 1, 5, 2.0), (2, 1.0, 1, 1, 99, 2.0)])
    inquiries = spark.createDataFrame(
        [
            (1, '{"investigationClientIdt":"005"}'),
            (2, '{"investigationClientIdt":"7"}'),
            (3, '{"investigationClientIdt":"99"}'),
            (4, "{}"),
            (5, '{"investigationClientIdt":"x"}'),
        ],
        "idt_inquiry bigint, des_parameters string",
    )
    got = sorted(tuple(r) for r in inquiry_resolution(b, s, inquiries).collect())
    assert got == [
        (1, "client", 5, None),
        (2, "error", None, "no_transactions"),
        (3, "error", None, "no_transactions"),
        (4, "full", None, None),
        (5, "error", None, "invalid_client_id"),
    ]


def test_batch_investigation_blocks(spark, scratch):
    b = bettors(spark, [(5, "Loja", "1")])
    s = slips(spark, [(1, 1.0, 1, 1, 5, 2.0)])
    inquiries = spark.createDataFrame(
        [(1, '{"investigationClientIdt":"5"}'), (2, '{"investigationClientIdt":"+5"}'), (3, "{}"), (4, '{"x":1}')],
        "idt_inquiry bigint, des_parameters string",
    )
    errors = f"{scratch}/errors"
    rows = batch_investigation_reports(b, s, inquiries, errors).collect()
    assert sorted((r["idt_inquiry"], r["line_no"]) for r in rows) == [(i, n) for i in (1, 2) for n in (1, 2, 3, 4)]
    assert [tuple(r) for r in spark.read.parquet(errors).select("idt_inquiry", "error").collect()] == [(4, "invalid_parameters")]
