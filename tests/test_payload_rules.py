import os

import pytest

from stratus.functions import documents
from stratus.operators import payloads
from stratus.schemas import OUTCOMES
from stratus.plans import reports
from stratus.sources.inputs import read_table
from tests import brute
from tests.conftest import data_root


def _expected(spark, folder):
    rows = read_table(spark, folder, "payloads").select("landing_id", "payload").collect()
    return {r.landing_id: (r.payload, brute.reason(r.payload)) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rejects_match_brute_force(spark, scale):
    folder = os.path.join(data_root(), scale)
    expected = {k: r for k, (_, r) in _expected(spark, folder).items() if r is not None}
    got = {r.landing_id: r.reason for r in reports.reject_payloads(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flatten_matches_brute_force(spark, scale):
    folder = os.path.join(data_root(), scale)
    expected = {k: brute.flatten(p) for k, (p, r) in _expected(spark, folder).items() if r is None}
    got = {r.landing_id: r.asDict() for r in reports.flatten_payloads(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, row in got.items():
        row.pop("landing_id")
        assert row == expected[key], key


def test_summary_counts_add_up(spark, odd):
    total = read_table(spark, odd, "payloads").count()
    summary = {r.outcome: r.rows for r in reports.load_summary(spark, odd).collect()}
    assert list(summary) == OUTCOMES
    assert sum(summary.values()) == total
    by_file = reports.load_summary_by_file(spark, odd).collect()
    assert sum(r.rows for r in by_file) == total
    assert all(r.rows > 0 for r in by_file)


def test_document_parsed_once(spark, odd):
    """The parse must not be copied into the pushed-down acceptance filter."""
    spark.conf.set("spark.sql.maxPlanStringLength", str(10**8))
    try:
        df = reports.flatten_payloads(spark, odd)
        plan = df._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxPlanStringLength")
    assert plan.count("parseJson") == 1


def test_loads_look_up_each_field_once(spark, odd):
    slim = payloads.slim_classified(read_table(spark, odd, "payloads"), ["landing_id", "payload"])
    plan = slim._jdf.queryExecution().optimizedPlan().toString()
    for path in ("location.name", "location.localtime", "location.utc_offset", "current.temperature", "current.wind_speed"):
        assert plan.count(f"$.{path},") == 1


def test_text_after_the_object_is_refused_whatever_it_is(spark):
    # Made-up lines that imitate the end of a list, also with the line's own length.
    lines = ['{"a":1},11]', '{"a":1},7]', '{"a":1}]', '{"a":1},{"b":2}', '{"a":1} x', '{"a":1}, 12]']
    rows = spark.createDataFrame([(t,) for t in lines + ['{"a":1} ']], "payload string")
    assert [r.ok for r in rows.select(documents.parse_document("payload").isNotNull().alias("ok")).collect()] == [False] * 6 + [True]
