"""Plan shape: reports stay on the JVM, filters and columns reach the Parquet scan."""

import inspect

import pytest

from stratus.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

REPORTS = [
    f for name, f in inspect.getmembers(reports, inspect.isfunction)
    if f.__module__ == reports.__name__ and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_reports_run_without_python(spark, odd, report):
    plan = _plan(report(spark, odd))
    assert not any(node in plan for node in PYTHON_NODES)


def test_city_filter_reaches_the_scan(spark, odd):
    plan = _plan(reports.city_observations(spark, odd))
    assert "PushedFilters: [IsNotNull(city), EqualTo(city,Port Aldvane)]" in plan


def test_flatten_reads_two_columns(spark, odd):
    plan = _plan(reports.flatten_payloads(spark, odd))
    assert "ReadSchema: struct<landing_id:bigint,payload:string>" in plan


def test_key_gate_prunes_stored_keys_to_the_batch_range(spark, odd):
    plan = _plan(reports.primary_key_gate(spark, odd))
    assert "GreaterThanOrEqual(id," in plan and "LessThanOrEqual(id," in plan


@pytest.mark.parametrize("report", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_reports_use_no_window_over_rows(spark, odd, report):
    plan = _plan(report(spark, odd))
    assert "Window " not in plan and "Window(" not in plan


def test_every_report_is_reachable_by_name():
    assert sorted(reports.REPORTS) == sorted(f.__name__ for f in REPORTS)
