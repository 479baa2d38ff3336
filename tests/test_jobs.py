"""Jobs that write tables, each in its own namespace under a fresh folder."""

import os
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stratus.operators import catalog, checks, ids
from stratus.plans import jobs, reports
from stratus.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from stratus.sources.inputs import read_table
from tests import brute


def namespace(spark, scratch_dir):
    ns = f"t_{uuid.uuid4().hex[:10]}"
    catalog.ensure_namespace(spark, ns, os.path.join(scratch_dir, "wh"))
    return ns


def stored_rows(spark, n, start=1):
    """Made-up stored observation rows with ids from ``start``."""
    rows = [(start + i, f"City {i % 3}", 10.0 + i, "Sunny", 5.0, datetime(2025, 6, 7, 10, i % 60),
             datetime(2025, 6, 7, 12, 0), "-4.0") for i in range(n)]
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def test_load_appends_accepted_and_sets_rejects_aside(spark, scratch_dir, odd):
    ns = namespace(spark, scratch_dir)
    table, rejects = f"{ns}.observations", f"{ns}.rejects"
    catalog.ensure_observation_table(spark, table)
    catalog.append_rows(stored_rows(spark, 5, start=100), table)
    batch = read_table(spark, odd, "payloads")
    now = datetime(2025, 10, 1, 8, 30)
    result = jobs.load_payloads(spark, batch, table, rejects, now=now)
    appended = result.appended.collect()

    source = {r.landing_id: r.payload for r in batch.collect()}
    accepted = sorted(k for k, p in source.items() if brute.reason(p) is None)
    assert len(appended) == len(accepted)
    assert len(appended) + result.rejected.count() == len(source)
    assert len({r.id for r in appended}) == len(appended)
    assert min(r.id for r in appended) > 104
    assert {r.inserted_at for r in appended} == {now}
    # ids increase with landing_id: sorting by id gives the landing order
    by_id = sorted(appended, key=lambda r: r.id)
    expected = [brute.flatten(source[k]) for k in accepted]
    assert [{c: getattr(r, c) for c in expected[0]} for r in by_id] == expected
    # stored rows untouched
    assert spark.table(table).where("id <= 104").count() == 5
    reasons = {r.landing_id: r.reason for r in result.rejected.collect()}
    assert reasons == {k: brute.reason(p) for k, p in source.items() if brute.reason(p) is not None}


def test_second_load_continues_ids_and_appends_rejects(spark, scratch_dir, odd):
    ns = namespace(spark, scratch_dir)
    table, rejects = f"{ns}.observations", f"{ns}.rejects"
    batch = read_table(spark, odd, "payloads")
    first = jobs.load_payloads(spark, batch, table, rejects)
    top = first.appended.agg(F.max("id")).first()[0]
    n_rejects = spark.table(rejects).count()
    second = jobs.load_payloads(spark, batch, table, rejects)
    assert second.appended.agg(F.min("id")).first()[0] > top
    assert spark.table(rejects).count() == 2 * n_rejects


def test_append_twice_keeps_every_row_twice(spark, scratch_dir, odd):
    ns = namespace(spark, scratch_dir)
    table = f"{ns}.observations"
    flat = reports.flatten_payloads(spark, odd)
    smallest = ids.smallest_key(read_table(spark, odd, "payloads"), "landing_id")
    first = jobs.append_observations(spark, flat, table, "landing_id", smallest).collect()
    second = jobs.append_observations(spark, flat, table, "landing_id", smallest).collect()
    assert len(first) == len(second) == flat.count()
    assert min(r.id for r in second) > max(r.id for r in first)
    values = lambda rows: sorted(tuple(str(getattr(r, c)) for c in OBSERVATION_COLUMNS[1:] if c != "inserted_at") for r in rows)
    assert values(first) == values(second)
    assert spark.table(table).select("id").distinct().count() == 2 * len(first)


def test_ensure_table_is_repeatable_and_keeps_rows(spark, scratch_dir):
    ns = f"t_{uuid.uuid4().hex[:10]}"
    table = f"{ns}.observations"
    catalog.ensure_observation_table(spark, table)
    assert spark.table(table).schema == OBSERVATION_SCHEMA
    catalog.append_rows(stored_rows(spark, 3), table)
    catalog.ensure_observation_table(spark, table)
    catalog.ensure_observation_table(spark, table)
    assert spark.table(table).count() == 3


def test_append_matches_columns_by_name(spark, scratch_dir):
    ns = namespace(spark, scratch_dir)
    table = f"{ns}.observations"
    catalog.ensure_observation_table(spark, table)
    shuffled = stored_rows(spark, 2).select(*reversed(OBSERVATION_COLUMNS))
    catalog.append_rows(shuffled, table)
    assert sorted(r.city for r in spark.table(table).collect()) == ["City 0", "City 1"]


def test_ids_do_not_depend_on_partitioning(spark):
    keys = spark.createDataFrame([(k,) for k in [17, 3, 99, 4, 50, 51, 1000]], "k bigint")
    a = {r.k: r.id for r in ids.assign_ids(keys.repartition(1), "k", 10, 3).collect()}
    b = {r.k: r.id for r in ids.assign_ids(keys.repartition(7), "k", 10, 3).collect()}
    assert a == b
    ordered = sorted(a)
    assert [a[k] for k in ordered] == sorted(a.values())
    assert min(a.values()) == 11


def test_gate_refuses_a_batch_with_violations(spark, scratch_dir):
    ns = namespace(spark, scratch_dir)
    table = f"{ns}.observations"
    catalog.ensure_observation_table(spark, table)
    catalog.append_rows(stored_rows(spark, 3, start=1), table)
    bad = stored_rows(spark, 2, start=3).union(stored_rows(spark, 1, start=9)).union(stored_rows(spark, 1, start=9))
    bad = bad.union(stored_rows(spark, 1, start=50).withColumn("id", F.lit(None).cast("bigint")))
    violations = {(r.id, r.violation): r.rows for r in jobs.gate_append(spark, bad, table).collect()}
    assert violations == {(3, "stored"): 1, (9, "repeated"): 2, (None, "null"): 1}
    assert spark.table(table).count() == 3
    good = stored_rows(spark, 2, start=20)
    assert jobs.gate_append(spark, good, table).count() == 0
    assert spark.table(table).count() == 5


def test_keys_model_rebuild_and_view(spark, scratch_dir):
    ns = namespace(spark, scratch_dir)
    source = spark.createDataFrame([(1,), (1,), (None,), (2,)], "id bigint")
    jobs.build_keys_model(spark, source, f"{ns}.keys_model")
    view = f"{ns}.keys_one"
    jobs.build_key_view(spark, f"{ns}.keys_model", view, "id", 1)
    assert sorted(r.id for r in spark.table(view).collect()) == [1, 1]
    jobs.build_keys_model(spark, spark.createDataFrame([(1,), (3,)], "id bigint"), f"{ns}.keys_model")
    assert sorted(r.id for r in spark.table(f"{ns}.keys_model").collect()) == [1, 3]
    assert [r.id for r in spark.table(view).collect()] == [1]
    failing = spark.range(3).select(F.expr("assert_true(id < 1)").cast("bigint").alias("id"))
    with pytest.raises(Exception):
        jobs.build_keys_model(spark, failing, f"{ns}.keys_model")
    assert sorted(r.id for r in spark.table(f"{ns}.keys_model").collect()) == [1, 3]
    assert [r.id for r in spark.table(view).collect()] == [1]


ID_CASES = [
    ("a null", [(1,), (None,)], 0, 1),
    ("one row", [(1,)], 0, 0),
    ("repeats", [(1,), (1,), (1,), (2,), (None,), (None,)], 1, 2),
    ("empty", [], 0, 0),
]


@pytest.mark.parametrize("name,rows,unique_failures,null_failures", ID_CASES, ids=[c[0] for c in ID_CASES])
def test_check_suite_on_small_tables(spark, name, rows, unique_failures, null_failures):
    model = spark.createDataFrame(rows, "id int")
    specs = spark.createDataFrame(
        [(1, "model", "id", "unique", True), (2, "model", "id", "not_null", True), (3, "model", "id", "unique", False)],
        "check_id bigint, table_name string, column_name string, check_name string, enabled boolean",
    )
    got = {r.check_name: (r.failures, r.passed) for r in checks.run_checks(specs, {"model": model}).collect()}
    assert got == {"unique": (unique_failures, unique_failures == 0), "not_null": (null_failures, null_failures == 0)}


def test_load_reports_outcomes_counted_during_the_write(spark, scratch_dir, odd):
    ns = namespace(spark, scratch_dir)
    batch = read_table(spark, odd, "payloads")
    result = jobs.load_payloads(spark, batch, f"{ns}.observations", f"{ns}.rejects")
    assert result.outcomes == {r.outcome: r.rows for r in reports.load_summary(spark, odd).collect()}


def test_dense_ids_are_gap_free_and_ordered(spark):
    rows = [(k % 97, f"t{k}") for k in range(2000)] + [(5, "tie")] * 30
    df = spark.createDataFrame(rows, "k bigint, t string")
    for parts in (1, 3, 16):
        got = ids.dense_ids(df, ["k"], 41, partitions=parts).collect()
        assert sorted(r.id for r in got) == list(range(42, 42 + len(rows)))
        by_id = sorted(got, key=lambda r: r.id)
        assert [r.k for r in by_id] == sorted(r[0] for r in rows)


def test_rapid_rebuilds_keep_the_current_version(spark, scratch_dir):
    ns = namespace(spark, scratch_dir)
    for i in range(5):
        catalog.materialize_table(spark.createDataFrame([(i,)], "id bigint"), f"{ns}.m")
        assert [r.id for r in spark.table(f"{ns}.m").collect()] == [i]
    versions = catalog.model_versions(spark, f"{ns}.m")
    assert len(versions) == 5
    assert [r.id for r in spark.table(versions[-1]).collect()] == [4]


def test_high_water_mark_is_kept_and_checked(spark, scratch_dir, odd):
    ns = namespace(spark, scratch_dir)
    table, rejects = f"{ns}.observations", f"{ns}.rejects"
    batch = read_table(spark, odd, "payloads")
    first = jobs.load_payloads(spark, batch, table, rejects)
    top = first.appended.agg(F.max("id")).first()[0]
    mark = ids.stored_high_water(spark, table)
    assert mark >= top
    # rows appended by another writer, with ids above the mark, are still found
    catalog.append_rows(stored_rows(spark, 2, start=mark + 1000), table)
    assert ids.stored_high_water(spark, table) == mark + 1001
    second = jobs.load_payloads(spark, batch, table, rejects)
    assert second.start_after == mark + 1001
    assert second.appended.agg(F.min("id")).first()[0] > mark + 1001


def test_load_with_a_checkpointed_batch_gives_the_same_rows(spark, scratch_dir, odd):
    ns = namespace(spark, scratch_dir)
    batch = read_table(spark, odd, "payloads")
    now = datetime(2025, 10, 1, 8, 30)
    cached = jobs.load_payloads(spark, batch, f"{ns}.a", f"{ns}.ra", now=now)
    saved = jobs.load_payloads(spark, batch, f"{ns}.b", f"{ns}.rb", now=now, keep="checkpoint")
    assert sorted(map(tuple, cached.appended.collect())) == sorted(map(tuple, saved.appended.collect()))
    assert cached.outcomes == saved.outcomes
    with pytest.raises(ValueError):
        jobs.load_payloads(spark, batch, f"{ns}.c", f"{ns}.rc", keep="memory")
