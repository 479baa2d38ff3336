"""Outages, unknown fields, running estimates, comparison with the export and located observations, against plain loops."""

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stratus.operators import checks, estimates, fetch_log, unknown_fields
from stratus.schemas import DOCUMENT_LEAVES, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from stratus.sources.inputs import read_table
from tests import brute
from tests.test_jobs import namespace


def test_outages_equal_a_plain_loop(spark, odd):
    log = read_table(spark, odd, "fetch_log")
    good = {r.request_id for r in fetch_log.land_responses(log).collect()}
    runs, state = [], {}
    for r in sorted(log.collect(), key=lambda r: (r.requested_at, r.request_id)):
        run = state.get(r.location_id)
        if r.request_id in good:
            if run:
                run[5] = r.requested_at
            state[r.location_id] = None
        elif run:
            run[3], run[4] = r.requested_at, run[4] + 1
        else:
            state[r.location_id] = [r.location_id, r.request_id, r.requested_at, r.requested_at, 1, None]
            runs.append(state[r.location_id])
    found = fetch_log.outages(log.repartition(5)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str(tuple(r)) for r in runs) and len(runs) > 10


def plain_leaves(value, path=""):
    if path in {p for p, _ in DOCUMENT_LEAVES}:
        return
    if isinstance(value, dict) and value:
        for key, part in value.items():
            yield from plain_leaves(part, f"{path}.{key}" if path else key)
    elif isinstance(value, list) and value:
        for part in value:
            yield from plain_leaves(part, path + "[]")
    else:
        yield path, {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "list"}.get(type(value), "number")


def test_unknown_fields_equal_a_plain_walk(spark, odd):
    # Made-up documents with deep, empty and mixed values beside the given ones.
    extra = ['{"a": [[1, {"b": [{"c": {"d": {"e": [null, "x"]}}}]}], []]}', "{}", '{"location": {"Name": "x", "name": {"y": 1}}}',
             '{"a": [1, 2.5, 1e3, true, {}], "current": null, "": {"": 0}}', "[1]", '{"a": 1} 2']
    given = read_table(spark, odd, "payloads").select("landing_id", "landed_at", "payload")
    more = spark.createDataFrame([(10**12 + i, t) for i, t in enumerate(extra)], "landing_id bigint, payload string")
    landed = given.unionByName(more.withColumn("landed_at", F.lit("2025-01-01 00:00:00").cast("timestamp")))
    rows, first = defaultdict(int), {}
    for r in landed.collect():
        if brute.reason(r.payload) != "malformed_json":
            for leaf in set(plain_leaves(json.loads(r.payload))):
                rows[leaf] += 1
                first[leaf] = min(first.get(leaf, r.landed_at), r.landed_at)
    found = {(r.path, r.type): (r.rows, r.first_landed_at) for r in unknown_fields.unknown_fields(landed).collect()}
    assert found == {leaf: (n, first[leaf]) for leaf, n in rows.items()}
    assert ("a[][].b[].c.d.e[]", "null") in found and ("", "object") in found


def test_running_estimate_follows_the_exact_count(spark, scratch_dir, odd):
    table = f"{namespace(spark, scratch_dir)}.id_sketches"
    rows = read_table(spark, odd, "db_rows")
    day = F.to_date("inserted_at")
    middle = rows.agg(F.percentile_approx(F.unix_date(day), 0.5)).first()[0]
    early = F.coalesce(F.unix_date(day) <= middle, F.lit(True))
    for part in (rows.where(early), rows.where(~early), rows.where(early)):  # the last repeats the first
        estimates.record_batches(part, table, day)
    by_day = defaultdict(list)
    for r in rows.collect():
        by_day[r.inserted_at and r.inserted_at.date()].append(r.id)
    found = {r.day: r for r in estimates.running_estimate(spark, table).collect()}
    assert set(found) == set(by_day)
    seen = []
    for d in sorted(by_day, key=lambda d: (d is not None, d)):
        seen += by_day[d]
        different = len({i for i in seen if i is not None})
        assert (found[d].rows, found[d].non_null_rows) == (len(seen), sum(i is not None for i in seen))
        assert abs(found[d].distinct_ids - different) <= 0.05 * different


def plain_differences(stored, exported):
    sides = [defaultdict(list), defaultdict(list)]
    for side, rows in zip(sides, (stored, exported)):
        for r in rows:
            side[r[0]].append(["NaN" if isinstance(v, float) and math.isnan(v) else v for v in r[1:]])
    for key in set(sides[0]) | set(sides[1]):
        a, b = sides[0].get(key), sides[1].get(key)
        if a is None or b is None:
            yield key, "only_exported" if a is None else "only_stored", None
        elif names := [c for i, c in enumerate(OBSERVATION_COLUMNS[1:]) if {r[i] for r in a} != {r[i] for r in b}]:
            yield key, "changed", names


def test_differences_equal_a_plain_comparison(spark, odd):
    stored, exported = read_table(spark, odd, "observations"), read_table(spark, odd, "db_rows")
    base = list(stored.first())
    made_up = [[-i, *base[1:]] for i in range(1, 6)]
    other = [list(r) for r in made_up]
    made_up[0][2], other[0][2] = 0.0, -0.0
    made_up[1][4], other[1][4] = float("nan"), float("nan")
    made_up[2][1], other[2][1] = "É", "É"
    made_up[3][2], other[3][2] = None, 0.0
    stored = stored.unionByName(spark.createDataFrame(made_up + [made_up[4]], OBSERVATION_SCHEMA))
    exported = exported.unionByName(spark.createDataFrame(other, OBSERVATION_SCHEMA))
    found = [(r.id, r.difference, r.differing_columns) for r in checks.differences(stored, exported).collect()]
    assert sorted(map(str, found)) == sorted(map(str, plain_differences(stored.collect(), exported.collect())))
    assert {f[1] for f in found} == {"only_stored", "only_exported", "changed"}
    assert checks.differences(stored, stored.unionByName(stored)).isEmpty()


def rows_made(plan, name):
    """Rows that the operators called ``name`` put out in a finished plan."""
    kind = plan.nodeName()
    if kind == "AdaptiveSparkPlan":
        return rows_made(plan.executedPlan(), name)
    if kind.endswith("QueryStage"):
        return rows_made(plan.plan(), name)
    below = plan.children()
    own = plan.metrics().apply("numOutputRows").value() if kind == name else 0
    return own + sum(rows_made(below.apply(i), name) for i in range(below.size()))


def test_rows_are_taken_apart_only_for_keys_of_many_versions(spark):
    stored = spark.range(2000).selectExpr("id", "'Oslo' AS city", "1.5D AS temperature")
    exported = spark.range(1990, 2010).selectExpr("id", "IF(id = 1995, 'Bergen', 'Oslo') AS city", "1.5D AS temperature")
    exported = exported.unionByName(spark.createDataFrame([(1996, "Bergen", 1.5), (1996, None, 1.5)], "id bigint, city string, temperature double"))
    found = checks.differences(stored, exported)
    changed = {r.id: r.differing_columns for r in found.collect() if r.difference == "changed"}
    assert changed == {1995: ["city"], 1996: ["city"]} and found.count() == 1990 + 10 + 2
    assert rows_made(found._jdf.queryExecution().executedPlan(), "Generate") == 6  # two columns of the three versions of 1996
