"""Stale offsets, late landings, latest readings, location history and the export sync, against plain Python."""

import re
import uuid
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratus.operators import catalog
from stratus.plans import builds, jobs, reports
from stratus.sources.inputs import read_table

HOURS = re.compile(r"\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*\Z")


def hours(text):
    found = HOURS.match(text or "")
    return Decimal(found[1]) if found else None


def instant(row):
    if row.time is None or hours(row.utc_offset) is None:
        return None
    return row.time - timedelta(seconds=float(hours(row.utc_offset) * 3600))


def utc(moment):
    """A collected TIMESTAMP as a UTC wall clock."""
    return moment.astimezone(timezone.utc).replace(tzinfo=None)


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, odd, sf001):
    return odd if request.param == "odd" else sf001


def test_offset_mismatches(spark, folder):
    places = defaultdict(set)
    for r in read_table(spark, folder, "locations_current").collect():
        places[r.name].add(r.utc_offset)
    wanted = Counter()
    for r in read_table(spark, folder, "observations").collect():
        known = places.get(r.city, set())
        if r.utc_offset is not None and not any(o == r.utc_offset or hours(o) is not None and hours(o) == hours(r.utc_offset) for o in known):
            wanted.update((r.id, r.city, r.time, r.utc_offset, o) for o in known)
    assert Counter(map(tuple, reports.offset_mismatches(spark, folder).collect())) == wanted


def test_late_landings(spark, folder):
    landed = {r.landing_id: r for r in read_table(spark, folder, "payloads").collect()}
    wanted = {}
    for r in reports.flatten_payloads(spark, folder).collect():
        seen = instant(r)
        if seen is not None and utc(landed[r.landing_id].landed_at) - seen > timedelta(hours=1):
            wanted[r.landing_id] = (seen, r.city, (utc(landed[r.landing_id].landed_at) - seen) / timedelta(hours=1))
    found = {r.landing_id: (utc(r.observed_at), r.city, r.delay_hours) for r in reports.late_landings(spark, folder).collect()}
    assert found.keys() == wanted.keys() and wanted
    assert all(found[k][:2] == wanted[k][:2] and found[k][2] == pytest.approx(wanted[k][2]) for k in wanted)


def test_latest_reading_of_each_city(spark, folder):
    best = {}
    for r in read_table(spark, folder, "observations").collect():
        if r.city is not None and instant(r) is not None:
            best[r.city] = max(best.get(r.city, (datetime.min, -1)), (instant(r), r.id))
    rows = builds.latest_city_readings(spark, folder).collect()
    assert {r.city: (utc(r.observed_at), r.id) for r in rows} == best and len(rows) == len(best)


def test_a_broken_key_is_not_published(spark):
    ns = f"t_{uuid.uuid4().hex[:10]}"
    catalog.ensure_namespace(spark, ns)
    from stratus.operators.checks import require_key

    for rows in ([("a",), ("b",)], [("a",), ("a",)], [(None,)]):
        frame = spark.createDataFrame(rows, "city string")
        if rows == [("a",), ("b",)]:
            catalog.materialize_table(frame, f"{ns}.m", lambda built: require_key(built, "city"))
        else:
            with pytest.raises(ValueError):
                catalog.materialize_table(frame, f"{ns}.m", lambda built: require_key(built, "city"))
    assert sorted(r.city for r in spark.table(f"{ns}.m").collect()) == ["a", "b"]


def test_location_history(spark, folder):
    ns = f"t_{uuid.uuid4().hex[:10]}"
    before = {tuple(r) for r in read_table(spark, folder, "locations").collect()}
    after = {tuple(r) for r in read_table(spark, folder, "locations_current").collect()}
    first, second = datetime(2025, 10, 5), datetime(2025, 11, 5)
    wanted = {(*r, first, None if r in after else second) for r in before} | {(*r, second, None) for r in after - before}
    rows = builds.snapshot_locations(spark, folder, ns).collect()
    assert {(*tuple(r)[:-2], utc(r.valid_from), r.valid_to and utc(r.valid_to)) for r in rows} == wanted
    again = jobs.take_snapshot(spark, read_table(spark, folder, "locations_current"), datetime(2025, 12, 1), f"{ns}.location_history")
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, rows))


def test_export_sync(spark, folder):
    ns = f"t_{uuid.uuid4().hex[:10]}"
    table, aside = f"{ns}.observations", f"{ns}.aside"
    catalog.ensure_observation_table(spark, table)
    catalog.append_rows(read_table(spark, folder, "observations"), table)
    stored = {r.id for r in read_table(spark, folder, "observations").collect()}
    export = read_table(spark, folder, "db_rows")
    rows = [tuple(r) for r in export.collect()]
    versions = defaultdict(set)
    for r in rows:
        versions[r[0]].add(r)

    def reason(key):
        return "null_id" if key is None else "stored" if key in stored else "conflicting" if len(versions[key]) > 1 else None

    appended = jobs.sync_export(spark, export.orderBy(F.rand(1)), table, aside).collect()
    assert Counter(map(tuple, appended)) == Counter({r for r in rows if reason(r[0]) is None})
    refused = spark.table(aside).collect()
    assert Counter((r.id, r.reason) for r in refused) == Counter((r[0], reason(r[0])) for r in rows if reason(r[0]))
    total = spark.table(table).count()
    assert jobs.sync_export(spark, export, table, aside).collect() == [] and spark.table(table).count() == total


def test_the_key_check_guards_the_append(spark, odd):
    ns = f"t_{uuid.uuid4().hex[:10]}"
    table = f"{ns}.observations"
    stored = read_table(spark, odd, "observations")
    assert jobs.gate_append(spark, stored, table).collect() == [] and spark.table(table).count() == stored.count()
    assert jobs.gate_append(spark, read_table(spark, odd, "db_rows"), table).count() > 0
    assert spark.table(table).count() == stored.count()
