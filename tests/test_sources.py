"""Landed JSON Lines, JDBC round trip and the fetcher."""

import os
import uuid

from pyspark.sql import functions as F

from stratus.plans import jobs
from stratus.schemas import OBSERVATION_SCHEMA
from stratus.sources.fetch import fetch_payloads, scrub_text
from stratus.sources.landing import read_lines
from stratus.sources.inputs import read_table

# Made-up landed lines: JSON, empty, blank, a stray carriage return, Unicode, a long line.
LINES_A = ['{"a": 1}', "", "   ", "b\r", "L'Haÿ-les-Roses é", "x" * 5000, "last"]
LINES_B = ["only line"]


def _write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def _expected(files):
    return sorted((rel, i + 1, line) for rel, lines in files.items() for i, line in enumerate(lines))


def test_numbering_leaves_lines_where_they_were_read(spark, scratch_dir):
    _write(scratch_dir, "a.jsonl", LINES_A)
    plan = read_lines(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_read_lines_numbers_lines_per_file(spark, scratch_dir):
    files = {"landing/dt=2025-06-07/part 1.jsonl": LINES_A, "landing/dt=2025-06-08/p+2.jsonl": LINES_B}
    for rel, lines in files.items():
        _write(scratch_dir, rel, lines)
    _write(scratch_dir, "landing/notes.txt", ["not landed"])
    got = sorted(tuple(r) for r in read_lines(spark, scratch_dir).collect())
    assert got == _expected(files)


def test_read_lines_across_file_splits(spark, scratch_dir):
    lines = [f'{{"n": {i}, "pad": "{"p" * (i % 50)}"}}' for i in range(3000)] + ["", "tail"]
    files = {"landing/big.jsonl": lines, "landing/small.jsonl": LINES_A}
    for rel, content in files.items():
        _write(scratch_dir, rel, content)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_lines(spark, scratch_dir)
        got = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == _expected(files)


def test_read_landed_payload_files_round_trip(spark, scratch_dir, sf001):
    payloads = read_table(spark, sf001, "payloads").select("source_file", "line_no", "payload").collect()
    files = {}
    for r in sorted(payloads, key=lambda r: (r.source_file, r.line_no)):
        files.setdefault(r.source_file, []).append(r.payload)
    for rel, lines in files.items():
        _write(scratch_dir, rel, lines)
    got = sorted(tuple(r) for r in read_lines(spark, scratch_dir).collect())
    # The tables keep a subset of each file's lines, so read-back numbers are
    # the physical positions: 1..n in the stored line order.
    assert got == _expected(files)


def test_database_round_trip(spark, odd):
    rows = read_table(spark, odd, "observations")
    url = f"jdbc:derby:memory:rt_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    back = jobs.database_roundtrip(spark, rows, url, "OBS", "id", 2000, props)
    assert back.rdd.getNumPartitions() > 4
    assert back.schema.simpleString() == OBSERVATION_SCHEMA.simpleString()
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows.collect())


def made_up_transport(query):
    """A made-up weather service: 503 for queries starting with Z, else a tiny document."""
    if query.startswith("Z"):
        return 503, None, "HTTPError: 503 for url: https://weather.invalid/current?access_key=made-up-secret&query=Z"
    return 200, '{"location": {"name": "%s"}}' % query.split(",")[0], None


def test_fetch_calls_every_location_once(spark, odd):
    locations = read_table(spark, odd, "locations")
    fetched = fetch_payloads(locations, made_up_transport, max_concurrency=3)
    assert fetched.rdd.getNumPartitions() == 3
    rows = fetched.collect()
    assert sorted(r.location_id for r in rows) == sorted(r.location_id for r in locations.collect())
    for r in rows:
        if r.query.startswith("Z"):
            assert (r.status, r.payload) == (503, None)
        else:
            assert r.status == 200 and r.error is None


def test_scrub_text_removes_key():
    assert scrub_text("GET https://x.invalid/c?access_key=abc123&query=Oslo failed") == (
        "GET https://x.invalid/c?access_key=***&query=Oslo failed")
    assert scrub_text(None) is None


def test_land_and_load_fetched(spark, scratch_dir, odd):
    log = read_table(spark, odd, "fetch_log")
    landed = jobs.land_fetched(log, os.path.join(scratch_dir, "landed"))
    assert landed.where(F.col("payload").contains('"success": false')).count() == 0
    ns = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE NAMESPACE {ns} LOCATION '{scratch_dir}/wh'")
    loaded = jobs.load_fetched(spark, log, f"{ns}.observations", f"{ns}.rejects")
    got = {r.request_id for r in loaded.collect()}
    rejected = {r.request_id for r in spark.table(f"{ns}.rejects").collect()}
    assert got.isdisjoint(rejected)
    assert got | rejected == {r.request_id for r in landed.collect()}
    # the landed folder loads to the same rows as the call log
    again = jobs.load_fetched(spark, landed, f"{ns}.observations_again", f"{ns}.rejects_again")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in loaded.collect())


class _MadeUpResponse:
    """Stands in for an HTTP response (made up for the test; no socket is opened)."""

    def __init__(self, status, body):
        self.status, self.body = status, body

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False

    def read(self):
        return self.body.encode()


def test_http_transport_retries_and_scrubs():
    import urllib.error

    from stratus.sources.fetch import HttpTransport

    calls = []

    def opener(url, timeout):
        calls.append(url)
        if len(calls) == 1:
            raise urllib.error.URLError("timed out")
        return _MadeUpResponse(200, '{"ok": true}')

    transport = HttpTransport("https://weather.invalid/current", "made-up-key", retries=2, backoff_s=0, opener=opener)
    assert transport("Oslo, Norway") == (200, '{"ok": true}', None)
    assert len(calls) == 2

    def failing(url, timeout):
        raise urllib.error.URLError("refused")

    status, body, error = HttpTransport("https://weather.invalid/current", "made-up-key", retries=1, backoff_s=0,
                                        opener=failing)("Oslo")
    assert status is None and body is None
    assert "made-up-key" not in error and "access_key=***" in error


def test_fetch_with_threads_caps_requests_in_flight(spark, odd):
    from stratus.sources.fetch import fetch_payloads

    locations = read_table(spark, odd, "locations")
    fetched = fetch_payloads(locations, made_up_transport, max_concurrency=4, threads_per_task=2)
    assert fetched.rdd.getNumPartitions() == 2
    assert sorted(r.location_id for r in fetched.collect()) == sorted(r.location_id for r in locations.collect())


def test_lines_survive_a_change_of_cores(spark, scratch_dir):
    from stratus.sources.landing import read_lines

    path = os.path.join(scratch_dir, "files")
    os.makedirs(path)
    with open(os.path.join(path, "a.jsonl"), "w") as out:
        out.writelines(f'{{"line": {i}, "text": "{"x" * 80}"}}\n' for i in range(400_000))
    before = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    try:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "8")
        lines = read_lines(spark, path)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
        right = lines.where(F.get_json_object("payload", "$.line").cast("int") == F.col("line_no") - 1)
        assert right.select("line_no").distinct().count() == lines.count() == 400_000
    finally:
        if before is None:
            spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        else:
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", before)
