"""Continuous load and polling, run until caught up on made-up landing folders."""

import os
import time
import uuid
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stratus.operators import catalog
from stratus.plans import reports
from stratus.schemas import OBSERVATION_COLUMNS
from stratus.sources import rounds
from stratus.sources.inputs import read_table
from stratus.streaming import ingest, poll
from tests.test_jobs import stored_rows


def _staged_files(spark, folder, scratch_dir, parts):
    staged = os.path.join(scratch_dir, "staged")
    read_table(spark, folder, "payloads").repartitionByRange(parts, "landing_id").write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def _land(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))


def _setup(spark, scratch_dir):
    ns = f"t_{uuid.uuid4().hex[:10]}"
    catalog.ensure_namespace(spark, ns, os.path.join(scratch_dir, "wh"))
    table = f"{ns}.observations"
    catalog.ensure_observation_table(spark, table, batch_column=ingest.BATCH_COLUMN)
    seed = stored_rows(spark, 4, start=500).withColumn(ingest.BATCH_COLUMN, F.lit(ingest.BEFORE_STREAM).cast("bigint"))
    catalog.append_rows(seed, table)
    return ns, table


def _run(spark, landing, ns, checkpoint):
    q = ingest.start_ingest(spark, landing, f"{ns}.observations", f"{ns}.rejects", f"{ns}.outcomes",
                            checkpoint, until_caught_up=True, max_files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None


def _values(rows):
    return Counter(tuple(getattr(r, c) for c in OBSERVATION_COLUMNS if c not in ("id", "inserted_at")) for r in rows)


def _check_against_batch(spark, folder, ns, table):
    streamed = ingest.streamed_rows(spark, table).collect()
    batch = reports.flatten_payloads(spark, folder).collect()
    assert _values(streamed) == _values(batch)
    assert len({r.id for r in streamed}) == len(streamed)
    assert min(r.id for r in streamed) > 503
    rejects = reports.reject_payloads(spark, folder).collect()
    stream_rejects = spark.table(f"{ns}.rejects").collect()
    assert sorted((r.landing_id, r.reason) for r in stream_rejects) == sorted((r.landing_id, r.reason) for r in rejects)
    totals = {r.outcome: r.rows for r in ingest.outcome_totals(spark, f"{ns}.outcomes").collect()}
    assert totals == {r.outcome: r.rows for r in reports.load_summary(spark, folder).collect()}


def test_stream_equals_batch_load(spark, scratch_dir, odd):
    ns, table = _setup(spark, scratch_dir)
    landing = os.path.join(scratch_dir, "landing")
    _land(_staged_files(spark, odd, scratch_dir, 3), landing)
    _run(spark, landing, ns, os.path.join(scratch_dir, "checkpoint"))
    assert spark.table(table).select(ingest.BATCH_COLUMN).distinct().count() == 4
    _check_against_batch(spark, odd, ns, table)
    # one load time per micro-batch, and ids of a later batch above those of an earlier one
    per_batch = (spark.table(table).where(F.col(ingest.BATCH_COLUMN) >= 0).groupBy(ingest.BATCH_COLUMN)
                 .agg(F.countDistinct("inserted_at").alias("stamps"), F.min("id").alias("lo"), F.max("id").alias("hi"))
                 .orderBy(ingest.BATCH_COLUMN).collect())
    assert all(r.stamps == 1 for r in per_batch)
    assert all(a.hi < b.lo for a, b in zip(per_batch, per_batch[1:]))


def test_restart_after_a_lost_commit_writes_nothing_twice(spark, scratch_dir, odd):
    ns, table = _setup(spark, scratch_dir)
    landing = os.path.join(scratch_dir, "landing")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    files = _staged_files(spark, odd, scratch_dir, 4)
    _land(files[:2], landing)
    _run(spark, landing, ns, checkpoint)
    # A crash after the last batch wrote its rows but before its commit: drop the commit.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    _land(files[2:], landing)
    _run(spark, landing, ns, checkpoint)
    _check_against_batch(spark, odd, ns, table)


def test_byte_bound_splits_a_backlog(spark, scratch_dir, odd):
    ns, table = _setup(spark, scratch_dir)
    landing = os.path.join(scratch_dir, "landing")
    files = _staged_files(spark, odd, scratch_dir, 4)
    _land(files, landing)
    q = ingest.start_ingest(spark, landing, table, f"{ns}.rejects", f"{ns}.outcomes", os.path.join(scratch_dir, "cp"),
                            until_caught_up=True, max_bytes_per_trigger=os.path.getsize(files[0]) + 1)
    q.awaitTermination()
    assert q.exception() is None
    assert spark.table(f"{ns}.outcomes").select(ingest.BATCH_COLUMN).distinct().count() >= 2
    _check_against_batch(spark, odd, ns, table)


def test_restart_after_a_partly_written_batch(spark, scratch_dir, odd):
    ns, table = _setup(spark, scratch_dir)
    landing = os.path.join(scratch_dir, "landing")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    files = _staged_files(spark, odd, scratch_dir, 4)
    _land(files[:2], landing)
    _run(spark, landing, ns, checkpoint)
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    # Half-written batch: one of its data files never made it (made up for the test).
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type
    partition = os.path.join(location.replace("file:", ""), f"{ingest.BATCH_COLUMN}={last}")
    data_files = sorted(f for f in os.listdir(partition) if f.endswith(".parquet"))
    assert data_files
    os.remove(os.path.join(partition, data_files[0]))
    spark.catalog.refreshTable(table)
    _land(files[2:], landing)
    _run(spark, landing, ns, checkpoint)
    spark.catalog.refreshTable(table)
    _check_against_batch(spark, odd, ns, table)


def test_target_is_tied_to_one_checkpoint(spark, scratch_dir, odd):
    ns, _ = _setup(spark, scratch_dir)
    landing = os.path.join(scratch_dir, "landing")
    _land(_staged_files(spark, odd, scratch_dir, 1), landing)
    _run(spark, landing, ns, os.path.join(scratch_dir, "checkpoint"))
    with pytest.raises(ValueError):
        _run(spark, landing, ns, os.path.join(scratch_dir, "other-checkpoint"))


def made_up_service(query):
    """A made-up weather service that answers every query with a tiny document."""
    return 200, '{"location": {"name": "%s"}}' % query.split(",")[0], None


def test_poll_lands_every_active_location_per_tick(spark, scratch_dir, odd):
    landing = os.path.join(scratch_dir, "poll-landing")
    locations = read_table(spark, odd, "locations")
    q = poll.start_poll(spark, lambda: locations, made_up_service, landing, os.path.join(scratch_dir, "poll-cp"),
                        interval="1 second", max_concurrency=2, max_ticks=2)
    try:
        deadline = time.time() + 90
        while time.time() < deadline and len({p["batchId"] for p in q.recentProgress}) < 2:
            assert q.exception() is None
            time.sleep(0.3)
    finally:
        q.stop()
    landed = poll.landed_responses(spark, landing)
    active = sorted(r.location_id for r in locations.where("active").collect())
    per_tick = Counter((r.request_id // poll.LOCATION_ID_LIMIT, r.location_id) for r in landed.collect())
    assert sorted(k[1] for k in per_tick if k[0] == 0) == active
    assert sorted(k[1] for k in per_tick if k[0] == 1) == active
    assert set(per_tick.values()) == {1}


@pytest.mark.parametrize("whole", [False, True])
def test_location_ids_of_any_size_are_polled(spark, scratch_dir, whole):
    places = [-5, 0, 7, (1 << 32) - 1, 1 << 32, 10**12, 2**63 - 1] + list(range(10**10, 10**10 + 50))
    locations = spark.createDataFrame([(k, f"place {k}", True) for k in places], "location_id bigint, query string, active boolean")
    for tick in (0, 1):
        poll.land_tick(locations, made_up_service, tick, datetime(2025, 6, 7, 12, tick), scratch_dir, 3, whole=whole)
    landed = (rounds.landed_rounds(spark, scratch_dir, poll.LANDED_SCHEMA) if whole else poll.landed_responses(spark, scratch_dir)).collect()
    assert sorted(r.location_id for r in landed) == sorted(places * 2)
    assert len({r.request_id for r in landed}) == len(landed)
    assert Counter(r.request_id // poll.LOCATION_ID_LIMIT for r in landed) == {0: len(places), 1: len(places)}


def made_up_full_service(query):
    """A made-up weather service answering with a complete document for the place."""
    from tests.test_edge_cases import doc

    return 200, doc({"location.name": query.split(",")[0]}), None


def test_polled_responses_feed_the_continuous_load(spark, scratch_dir, odd):
    from stratus.plans import jobs

    landing = os.path.join(scratch_dir, "poll-landing")
    locations = read_table(spark, odd, "locations")
    for tick in (0, 1):
        poll.land_tick(locations, made_up_full_service, tick, datetime(2025, 6, 7, 12, tick), landing, 2)
    # A replayed tick keeps the landing it already committed.
    before = sorted(os.listdir(os.path.join(landing, "tick-000000000001")))
    poll.land_tick(locations, made_up_full_service, 1, datetime(2025, 6, 7, 12, 1), landing, 2)
    assert sorted(os.listdir(os.path.join(landing, "tick-000000000001"))) == before

    ns = f"t_{uuid.uuid4().hex[:10]}"
    catalog.ensure_namespace(spark, ns, os.path.join(scratch_dir, "wh"))
    q = ingest.start_ingest(spark, f"{landing}/tick-*", f"{ns}.observations", f"{ns}.rejects", f"{ns}.outcomes",
                            os.path.join(scratch_dir, "cp"), until_caught_up=True, fetched=True)
    q.awaitTermination()
    assert q.exception() is None
    streamed = ingest.streamed_rows(spark, f"{ns}.observations").collect()
    active = locations.where("active").count()
    assert len(streamed) == 2 * active
    batch = jobs.load_fetched(spark, poll.landed_responses(spark, landing), f"{ns}.batch", f"{ns}.batch_rejects")
    assert _values(streamed) == _values(batch.collect())


def _write_jsonl(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_stream_of_json_lines_files(spark, scratch_dir, odd):
    from stratus.plans import jobs

    payloads = read_table(spark, odd, "payloads").select("source_file", "line_no", "payload").collect()
    files = {}
    for r in sorted(payloads, key=lambda r: (r.source_file, r.line_no)):
        files.setdefault(r.source_file, []).append(r.payload)
    names = sorted(files)
    landing = os.path.join(scratch_dir, "jsonl-landing")
    ns, table = _setup(spark, scratch_dir)
    checkpoint = os.path.join(scratch_dir, "jsonl-cp")

    def run():
        q = ingest.start_ingest(spark, landing, table, f"{ns}.rejects", f"{ns}.outcomes", checkpoint,
                                until_caught_up=True, max_files_per_trigger=40, source_format="jsonl")
        q.awaitTermination()
        assert q.exception() is None

    for rel in names[: len(names) // 2]:
        _write_jsonl(landing, rel, files[rel])
    run()
    for rel in names[len(names) // 2:]:
        _write_jsonl(landing, rel, files[rel])
    run()

    streamed = ingest.streamed_rows(spark, table).collect()
    assert _values(streamed) == _values(reports.flatten_payloads(spark, odd).collect())
    assert len({r.id for r in streamed}) == len(streamed)
    # rejects carry the file and the physical line of the landed file
    positions = {(rel, i + 1): line for rel, lines in files.items() for i, line in enumerate(lines)}
    rejects = spark.table(f"{ns}.rejects").collect()
    assert len(rejects) == len(reports.reject_payloads(spark, odd).collect())
    assert all(positions[(r.source_file, r.line_no)] == r.payload for r in rejects)
    batch = jobs.load_payloads(spark, read_table(spark, odd, "payloads"), f"{ns}.batch", f"{ns}.batch_rejects")
    assert batch.outcomes == {r.outcome: r.rows for r in ingest.outcome_totals(spark, f"{ns}.outcomes").collect()}


def test_a_backfill_between_micro_batches_keeps_ids_distinct(spark, scratch_dir, odd):
    ns, table = _setup(spark, scratch_dir)
    landing, checkpoint = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "checkpoint")
    files = _staged_files(spark, odd, scratch_dir, 2)
    _land(files[:1], landing)
    _run(spark, landing, ns, checkpoint)
    batch = read_table(spark, odd, "payloads")
    first = ingest.backfill(spark, batch, table, f"{ns}.rejects", f"{ns}.outcomes", "again").count()
    again = ingest.backfill(spark, batch, table, f"{ns}.rejects", f"{ns}.outcomes", "again").count()
    _land(files[1:], landing)
    _run(spark, landing, ns, checkpoint)
    assert first == again == reports.flatten_payloads(spark, odd).count()
    stored = [r.id for r in spark.table(table).collect()]
    assert len(set(stored)) == len(stored) == 4 + 2 * first


def test_a_landing_folder_is_tied_to_one_polling_checkpoint(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    poll.bind_landing(spark, landing, "/checkpoints/a")
    poll.bind_landing(spark, landing, "/checkpoints/a")
    with pytest.raises(ValueError):
        poll.bind_landing(spark, landing, "/checkpoints/b")
