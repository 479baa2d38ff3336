"""Polling rounds are landed, and read, as a whole."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stratus.sources import rounds
from stratus.sources.inputs import read_table
from stratus.streaming import ingest, poll
from tests.test_jobs import namespace
from tests.test_sources import made_up_transport


def failing(rows):
    """The same answers, of which some can be written before the write fails."""
    broken = F.when(F.col("request_id") % 7 == 3, F.raise_error(F.lit("made up"))).otherwise(F.col("payload"))
    return rows.repartition(8).withColumn("payload", broken)


def test_loads_see_whole_rounds_only(spark, scratch_dir, odd):
    ns, landing, checkpoint = namespace(spark, scratch_dir), os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "checkpoint")
    log = read_table(spark, odd, "fetch_log")
    half = F.when(F.col("request_id") % 2 == 0, "even").otherwise("odd")
    even, odd_rows = log.where("request_id % 2 = 0"), log.where("request_id % 2 = 1")

    def seen():
        return sorted(r.request_id for r in rounds.landed_rounds(spark, landing, poll.LANDED_SCHEMA).collect())

    def loaded():
        query = ingest.start_ingest(spark, landing, f"{ns}.observations", f"{ns}.rejects", f"{ns}.outcomes", checkpoint,
                                    until_caught_up=True, source_format="rounds")
        query.awaitTermination()
        return ingest.outcome_totals(spark, f"{ns}.outcomes").agg(F.sum("rows")).first()[0]

    assert seen() == [] and loaded() == 0
    with pytest.raises(Exception, match="made up"):
        rounds.land_rounds(failing(odd_rows), landing, half)
    assert seen() == [] and loaded() == 0
    assert rounds.land_rounds(odd_rows, landing, half) == ["odd"]
    assert rounds.land_rounds(odd_rows, landing, half) == []
    wanted = sorted(r.request_id for r in odd_rows.collect())
    first = loaded()
    assert seen() == wanted and first > 0
    assert rounds.land_rounds(log, landing, half) == ["even"]  # the other round is there already
    assert seen() == sorted(r.request_id for r in log.collect())
    once = ingest.BatchWriter(f"{ns}.once", f"{ns}.once_rejects", f"{ns}.once_outcomes", "request_id", fetched=True)
    ingest.ensure_stream_tables(spark, f"{ns}.once", f"{ns}.once_rejects", f"{ns}.once_outcomes", ingest.FETCH_REJECT_DDL)
    once(even, 0)
    assert loaded() - first == ingest.outcome_totals(spark, f"{ns}.once_outcomes").agg(F.sum("rows")).first()[0]


def test_a_tick_is_requested_and_landed_once(spark, scratch_dir, odd):
    locations, calls = read_table(spark, odd, "locations"), os.path.join(scratch_dir, "calls")
    os.makedirs(calls)

    def counted(query):
        with open(os.path.join(calls, str(abs(hash(query)))), "a") as log:
            log.write("x")
        return made_up_transport(query)

    for _ in range(2):
        poll.land_tick(locations, counted, 3, datetime(2025, 10, 1, 8), scratch_dir, 2, whole=True)
    active = locations.where("active").count()
    assert rounds.landed_rounds(spark, scratch_dir, poll.LANDED_SCHEMA).count() == active
    assert sum(os.path.getsize(os.path.join(calls, f)) for f in os.listdir(calls)) == active
