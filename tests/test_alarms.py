"""Alarms for silent locations equal a plain loop, however the stream is cut and restarted."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from stratus.operators.fetch_log import land_responses
from stratus.sources.inputs import read_table
from stratus.streaming import alarms
from tests.test_jobs import namespace


def plain_alarms(log, hours):
    good = {r.request_id for r in land_responses(log).collect()}
    rows = sorted(log.collect(), key=lambda r: (r.requested_at, r.request_id))
    limit, since = timedelta(hours=hours), {}
    for r in rows:
        start = since.setdefault(r.location_id, r.requested_at)
        if r.request_id in good:
            if r.requested_at - start > limit:
                yield r.location_id, start, start + limit
            since[r.location_id] = r.requested_at
    for location, start in since.items():
        if rows[-1].requested_at - start > limit:
            yield location, start, start + limit


@pytest.mark.parametrize("hours, pieces", [(168, 1), (400, 4)])
def test_alarms_equal_a_plain_loop(spark, scratch_dir, odd, hours, pieces):
    table, landing = f"{namespace(spark, scratch_dir)}.alarms", os.path.join(scratch_dir, "landing")
    log = read_table(spark, odd, "fetch_log")
    # Pieces of equal row counts, which may cut through a tick.
    ordered = [r.request_id for r in log.orderBy("requested_at", "request_id").collect()]
    size = -(-len(ordered) // pieces)
    for at in range(0, len(ordered), size):
        log.where(F.col("request_id").isin(ordered[at:at + size])).coalesce(1).write.mode("append").parquet(landing)
        query = alarms.start_alarms(spark, landing, table, os.path.join(scratch_dir, "checkpoint"), hours, until_caught_up=True)
        query.awaitTermination()
    found = sorted(map(tuple, alarms.raised(spark, table).collect()))
    assert found == sorted(plain_alarms(log, hours)) and found
