"""Raise an alarm for each location that has gone too long without a successful answer.

The calls to the weather service are read as a stream, and the time of the latest call is
the clock.  Spark keeps one small state per location: since when it is silent, and whether
that was reported.  A timer raises the alarm as soon as the clock passes the limit, also
if the location itself is never called again.

Alarms go to a table, one partition per micro-batch, so a batch that is repeated after a
failure raises none twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stratus.operators import catalog
from stratus.operators.fetch_log import with_success
from stratus.streaming.poll import LANDED_SCHEMA

ALARMS_DDL = "location_id bigint, silent_since timestamp, due_at timestamp"
BATCH_COLUMN = "raised_in"
# Calls of one tick can fall into two micro-batches; rows this much behind the clock still count.
_SLACK_MS = 60_000


def silences(calls: DataFrame, hours: float) -> DataFrame:
    """(location_id, silent_since, due_at) for each silence longer than ``hours``.

    ``calls`` is a stream of (location_id, request_id, requested_at, ok) in the order of
    ``requested_at``.  A silence starts at a location's first call and at each successful one.
    """
    limit = int(hours * 3_600_000)

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        since, reported = state.get if state.exists else (None, False)
        late = []
        if state.hasTimedOut:
            late.append(since)
            reported = True
        else:
            calls = pd.concat(list(batches)).sort_values(["at", "request_id"])
            for at, ok in zip(calls["at"].tolist(), calls["ok"].tolist()):
                if since is None:
                    since = at
                if ok:
                    if at - since > limit and not reported:
                        late.append(since)
                    since, reported = at, False
        state.update((since, reported))
        if not reported:
            # The watermark trails the clock by the slack, and so does the timer.
            state.setTimeoutTimestamp(max(since + limit - _SLACK_MS, state.getCurrentWatermarkMs() + 1, 1))
        yield pd.DataFrame({"location_id": [key[0]] * len(late), "since": late}).astype("int64")

    timed = calls.withWatermark("requested_at", f"{_SLACK_MS} milliseconds").withColumn("at", F.unix_millis("requested_at"))
    found = timed.groupBy("location_id").applyInPandasWithState(
        watch, "location_id bigint, since bigint", "since bigint, reported boolean", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("location_id", F.timestamp_millis("since").alias("silent_since"), F.timestamp_millis(F.col("since") + limit).alias("due_at"))


def start_alarms(spark: SparkSession, landing_dir: str, table: str, checkpoint: str, hours: float = 168,
                 interval: str = "1 minute", until_caught_up: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch the responses landed in ``landing_dir`` and add an alarm to ``table`` for each long silence."""
    catalog.ensure_table(spark, table, f"{ALARMS_DDL}, {BATCH_COLUMN} bigint", [BATCH_COLUMN])
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    alarms = silences(with_success(reader.parquet(landing_dir)), hours)

    def add(batch: DataFrame, batch_id: int) -> None:
        catalog.overwrite_partition(batch, table, BATCH_COLUMN, batch_id)

    stream = alarms.writeStream.foreachBatch(add).outputMode("append").option("checkpointLocation", checkpoint)
    stream = stream.trigger(availableNow=True) if until_caught_up else stream.trigger(processingTime=interval)
    return stream.queryName(f"alarms_{table.replace('.', '_')}").start()


def raised(spark: SparkSession, table: str) -> DataFrame:
    """All alarms raised so far."""
    return spark.table(table).drop(BATCH_COLUMN)
