"""Polling: each tick, request the current reading for every active location.

Ticks come from Spark's ``rate-micro-batch`` source with one row per
micro-batch.  That source produces exactly one tick per micro-batch however
long the query was stopped, so missed ticks are not replayed after a
restart: polling resumes with the current reading.

Each tick lands the responses as Parquet rows in the fetch-log layout under
``<landing_dir>/tick-<batch id>/``.  A tick that is replayed keeps a landing
that already committed, and replaces one that did not, so every tick lands
its responses exactly once and the continuous load never sees them twice.  The continuous load reads
the landing folder (``start_ingest(..., fetched=True)``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.sources import rounds
from stratus.sources.fetch import fetch_payloads

LANDED_SCHEMA = (
    "request_id bigint, location_id bigint, requested_at timestamp, status int, "
    "elapsed_ms bigint, payload string, error string"
)
# request_id = tick * 2^32 + location_id: unique per tick and location,
# increasing with the tick.  In a tick with ids outside of 0 .. 2^32 - 1 the
# requests are numbered instead.
LOCATION_ID_LIMIT = 1 << 32


def land_tick(locations: DataFrame, transport: Callable, tick: int, requested_at: datetime,
              landing_dir: str, max_concurrency: int, whole: bool = False) -> str:
    """Request every active location once and land the responses for one tick.

    With ``whole`` the tick is landed as a round of ``sources.rounds``, of which loads see all or nothing.
    """
    name = f"tick-{tick:012d}"
    path = f"{landing_dir.rstrip('/')}/{name}"
    if rounds.is_landed(locations.sparkSession, landing_dir, name) if whole else _committed(locations.sparkSession, path):
        return path
    active = locations.where(F.col("active")).select("location_id", "query")
    lowest, highest = active.agg(F.min("location_id"), F.max("location_id")).first()
    fits = lowest is None or (lowest >= 0 and highest < LOCATION_ID_LIMIT)
    fetched = fetch_payloads(active, transport, max_concurrency)
    landed = fetched.select(
        (F.lit(tick).cast("bigint") * F.lit(LOCATION_ID_LIMIT) + (F.col("location_id") if fits else _place(max_concurrency))).alias("request_id"),
        "location_id",
        F.lit(requested_at.isoformat(sep=" ") + "+00:00").cast("timestamp").alias("requested_at"),
        "status",
        "elapsed_ms",
        "payload",
        "error",
    )
    if whole:
        rounds.land_rounds(landed, landing_dir, F.lit(name))
    else:
        landed.write.mode("overwrite").parquet(path)
    return path


def _place(partitions: int) -> Column:
    """A number of its own for each row of a frame of at most ``partitions`` partitions, small if they are even."""
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # its position in the partition
    return row * F.lit(max(1, partitions)) + F.spark_partition_id()


def _committed(spark: SparkSession, path: str) -> bool:
    """True when a landing job already committed ``path`` (its _SUCCESS marker exists)."""
    sc = spark.sparkContext
    marker = sc._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(sc._jsc.hadoopConfiguration()).exists(marker)


def bind_landing(spark: SparkSession, landing_dir: str, checkpoint: str) -> None:
    """Tie a landing folder to one polling checkpoint; another one is refused.

    Ticks are numbered by the checkpoint, so a new one would start again at
    numbers that the folder already holds.
    """
    path = f"{landing_dir.rstrip('/')}/polled-through"
    if _committed(spark, path):
        bound = spark.read.text(path).first()[0]
        if bound != checkpoint:
            raise ValueError(f"{landing_dir} is filled through checkpoint {bound}, not {checkpoint}")
    else:
        spark.createDataFrame([(checkpoint,)], "checkpoint string").coalesce(1).write.mode("overwrite").text(path)


def start_poll(
    spark: SparkSession,
    locations: Callable[[], DataFrame],
    transport: Callable,
    landing_dir: str,
    checkpoint: str,
    interval: str = "1 minute",
    max_concurrency: int = 8,
    max_ticks: int | None = None,
    whole: bool = False,
) -> StreamingQuery:
    """Start polling every ``interval``; ``locations()`` is re-read at every tick.

    ``max_ticks`` bounds a run (a backfill window or a trial): later ticks
    request nothing, so the query can be stopped without cutting a landing short.
    ``whole`` lands each tick as a round for ``start_ingest(..., source_format="rounds")``.
    """

    def on_tick(_tick_rows: DataFrame, batch_id: int) -> None:
        if max_ticks is not None and batch_id >= max_ticks:
            return
        now = datetime.now(timezone.utc).replace(tzinfo=None, second=0, microsecond=0)
        land_tick(locations(), transport, batch_id, now, landing_dir, max_concurrency, whole)

    bind_landing(spark, landing_dir, checkpoint)
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return (
        ticks.writeStream.foreachBatch(on_tick)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .queryName(f"poll_locations_{uuid.uuid4().hex[:8]}")
        .start()
    )


def landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Everything the poller landed so far."""
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{landing_dir.rstrip('/')}/tick-*")
