"""Continuous load: landed payload files -> observation table, one micro-batch at a time.

Progress lives in a Structured Streaming checkpoint that is tied to the
target table (recorded as a table property; another checkpoint is refused).
Each micro-batch is written with ``foreachBatch``:

* the batch is classified once and kept persisted while it is written;
* accepted rows, rejected rows and the batch's outcome counts each replace
  the partition ``load_batch = <batch id>`` of their table, so a batch that
  is replayed after a failure (even one that failed half-way through a
  write) leaves exactly one copy of its rows;
* ids continue the largest id stored by *earlier* batches (or before the
  stream started), so a replay assigns the same ids.  Each batch records the
  last id it could have used beside its outcome counts, so the next batch
  reads a handful of rows instead of the id column of the whole target.

Rows loaded outside the stream may live in the target under
``load_batch = -1`` (``BEFORE_STREAM``), and ``backfill`` adds named batch loads
under partitions of their own, also between micro-batches of a running stream:
each load continues above all ids stored before it.

After ``allow_concurrent_loads`` any number of loads may write the target at the same
time, the stream among them.  Each load then reserves its ids in shared storage and
publishes its partitions in one step; ``load_together`` runs several named loads at once.
"""

from __future__ import annotations

import logging
import zlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.operators import catalog, ids, payloads
from stratus.operators.fetch_log import successful_responses
from stratus.schemas import FETCH_REJECT_DDL, OBSERVATION_COLUMNS, OUTCOMES, PAYLOAD_SCHEMA, REJECT_DDL
from stratus.sources.landing import number_lines, text_reader, with_line_columns
from stratus.sources.rounds import prepare, read_commits
from stratus.streaming.poll import LANDED_SCHEMA

log = logging.getLogger(__name__)

BATCH_COLUMN = "load_batch"
BEFORE_STREAM = -1
CHECKPOINT_PROPERTY = "stratus.stream.checkpoint"
CONCURRENT_PROPERTY = "stratus.concurrent_loads"
COUNTS_DDL = "outcome string, rows bigint, last_id bigint"


def _bind_checkpoint(spark: SparkSession, table: str, checkpoint: str) -> None:
    bound = catalog.table_properties(spark, table).get(CHECKPOINT_PROPERTY)
    if bound is None:
        catalog.set_table_property(spark, table, CHECKPOINT_PROPERTY, checkpoint)
    elif bound != checkpoint:
        raise ValueError(f"{table} is loaded through checkpoint {bound}, not {checkpoint}")


def ensure_stream_tables(spark: SparkSession, table: str, reject_table: str, counts_table: str,
                         reject_ddl: str = REJECT_DDL) -> None:
    """Create the three batch-partitioned tables of a continuous load if absent."""
    catalog.ensure_observation_table(spark, table, batch_column=BATCH_COLUMN)
    catalog.ensure_table(spark, reject_table, f"{reject_ddl}, {BATCH_COLUMN} bigint", [BATCH_COLUMN])
    catalog.ensure_table(spark, counts_table, f"{COUNTS_DDL}, {BATCH_COLUMN} bigint", [BATCH_COLUMN])


def allow_concurrent_loads(spark: SparkSession, table: str) -> None:
    """From now on loads of ``table`` reserve their ids, so that they may run at the same time.

    Call it while no load runs.  It looks up the largest stored id once.
    """
    if CONCURRENT_PROPERTY not in catalog.table_properties(spark, table):
        ids.record_high_water(spark, table, ids.stored_high_water(spark, table))
        catalog.set_table_property(spark, table, CONCURRENT_PROPERTY, "true")


class BatchWriter:
    """``foreachBatch`` function that writes one micro-batch idempotently."""

    def __init__(self, table: str, reject_table: str, counts_table: str, key: str = "landing_id",
                 fetched: bool = False, clock: Callable[[], datetime] | None = None,
                 lines_root: str | None = None, rounds_root: str | None = None):
        self.table = table
        self.reject_table = reject_table
        self.counts_table = counts_table
        self.key = key
        self.fetched = fetched
        self.clock = clock or (lambda: datetime.now(timezone.utc).replace(tzinfo=None))
        self.lines_root = lines_root
        self.rounds_root = rounds_root

    def landed_lines(self, batch: DataFrame, now: datetime) -> DataFrame:
        """Payload rows from one micro-batch of landed JSON Lines files.

        Files arrive whole in one micro-batch, so lines are numbered per file
        here; the landing key numbers the batch's lines without gaps.
        """
        numbered = number_lines(with_line_columns(batch), self.lines_root, key=self.key)
        return numbered.withColumn("landed_at", F.lit(now.isoformat(sep=" ") + "+00:00").cast("timestamp"))

    def start_after(self, spark: SparkSession, batch_id: int) -> int:
        """Largest id written before ``batch_id``, by the stream or beside it."""
        if batch_id < BEFORE_STREAM:
            others = spark.table(self.table).where(F.col(BATCH_COLUMN) != batch_id)
            return ids.largest_id(others, above=ids.high_water_mark(spark, self.table))
        counts = spark.table(self.counts_table)
        # Usually the batch just before has a record; only otherwise are all earlier ones read.
        for earlier in (F.col(BATCH_COLUMN) == batch_id - 1, F.col(BATCH_COLUMN) < batch_id):
            recorded = counts.where(earlier).agg(F.max("last_id")).first()[0]
            if recorded is not None:
                outside = spark.table(self.table).where(F.col(BATCH_COLUMN) <= BEFORE_STREAM)
                return ids.largest_id(outside, above=int(recorded))
        # First batch on this target: rows stored before the stream started,
        # scanned above the table's id mark only.
        earlier = spark.table(self.table).where(F.col(BATCH_COLUMN) < batch_id)
        return ids.largest_id(earlier, above=ids.high_water_mark(spark, self.table))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = self.clock()
        if self.lines_root is not None:
            batch = self.landed_lines(batch, now)
        if self.rounds_root is not None:
            batch = read_commits(batch, self.rounds_root, LANDED_SCHEMA)
        inputs = successful_responses(batch) if self.fetched else batch
        reject_cols = [c for c in catalog.table_columns(spark, self.reject_table)
                       if c not in (payloads.REASON, BATCH_COLUMN)]
        keep = list(dict.fromkeys([self.key] + [c for c in reject_cols if c in batch.columns]))
        slim = payloads.slim_classified(inputs, keep).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # One pass over the batch: key bounds and the six outcome counts.
            reason = F.col(payloads.REASON)
            outcome = F.coalesce(reason, F.lit("accepted"))
            summary = slim.agg(
                F.min(self.key).alias("lo"),
                F.max(F.when(reason.isNull(), F.col(self.key))).alias("hi"),
                *[F.count_if(outcome == F.lit(o)).alias(o) for o in OUTCOMES],
            ).first()
            smallest = summary.lo if summary.lo is not None else 0
            concurrent = CONCURRENT_PROPERTY in catalog.table_properties(spark, self.table)
            if concurrent:
                span = 0 if summary.hi is None else summary.hi - smallest + 1
                ledger = f"{catalog.table_location(spark, self.table)}/_reserved_ids"
                start_after = ids.reserve_ids(spark, ledger, ids.high_water_mark(spark, self.table), span)
            else:
                start_after = self.start_after(spark, batch_id)
            replace = catalog.publish_partition if concurrent else catalog.overwrite_partition
            last_id = start_after if summary.hi is None else start_after + 1 + (summary.hi - smallest)
            accepted = slim.where(reason.isNull())
            stamped = ids.assign_ids(accepted, self.key, start_after, smallest, now)
            replace(stamped, self.table, BATCH_COLUMN, batch_id)
            replace(slim.where(reason.isNotNull()), self.reject_table, BATCH_COLUMN, batch_id)
            counts = {o: int(summary[o]) for o in OUTCOMES}
            count_rows = spark.createDataFrame([(o, n, last_id) for o, n in counts.items()], COUNTS_DDL)
            replace(count_rows, self.counts_table, BATCH_COLUMN, batch_id)
            if concurrent:  # the next load starts looking for free ids here
                ids.record_high_water(spark, self.table, max(last_id, ids.high_water_mark(spark, self.table)))
            log.info("batch %d of %s: %s", batch_id, self.table, counts)
        finally:
            slim.unpersist()


def backfill(spark: SparkSession, rows: DataFrame, table: str, reject_table: str, counts_table: str,
             load_name: str, fetched: bool = False) -> DataFrame:
    """Batch load of payload rows (or fetch-log rows) into the target of a continuous load.

    Returns the rows appended under ``load_name``.  A load repeated under its name
    replaces its own rows and rejects.  Run it between micro-batches, or at any time
    once ``allow_concurrent_loads`` was called for the table.
    """
    ensure_stream_tables(spark, table, reject_table, counts_table, FETCH_REJECT_DDL if fetched else REJECT_DDL)
    partition = BEFORE_STREAM - 1 - zlib.crc32(load_name.encode())
    BatchWriter(table, reject_table, counts_table, "request_id" if fetched else "landing_id", fetched)(rows, partition)
    return spark.table(table).where(F.col(BATCH_COLUMN) == partition).select(*OBSERVATION_COLUMNS)


def load_together(spark: SparkSession, loads: dict[str, DataFrame], table: str, reject_table: str, counts_table: str,
                  at_once: int = 4, fetched: bool = False) -> dict[str, Exception]:
    """Run named batch loads, up to ``at_once`` of them at the same time; returns the error of each that failed.

    A failed load leaves no rows behind and can be repeated under its name.
    """
    ensure_stream_tables(spark, table, reject_table, counts_table, FETCH_REJECT_DDL if fetched else REJECT_DDL)
    allow_concurrent_loads(spark, table)
    with ThreadPoolExecutor(at_once) as pool:
        running = {name: pool.submit(backfill, spark, rows, table, reject_table, counts_table, name, fetched)
                   for name, rows in loads.items()}
    return {name: load.exception() for name, load in running.items() if load.exception()}


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    table: str,
    reject_table: str,
    counts_table: str,
    checkpoint: str,
    interval: str = "1 minute",
    until_caught_up: bool = False,
    max_files_per_trigger: int | None = None,
    fetched: bool = False,
    clock: Callable[[], datetime] | None = None,
    max_bytes_per_trigger: int | None = None,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Start the continuous load of landed payload files under ``source_dir``.

    ``source_format`` is ``parquet`` (payload rows with landing ids) or
    ``jsonl`` (raw JSON Lines files in any sub-folder; lines are numbered per
    file and keyed per micro-batch) or ``rounds`` (polling rounds landed as a whole, see
    ``sources.rounds``; implies ``fetched``).  ``interval`` is the processing-time
    trigger (one minute by default); ``until_caught_up`` processes everything
    available and stops (tests, backfills).  ``max_bytes_per_trigger`` or
    ``max_files_per_trigger`` bound a micro-batch, so a backlog after downtime
    is worked off in steps.  ``fetched`` reads fetch-log rows (as landed by
    the poller), keeps successful responses and keys them by ``request_id``.
    """
    if source_format not in ("parquet", "jsonl", "rounds"):
        raise ValueError(f"unknown source format {source_format!r}")
    fetched = fetched or source_format == "rounds"
    if fetched and source_format == "jsonl":
        raise ValueError("responses landed by the poller are Parquet")
    reject_ddl = FETCH_REJECT_DDL if fetched else REJECT_DDL
    ensure_stream_tables(spark, table, reject_table, counts_table, reject_ddl)
    _bind_checkpoint(spark, table, checkpoint)
    if source_format == "jsonl":
        reader = text_reader(spark.readStream)
    elif source_format == "rounds":
        reader = spark.readStream.schema("value string").option("recursiveFileLookup", "true")
    else:
        reader = spark.readStream.schema(LANDED_SCHEMA if fetched else PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if source_format == "jsonl":
        source = reader.text(source_dir).select("value", "_metadata")
    elif source_format == "rounds":
        source = reader.text(prepare(spark, source_dir))
    else:
        source = reader.parquet(source_dir)
    writer = BatchWriter(table, reject_table, counts_table, "request_id" if fetched else "landing_id",
                         fetched, clock, lines_root=source_dir if source_format == "jsonl" else None,
                         rounds_root=source_dir if source_format == "rounds" else None)
    stream = source.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    stream = stream.trigger(availableNow=True) if until_caught_up else stream.trigger(processingTime=interval)
    return stream.queryName(f"load_{table.replace('.', '_')}").start()


def streamed_rows(spark: SparkSession, table: str) -> DataFrame:
    """Rows the continuous load appended (every batch partition), observation columns."""
    return spark.table(table).where(F.col(BATCH_COLUMN) > BEFORE_STREAM).select(*OBSERVATION_COLUMNS)


def outcome_totals(spark: SparkSession, counts_table: str) -> DataFrame:
    """Running count per outcome over all committed micro-batches: always six rows."""
    counts = spark.table(counts_table).where(F.col(BATCH_COLUMN) > BEFORE_STREAM)
    sums = counts.agg(
        *[F.coalesce(F.sum(F.when(F.col("outcome") == o, F.col("rows"))), F.lit(0)).cast("bigint").alias(o)
          for o in OUTCOMES]
    )
    pairs = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return sums.selectExpr(f"stack({len(OUTCOMES)}, {pairs}) as (outcome, rows)")
