"""Jobs that write: loading payloads, appending batches, models and database copies.

Each job takes the tables and paths it writes as arguments.  Loads classify
every payload row once, keep the slim classified batch (six typed values,
the reason, and the raw text only for rejected rows) persisted while the two
outputs are written, and read the appended rows back from the table.
"""

from __future__ import annotations

import logging
import uuid
import zlib
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratus.operators import catalog, checks, history, ids, observations, payloads
from stratus.operators.fetch_log import land_responses, successful_responses
from stratus.schemas import FETCH_REJECT_DDL, OBSERVATION_COLUMNS, OUTCOMES, REJECT_DDL
from stratus.sources import jdbc
from stratus.sources.landing import read_lines


log = logging.getLogger(__name__)


@dataclass
class LoadResult:
    """What one load did: rows appended, the reject table, the id it continued from,
    and the row count per outcome (counted while the rows were written)."""

    appended: DataFrame
    rejected: DataFrame
    start_after: int
    outcomes: dict[str, int]


def _observed(slim: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Count outcomes as rows pass through the write: no extra pass over the batch."""
    observation = Observation(name)
    reason = F.col(payloads.REASON)
    counted = slim.observe(
        observation,
        *[F.count_if(F.coalesce(reason, F.lit("accepted")) == F.lit(o)).alias(o) for o in OUTCOMES],
    )
    return counted, observation


def load_payloads(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    reject_table: str,
    key: str = "landing_id",
    now: datetime | None = None,
    keep: str = "cache",
) -> LoadResult:
    """Batch load: append accepted payload rows to ``table``, rejected ones to ``reject_table``.

    Creates the namespace and both tables when absent.  Ids continue the
    largest stored id and increase with ``key``; ``inserted_at`` is one load
    time for the run.  Stored rows are never rewritten; rejects are appended.

    ``keep`` says how the classified batch is held while both outputs are
    written: ``cache`` (memory and local disk; lost blocks are recomputed)
    or ``checkpoint`` (saved once to the shared folder, so losing executors
    never means parsing a very large batch again).
    """
    catalog.ensure_observation_table(spark, table)
    catalog.ensure_table(spark, reject_table, REJECT_DDL)
    start_after = ids.stored_high_water(spark, table)
    bounds = batch.agg(F.min(key), F.max(key)).first()
    smallest = bounds[0] if bounds[0] is not None else 0
    reject_cols = [c for c in catalog.table_columns(spark, reject_table) if c != payloads.REASON]
    columns = list(dict.fromkeys([key] + [c for c in reject_cols if c in batch.columns]))
    slim = payloads.slim_classified(batch, columns)
    if keep == "checkpoint":
        slim = slim.checkpoint(eager=True)
    elif keep == "cache":
        slim = slim.persist(StorageLevel.MEMORY_AND_DISK)
    else:
        raise ValueError(f"keep must be 'cache' or 'checkpoint', not {keep!r}")
    try:
        counted, observation = _observed(slim, f"load_{uuid.uuid4().hex[:8]}")
        accepted = counted.where(F.col(payloads.REASON).isNull())
        # Rejects first: should their write fail, no observation is stored yet and a rerun doubles none.
        catalog.append_rows(slim.where(F.col(payloads.REASON).isNotNull()), reject_table)
        catalog.append_rows(ids.assign_ids(accepted, key, start_after, smallest, now), table)
        outcomes = {o: int(observation.get.get(o, 0)) for o in OUTCOMES}
    finally:
        slim.unpersist()
    if bounds[1] is not None:
        ids.record_high_water(spark, table, start_after + 1 + (bounds[1] - smallest))
    log.info("load into %s after id %d: %s", table, start_after, outcomes)
    appended = spark.table(table).where(F.col("id") > start_after).select(*OBSERVATION_COLUMNS)
    return LoadResult(appended, spark.table(reject_table), start_after, outcomes)


def landed_file_rows(spark: SparkSession, root: str, glob: str = "*.jsonl") -> DataFrame:
    """Payload rows from a folder of landed JSON Lines files.

    landing_id numbers the lines 1..n in file and line order (gap-free);
    landed_at is the time of the read.
    """
    lines = read_lines(spark, root, glob, row_id="landing_id")
    return lines.select(
        "landing_id", "source_file", "line_no", F.current_timestamp().alias("landed_at"), "payload"
    )


def load_json_lines(spark: SparkSession, root: str, table: str, reject_table: str,
                    now: datetime | None = None, keep: str = "cache") -> LoadResult:
    """Batch load of every line of the landed JSON Lines files under ``root``."""
    return load_payloads(spark, landed_file_rows(spark, root), table, reject_table, now=now, keep=keep)


def append_observations(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    key: str,
    smallest: int,
    now: datetime | None = None,
) -> DataFrame:
    """Append observation rows (six values plus ``key``) with new ids above the stored ones.

    Returns the appended rows, read back from the table.  Duplicates are
    data: nothing is deduplicated, also not on city and time.
    """
    catalog.ensure_observation_table(spark, table)
    start_after = ids.stored_high_water(spark, table)
    catalog.append_rows(ids.assign_ids(rows, key, start_after, smallest, now), table)
    return spark.table(table).where(F.col("id") > start_after)


def gate_append(spark: SparkSession, batch: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Append ``batch`` to ``table`` only when no key would break the primary key.

    Returns the violations (empty when the batch was appended).  The
    violation report is saved to the shared folder before anything is
    written, so it never reflects the batch's own rows.
    """
    catalog.ensure_observation_table(spark, table)
    violations = checks.key_violations(batch, spark.table(table), key).checkpoint(eager=True)
    if violations.isEmpty():
        catalog.append_rows(batch, table)
    return violations


def sync_export(spark: SparkSession, export: DataFrame, table: str, aside_table: str, key: str = "id") -> DataFrame:
    """Append the rows of an export whose key the observation table lacks; returns them.

    A row that the export repeats whole is appended once.  Rows that cannot be
    appended are stored as the table model ``aside_table`` with the first reason
    that applies: ``null_id``, ``stored`` or ``conflicting`` (different rows with
    one key).  Running the job again appends nothing.
    """
    catalog.ensure_observation_table(spark, table)
    export = export.select(*OBSERVATION_COLUMNS)
    versions = export.where(F.col(key).isNotNull()).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    stored = spark.table(table).select(key).distinct().withColumn("is_stored", F.lit(True))
    reason = F.when(F.col("is_stored"), "stored").when(F.col("versions") > 1, "conflicting")
    # Saved before anything is written, so the verdict never depends on the job's own rows.
    judged = versions.join(stored, key, "left").select(key, reason.alias("reason")).checkpoint(eager=True)
    refused = export.join(judged.where("reason IS NOT NULL"), key)
    null_keys = checks.null_rows(export, key).withColumn("reason", F.lit("null_id"))
    catalog.materialize_table(refused.unionByName(null_keys), aside_table)
    new_keys = judged.where("reason IS NULL").select(key)
    catalog.append_rows(export.join(new_keys, key, "left_semi").distinct(), table)
    return spark.table(table).join(new_keys, key, "left_semi").select(*OBSERVATION_COLUMNS)


def take_snapshot(spark: SparkSession, snapshot: DataFrame, taken_at: datetime, name: str) -> DataFrame:
    """Extend the stored history ``name`` by a snapshot (or start it); earlier versions of the table stay."""
    if spark.catalog.tableExists(name):
        catalog.materialize_table(history.next_snapshot(spark.table(name), snapshot, taken_at), name)
    else:
        catalog.materialize_table(history.first_snapshot(snapshot, taken_at), name)
    return spark.table(name)


def build_latest_readings(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Publish the latest reading of each city as the table model ``name`` if its key holds."""
    catalog.materialize_table(observations.latest_by_city(rows), name, lambda built: checks.require_key(built, "city"))
    return spark.table(name)


def build_located_observations(spark: SparkSession, rows: DataFrame, locations: DataFrame, name: str) -> DataFrame:
    """Store every observation with its monitored location as the table model ``name`` (safe rebuild)."""
    catalog.materialize_table(observations.locate(rows, locations), name)
    return spark.table(name)


def refresh_country_days(spark: SparkSession, rows: DataFrame, arrived: DataFrame | None, locations: DataFrame,
                         name: str) -> DataFrame:
    """Keep the table model ``name``, the weather per country and day, in step with the observations ``rows``.

    Only the days of the rows that ``arrived`` (already among ``rows``) are computed
    again, from all their rows; other days are taken over as stored, so repeating a
    refresh changes nothing.  With None, or without a stored summary, every day is computed.
    """
    if arrived is None or not spark.catalog.tableExists(name):
        catalog.materialize_table(observations.country_days(observations.locate(rows, locations)), name)
        return spark.table(name)
    days = arrived.select(F.to_date("time").alias("day")).where("day IS NOT NULL").distinct().checkpoint(eager=True)
    first, last = days.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return spark.table(name)
    # The range reaches the scan, which skips files and row groups outside of it.
    near = rows.where((F.col("time") >= F.lit(first).cast("timestamp_ntz")) & (F.col("time") < F.date_add(F.lit(last), 1).cast("timestamp_ntz")))
    changed = near.withColumn("day", F.to_date("time")).join(days, "day", "left_semi").drop("day")
    summary = observations.country_days(observations.locate(changed, locations))
    catalog.materialize_table(summary.unionByName(spark.table(name).join(days, "day", "left_anti")), name)
    return spark.table(name)


def build_keys_model(spark: SparkSession, source: DataFrame, name: str, key: str = "id") -> DataFrame:
    """Store the key column of ``source`` as the table model ``name`` (safe rebuild)."""
    catalog.materialize_table(source.select(key), name)
    return spark.table(name)


def build_key_view(spark: SparkSession, model: str, name: str, key: str, value: int | None) -> DataFrame:
    """Catalog view over a stored model keeping the rows whose ``key`` equals ``value`` (none for None)."""
    condition = "false" if value is None else f"`{key}` = {int(value)}"
    catalog.materialize_view(spark, name, f"SELECT * FROM {model} WHERE {condition}")
    return spark.table(name)


def land_fetched(fetch_log: DataFrame, path: str) -> DataFrame:
    """Land successful response bodies as Parquet payload rows under ``path`` (append).

    The files also hold the status, so the continuous load
    (``start_ingest(..., fetched=True)``) reads them like polled responses.
    Bodies that are not JSON are landed too and rejected there with a reason.
    """
    landed = land_responses(fetch_log)
    landed.withColumn("status", F.lit(200)).write.mode("append").parquet(path)
    return fetch_log.sparkSession.read.parquet(path).select(*landed.columns)


def load_fetched(
    spark: SparkSession,
    fetch_log: DataFrame,
    table: str,
    reject_table: str,
    now: datetime | None = None,
) -> DataFrame:
    """Poll-then-load: accepted fetch-log bodies become observation rows keyed by request.

    ``fetch_log`` is either the call log (successful responses are picked
    here) or rows already landed by ``land_fetched`` (no ``status`` column).
    The body is parsed once for both the error-document test and the load
    rules.  Returns request_id with the six observation values of the rows
    appended; rejected bodies go to ``reject_table`` with their reason.
    """
    catalog.ensure_observation_table(spark, table)
    catalog.ensure_table(spark, reject_table, FETCH_REJECT_DDL)
    if "status" in fetch_log.columns:
        landed = successful_responses(fetch_log)
        candidates = fetch_log.where(F.col("status") == 200)
    else:
        landed = payloads.with_document(fetch_log)
        candidates = fetch_log
    start_after = ids.stored_high_water(spark, table)
    smallest = ids.smallest_key(candidates, "request_id")
    if smallest is None:
        smallest = 0
    slim = payloads.slim_classified(landed, ["request_id", "payload"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = slim.where(F.col(payloads.REASON).isNull())
        catalog.append_rows(slim.where(F.col(payloads.REASON).isNotNull()), reject_table)
        catalog.append_rows(ids.assign_ids(accepted, "request_id", start_after, smallest, now), table)
    finally:
        slim.unpersist()
    appended = spark.table(table).where(F.col("id") > start_after)
    request_id = (F.col("id") - F.lit(start_after + 1) + F.lit(smallest)).alias("request_id")
    return appended.select(request_id, *[c for c in OBSERVATION_COLUMNS if c not in ("id", "inserted_at")])


def load_into_database(
    spark: SparkSession,
    batch: DataFrame,
    url: str,
    table: str,
    load_name: str,
    key: str = "landing_id",
    properties: dict | None = None,
    now: datetime | None = None,
) -> int:
    """Load payload rows into a database's observation table, wholly or not at all; returns the rows added.

    Accepted rows are first sent to a staging table over parallel connections.  One
    transaction then copies them to ``table`` with ids above the largest stored one and
    notes ``load_name`` in ``<table>_LOADS``.  A load that fails leaves ``table`` as it
    was; one that is repeated after it succeeded adds nothing.  Rejected lines are left
    out (``payloads.rejects`` lists them with their reason).
    """
    ledger, staged = f"{table}_LOADS", f"{table}_STAGED_{zlib.crc32(load_name.encode()):08X}"
    noted = f"SELECT COUNT(*) FROM {ledger} WHERE load_name = ?"
    if not jdbc.has_table(spark, url, ledger, properties):
        with jdbc.transaction(spark, url, properties) as run:
            run(f"CREATE TABLE {ledger} (load_name VARCHAR(400) NOT NULL PRIMARY KEY, added BIGINT)")
    with jdbc.transaction(spark, url, properties) as run:
        if run(noted, load_name):
            return 0
    smallest = ids.smallest_key(batch, key) or 0
    rows = payloads.flatten(payloads.classify(batch), [key]).withColumn("inserted_at", ids.load_time(now))
    rows = rows.withColumn("id", F.col(key) - F.lit(smallest) + 1).select(*OBSERVATION_COLUMNS)
    jdbc.write_table(rows, url, staged, properties, mode="overwrite")
    columns = ", ".join(f'"{c}"' for c in OBSERVATION_COLUMNS if c != "id")
    with jdbc.transaction(spark, url, properties) as run:
        run(f"LOCK TABLE {table} IN EXCLUSIVE MODE")  # two loads never choose their ids at once
        if run(noted, load_name):
            return 0
        # A task that is repeated after its rows were committed sends them twice.
        if run(f'SELECT COUNT(*) - COUNT(DISTINCT "id") FROM {staged}'):
            raise RuntimeError(f"{staged} holds rows twice; repeat the load {load_name!r}")
        largest = run(f'SELECT MAX("id") FROM {table}') or 0
        added = run(f'INSERT INTO {table} ("id", {columns}) SELECT "id" + {int(largest)}, {columns} FROM {staged}')
        run(f"INSERT INTO {ledger} (load_name, added) VALUES (?, ?)", load_name, added)
    with jdbc.transaction(spark, url, properties) as run:
        run(f"DROP TABLE {staged}")
    log.info("load %s into %s: %d rows", load_name, table, added)
    return added


def database_roundtrip(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    table: str,
    key: str = "id",
    rows_per_slice: int = 1_000_000,
    properties: dict | None = None,
) -> DataFrame:
    """Copy ``rows`` to a database table and read it back in parallel slices of about ``rows_per_slice`` rows."""
    bounds = jdbc.slice_bounds(rows, key, rows_per_slice)
    jdbc.write_table(rows, url, table, properties)
    return jdbc.read_in_slices(spark, url, table, key, bounds, properties)
