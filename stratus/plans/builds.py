"""Writing jobs over a data folder, each run in its own namespace.

Each function takes ``(spark, data_dir)`` and optionally the namespace to
build in; without one, a new namespace under the shared folder
(``spark.checkpoint.dir``) is used.  The result is read back from what was
written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import catalog, estimates, fetch_log, ids
from stratus.plans import jobs, reports
from stratus.session import workspace
from stratus.sources.inputs import read_table


def _namespace(spark: SparkSession, job: str, namespace: str | None) -> tuple[str, str | None]:
    if namespace:
        catalog.ensure_namespace(spark, namespace)
        return namespace, None
    return workspace(spark, job)


def keys_model_table(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Store the export's id column as the table model ``keys_model``; a rebuild replaces it safely."""
    ns, _ = _namespace(spark, "keys_model", namespace)
    return jobs.build_keys_model(spark, read_table(spark, data_dir, "db_rows"), f"{ns}.keys_model")


def keys_model_view(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """The view ``keys_model_one`` over the keys model, keeping the smallest non-null id.

    The model is rebuilt after the view is created; the view is read by
    name afterwards and reflects the model as it is then.
    """
    ns, _ = _namespace(spark, "keys_view", namespace)
    source = read_table(spark, data_dir, "db_rows")
    jobs.build_keys_model(spark, source, f"{ns}.keys_model")
    target = source.agg(F.min("id")).first()[0]
    jobs.build_key_view(spark, f"{ns}.keys_model", f"{ns}.keys_model_one", "id", target)
    jobs.build_keys_model(spark, source, f"{ns}.keys_model")
    return spark.table(f"{ns}.keys_model_one")


def append_batch_twice(spark: SparkSession, data_dir: str, namespace: str | None = None,
                       now: datetime | None = None) -> DataFrame:
    """Append the accepted payload rows twice to an empty observation table; every row is kept twice."""
    ns, _ = _namespace(spark, "append_twice", namespace)
    table = f"{ns}.observations"
    catalog.ensure_observation_table(spark, table)
    smallest = ids.smallest_key(read_table(spark, data_dir, "payloads"), "landing_id") or 0
    flat = reports.flatten_payloads(spark, data_dir).checkpoint(eager=True)
    jobs.append_observations(spark, flat, table, "landing_id", smallest, now)
    jobs.append_observations(spark, flat, table, "landing_id", smallest, now)
    return spark.table(table)


def land_fetch_results(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    """Land the fetch log's successful responses as Parquet payload rows (under ``landing``)."""
    if landing is None:
        _, location = workspace(spark, "land_fetch")
        landing = f"{location}/landed"
    return jobs.land_fetched(read_table(spark, data_dir, "fetch_log"), landing)


def latest_city_readings(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """The dashboard's table of current conditions, rebuilt from the stored observations."""
    ns, _ = _namespace(spark, "latest", namespace)
    return jobs.build_latest_readings(spark, read_table(spark, data_dir, "observations"), f"{ns}.latest_readings")


def snapshot_locations(spark: SparkSession, data_dir: str, namespace: str | None = None,
                       first: datetime = datetime(2025, 10, 5), second: datetime = datetime(2025, 11, 5)) -> DataFrame:
    """The history of the monitored locations after two snapshots, taken at the given UTC times."""
    ns, _ = _namespace(spark, "location_history", namespace)
    jobs.take_snapshot(spark, read_table(spark, data_dir, "locations"), first, f"{ns}.location_history")
    return jobs.take_snapshot(spark, read_table(spark, data_dir, "locations_current"), second, f"{ns}.location_history")


def locate_observations(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """The dashboard's map table: stored observations with the place they belong to."""
    ns, _ = _namespace(spark, "located", namespace)
    return jobs.build_located_observations(spark, read_table(spark, data_dir, "observations"),
                                           read_table(spark, data_dir, "locations_current"), f"{ns}.located_observations")


def running_id_estimate(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Rows and different ids of the export after each day's rows, from one sketch per day."""
    ns, _ = _namespace(spark, "id_sketches", namespace)
    estimates.record_batches(read_table(spark, data_dir, "db_rows"), f"{ns}.id_sketches", F.to_date("inserted_at"))
    return estimates.running_estimate(spark, f"{ns}.id_sketches")


def location_outages(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """The table of each location's outages: unbroken runs of failed calls and when they ended."""
    ns, _ = _namespace(spark, "outages", namespace)
    catalog.materialize_table(fetch_log.outages(read_table(spark, data_dir, "fetch_log")), f"{ns}.location_outages")
    return spark.table(f"{ns}.location_outages")
