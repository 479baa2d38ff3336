"""Read the Parquet tables of a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.schemas import OBSERVATION_SCHEMA, PAYLOAD_SCHEMA

# Explicit schemas for the tables whose layout the jobs depend on; the
# Parquet footers must agree, and no sampling-based inference is involved.
KNOWN_SCHEMAS = {
    "payloads": PAYLOAD_SCHEMA,
    "observations": OBSERVATION_SCHEMA,
    "db_rows": OBSERVATION_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir`` as a DataFrame (filters and columns push down)."""
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Landed payload rows stored as Parquet (landing_id, source_file, line_no, landed_at, payload)."""
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(path)
