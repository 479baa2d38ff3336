"""Namespaces, tables and models in the Spark catalog.

Tables are Parquet catalog tables.  Appends resolve columns by name.
Table models are rebuilt safely: each build writes a new versioned table
and then repoints a stable view to it, so a failed build leaves the
previous version readable and views defined over the model keep working.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from stratus.schemas import OBSERVATION_DDL


def quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it does not exist."""
    sql = f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)}"
    if location:
        sql += f" LOCATION {_lit(location)}"
    spark.sql(sql)


def ensure_table(
    spark: SparkSession,
    table: str,
    ddl: str,
    partition_by: list[str] | None = None,
    location: str | None = None,
) -> None:
    """Create a Parquet table if it does not exist; existing rows are never touched."""
    sql = f"CREATE TABLE IF NOT EXISTS {quoted(table)} ({ddl}) USING parquet"
    if partition_by:
        sql += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if location:
        sql += f" LOCATION {_lit(location)}"
    spark.sql(sql)


def ensure_observation_table(
    spark: SparkSession,
    table: str,
    location: str | None = None,
    batch_column: str | None = None,
) -> None:
    """Create the namespace and the observation table if absent.

    ``batch_column`` adds a BIGINT partition column so that a streaming
    writer can overwrite exactly one micro-batch (see ``overwrite_partition``).
    """
    namespace = table.rsplit(".", 1)[0] if "." in table else None
    if namespace:
        ensure_namespace(spark, namespace)
    ddl = OBSERVATION_DDL
    partition_by = None
    if batch_column:
        ddl += f", `{batch_column}` bigint"
        partition_by = [batch_column]
    ensure_table(spark, table, ddl, partition_by, location)


def table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """The table's properties (catalog metadata only)."""
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {quoted(table)}").collect()}


def set_table_property(spark: SparkSession, table: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {quoted(table)} SET TBLPROPERTIES ({_lit(key)} = {_lit(value)})")


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows to an existing table, matching columns by name."""
    spark = df.sparkSession
    cols = table_columns(spark, table)
    df.select(*cols).write.insertInto(table, overwrite=False)


def overwrite_partition(df: DataFrame, table: str, column: str, value: int) -> None:
    """Replace one partition of a table with ``df`` (columns matched by name).

    Rewriting the same partition twice leaves one copy, which makes a
    replayed micro-batch idempotent.  Other partitions are untouched.
    """
    spark = df.sparkSession
    cols = [c for c in table_columns(spark, table) if c != column]
    view = f"stratus_part_{uuid.uuid4().hex[:12]}"
    df.select(*cols).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {quoted(table)} PARTITION (`{column}` = {int(value)}) "
            f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM `{view}`"
        )
    finally:
        spark.catalog.dropTempView(view)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that holds a table."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(table)}").where("col_name = 'Location'").first().data_type


def publish_partition(df: DataFrame, table: str, column: str, value: int) -> None:
    """Replace one partition of a table by ``df`` in a single step, beside other writers of the table.

    Every call writes a folder of its own and then points the partition at it.  Readers
    see the old rows or the new ones, and a write that fails changes nothing for them.
    """
    spark = df.sparkSession
    columns = [c for c in table_columns(spark, table) if c != column]
    folder = f"{table_location(spark, table)}/{column}={int(value)}/{_version_suffix()}"
    df.select(*columns).write.parquet(folder)
    partition = f"PARTITION (`{column}` = {int(value)})"
    spark.sql(f"ALTER TABLE {quoted(table)} ADD IF NOT EXISTS {partition} LOCATION {_lit(folder)}")
    spark.sql(f"ALTER TABLE {quoted(table)} {partition} SET LOCATION {_lit(folder)}")


def _version_suffix() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{stamp}_{uuid.uuid4().hex[:8]}"


def materialize_table(df: DataFrame, name: str, check: Callable[[DataFrame], None] | None = None) -> str:
    """Store ``df`` as the table model ``name``; return the versioned table written.

    Each build writes a new table ``<model>__v<UTC time>_<random>`` and then
    points the view ``name`` at it, so readers see either the old or the new
    content, a failed build leaves the previous version in place, and views
    defined over ``name`` keep working.  Earlier versions are kept; see
    ``model_versions`` for retention decisions.  ``check`` sees the written
    version before it is published; if it raises, the previous one stays.
    """
    spark = df.sparkSession
    namespace, _, model = name.rpartition(".")
    version = f"{namespace + '.' if namespace else ''}{model}__v{_version_suffix()}"
    df.write.format("parquet").mode("errorifexists").saveAsTable(version)
    if check:
        check(spark.table(version))
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS SELECT * FROM {quoted(version)}")
    return version


def model_versions(spark: SparkSession, name: str) -> list[str]:
    """Stored versions of a table model, oldest first (the last one is current)."""
    namespace, _, model = name.rpartition(".")
    prefix = f"{model}__v"
    listed = spark.catalog.listTables(namespace) if namespace else spark.catalog.listTables()
    found = sorted(t.name for t in listed if t.name.startswith(prefix) and not t.isTemporary)
    return [f"{namespace}.{v}" if namespace else v for v in found]


def materialize_view(spark: SparkSession, name: str, select_sql: str, properties: dict[str, str] | None = None) -> None:
    """Store only the query, with optional properties: a catalog view evaluated at read time."""
    pairs = ", ".join(f"{_lit(k)} = {_lit(v)}" for k, v in (properties or {}).items())
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} {f'TBLPROPERTIES ({pairs})' if pairs else ''} AS {select_sql}")
