"""Merge the small files that a continuous load leaves behind, one set per micro-batch.

Readers use a view over the observation table.  A merge writes the finished
micro-batches once more, in files of a useful size, to ``<table>_merged`` and
then replaces the view by one that takes those batches from there.  Replacing
the view is a single step, so readers see every row exactly once at any time,
and a merge that fails half-way changes nothing for them.

The continuous load goes on writing to its own table, whose partitions are
never touched: its checkpoint and its ids stay valid, also while a merge runs.
Only batches that are new since the last merge are written.  The newest
micro-batch may still be replayed after a failure and is left for the next merge;
so are rows loaded outside the stream, which can be replaced under their name.
The small files of merged batches are no longer read; when they go is a matter of retention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import catalog
from stratus.schemas import OBSERVATION_COLUMNS, OBSERVATION_DDL
from stratus.streaming.ingest import BATCH_COLUMN, BEFORE_STREAM

MERGE_COLUMN = "merged_to"
MERGES_PROPERTY = "stratus.stream.merges"


def _bytes_read(rows: DataFrame) -> int:
    """Total size of the files that hold ``rows``."""
    files = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
    return files.agg(F.sum("file_size")).first()[0] or 0


def merge_batches(spark: SparkSession, table: str, view: str, file_bytes: int = 256 << 20) -> DataFrame:
    """Merge the finished micro-batches of ``table`` and return all its rows through ``view``.

    ``view`` is created by the first merge.  A merge without new batches changes nothing.
    """
    merged = f"{table}_merged"
    catalog.ensure_table(spark, merged, f"{OBSERVATION_DDL}, {MERGE_COLUMN} bigint", [MERGE_COLUMN])
    known = catalog.table_properties(spark, view) if spark.catalog.tableExists(view) else {}
    merges = [int(m) for m in known.get(MERGES_PROPERTY, "").split(",") if m]
    done = max(merges, default=BEFORE_STREAM)
    newest = spark.table(table).agg(F.max(BATCH_COLUMN)).first()[0]
    if newest is not None and newest - 1 > done:
        rows = spark.table(table).where(F.col(BATCH_COLUMN).between(done + 1, newest - 1))
        files = -(-_bytes_read(rows) // file_bytes)
        # One partition per merge: what a failed merge left there is replaced, or never read.
        catalog.overwrite_partition(rows.coalesce(max(1, files)), merged, MERGE_COLUMN, newest - 1)
        done = newest - 1
        merges.append(done)
    elif known:
        return spark.table(view)
    columns = ", ".join(OBSERVATION_COLUMNS)
    select = f"SELECT {columns} FROM {catalog.quoted(table)} WHERE {BATCH_COLUMN} NOT BETWEEN 0 AND {done}"
    if merges:
        listed = ", ".join(map(str, merges))
        select += f" UNION ALL SELECT {columns} FROM {catalog.quoted(merged)} WHERE {MERGE_COLUMN} IN ({listed})"
    catalog.materialize_view(spark, view, select, {MERGES_PROPERTY: ",".join(map(str, merges))})
    return spark.table(view)
