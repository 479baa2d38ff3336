"""Surrogate keys and load stamps for appended observation rows.

Parquet tables have no sequences, so ids are derived from a unique,
integral ordering key of the batch (the landing id):

    id = start_after + 1 + (key - smallest key of the batch)

This needs two scalars (the largest stored id and the smallest batch key,
each a column-pruned scan of one integer column) and no shuffle, sort or
window: ids
are distinct, above every stored id, increase with the key, and do not
depend on how the batch is partitioned.  Gaps follow the gaps of the key,
which the observation table allows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.catalog import set_table_property, table_properties


def largest_id(table: DataFrame, id_col: str = "id", above: int = 0) -> int:
    """Largest stored id (at least ``above``), 0 for an empty table.

    With ``above`` set, the filter ``id > above`` reaches the Parquet scan,
    so row groups whose statistics end at or below it are skipped.
    """
    rows = table.where(F.col(id_col) > F.lit(above)) if above else table
    value = rows.agg(F.max(id_col)).first()[0]
    return max(int(value), above) if value is not None else above


HIGH_WATER_PROPERTY = "stratus.ids.high_water"


def stored_high_water(spark: SparkSession, table: str, id_col: str = "id") -> int:
    """Largest id stored in a catalog table, starting from the mark kept in its properties.

    Only ids above the recorded mark are scanned (usually just the files of
    the last load); ids appended by other writers are still found.  A mark
    above every stored id only leaves a gap, which ids allow.
    """
    return largest_id(spark.table(table), id_col, above=high_water_mark(spark, table))


def high_water_mark(spark: SparkSession, table: str) -> int:
    """The id mark recorded in the table's properties, 0 when there is none."""
    return int(table_properties(spark, table).get(HIGH_WATER_PROPERTY, "0") or 0)


def record_high_water(spark: SparkSession, table: str, value: int) -> None:
    """Keep ``value`` as the table's id mark for the next load."""
    set_table_property(spark, table, HIGH_WATER_PROPERTY, str(int(value)))


RANGE_BITS = 32


def _claimed(spark: SparkSession, path: str) -> bool:
    """Create an empty file that must not exist yet; False if another load was faster."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(target.getParent())
    if system.getScheme() == "file":  # only this call is atomic on a local file system
        return spark._jvm.java.io.File(target.toUri().getPath()).createNewFile()
    try:
        system.create(target, False).close()
    except Exception:
        if system.exists(target):
            return False
        raise
    return True


def reserve_ids(spark: SparkSession, ledger: str, above: int, count: int) -> int:
    """Reserve ``count`` ids above ``above`` for one load; returns the id before the first of them.

    Ids are handed out in ranges of 2**32.  A range belongs to the load that creates its
    file in the folder ``ledger``, which storage lets only one succeed in, so loads that
    start at the same moment get different ids.  A load that fails leaves its range unused.
    """
    first = (above >> RANGE_BITS) + 1
    needed = max(1, -(-count // (1 << RANGE_BITS)))
    taken = 0
    while taken < needed:
        if _claimed(spark, f"{ledger.rstrip('/')}/{first + taken:010d}"):
            taken += 1
        else:
            first, taken = first + taken + 1, 0
    return (first << RANGE_BITS) - 1


def smallest_key(batch: DataFrame, key: str) -> int | None:
    value = batch.agg(F.min(key)).first()[0]
    return int(value) if value is not None else None


def ids_from_key(key: Column, start_after: int, smallest: int) -> Column:
    """Id for a row with ordering key ``key``."""
    return (F.lit(start_after + 1) + (key - F.lit(smallest))).cast("bigint")


def load_time(now: datetime | None = None) -> Column:
    """One load time for a whole batch, as a wall-clock TIMESTAMP_NTZ in UTC."""
    now = now or datetime.now(timezone.utc).replace(tzinfo=None)
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def assign_ids(
    batch: DataFrame,
    key: str,
    start_after: int,
    smallest: int | None = None,
    now: datetime | None = None,
    id_col: str = "id",
    stamp_col: str = "inserted_at",
) -> DataFrame:
    """Add ``id`` (from a unique integral ``key``) and one ``inserted_at`` for the batch.

    ``smallest`` is the smallest key the batch may hold; pass the minimum of
    the unfiltered input to avoid evaluating the batch twice.
    """
    if smallest is None:
        smallest = smallest_key(batch, key)
        if smallest is None:
            smallest = 0
    return batch.withColumn(id_col, ids_from_key(F.col(key), start_after, smallest)).withColumn(
        stamp_col, load_time(now)
    )


def dense_ids(
    batch: DataFrame,
    order_by: list[str],
    start_after: int,
    partitions: int | None = None,
    id_col: str = "id",
) -> DataFrame:
    """Gap-free ids ``start_after + 1 .. start_after + n`` in ``order_by`` order.

    For batches without a unique integral key.  Rows are range-partitioned on
    the order columns and sorted within each partition; each row's position
    in its partition comes from ``monotonically_increasing_id`` (partition
    index in the upper bits, position in the lower ones).  Only the per-
    partition row counts (one row per partition, a bound fixed by
    ``partitions``) are prefix-summed and broadcast back; no row is gathered
    into a single task.  Ties in ``order_by`` are numbered in an arbitrary
    but fixed order; make the columns unique for fully repeatable ids.
    """
    from pyspark.sql import Window

    n = partitions or batch.sparkSession.sparkContext.defaultParallelism
    # Positions are saved once (a reliable checkpoint in the shared folder):
    # the counts and the join must see the same partitioning, which two
    # separate evaluations of a range exchange do not promise.
    ranged = (
        batch.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.lit(start_after + 1) + F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )
