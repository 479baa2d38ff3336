"""Follow how unique the ids of a growing table are, without reading old rows again.

Each batch leaves one row: its row counts and a sketch of its ids (HyperLogLog, a few
kilobytes however large the batch is).  Merging the sketches of all batches up to a day
estimates the different ids stored by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators import catalog

SKETCHES_DDL = "day date, rows bigint, non_null_rows bigint, ids binary, recorded_at timestamp"
SKETCH_BITS = 14  # a relative error of about 0.8 %


def record_batches(rows: DataFrame, table: str, day: Column, key: str = "id") -> None:
    """Add one sketch per ``day`` of ``rows`` to the sketch table; a day that is recorded again counts once."""
    catalog.ensure_table(rows.sparkSession, table, SKETCHES_DDL)
    sketches = rows.groupBy(day.cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(key).alias("non_null_rows"), F.hll_sketch_agg(key, SKETCH_BITS).alias("ids"))
    catalog.append_rows(sketches.withColumn("recorded_at", F.current_timestamp()), table)


def running_estimate(spark: SparkSession, table: str) -> DataFrame:
    """(day, rows, non_null_rows, distinct_ids) after each recorded day; a NULL day comes first."""
    latest = spark.table(table).groupBy("day").agg(F.max_by(F.struct("rows", "non_null_rows", "ids"), "recorded_at").alias("last"))
    so_far = Window.orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)  # a row per day
    return latest.select(
        "day", F.sum("last.rows").over(so_far).alias("rows"), F.sum("last.non_null_rows").over(so_far).alias("non_null_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("last.ids").over(so_far)).cast("double").alias("distinct_ids"))
