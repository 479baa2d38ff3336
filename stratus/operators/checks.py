"""Declarative data checks: unique, not null, primary key, and column profiles.

A check is a query for violations; it passes when the violation count is
zero.  Checks only read: they never change the data they look at.

Every aggregate here is algebraic (counts), so Spark combines it map-side
before any shuffle; a value held by a third of all rows costs one partial
count per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

def duplicate_values(df: DataFrame, column: str, count_col: str = "rows") -> DataFrame:
    """One row per non-null value held by more than one row, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL, unchanged; repeated rows stay repeated."""
    return df.where(F.col(column).isNull())


def not_null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def null_counts(df: DataFrame) -> DataFrame:
    """NULL count and row count for every column: one scan, one tiny merge."""
    cols = df.columns
    sums = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', `__n{i}`" for i, c in enumerate(cols))
    return sums.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, nulls)", "__rows as rows")


def repeated_pairs(df: DataFrame, columns: list[str], count_col: str = "rows") -> DataFrame:
    """Combinations of non-null ``columns`` held by more than one row (nothing is removed)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return (
        df.where(cond)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One-row frame: number of distinct non-null values held by more than one row."""
    return duplicate_values(df, column).agg(F.count(F.lit(1)).alias("failures"))


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """One-row frame: number of rows whose value is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures"))


CHECKS = {
    "unique": unique_failures,
    "not_null": not_null_failures,
}


CHECK_COLUMNS = ["check_id", "table_name", "column_name", "check_name", "failures", "passed"]


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _report(failures: DataFrame, spec) -> DataFrame:
    return failures.select(
        F.lit(spec.check_id).cast("bigint").alias("check_id"),
        F.lit(spec.table_name).alias("table_name"),
        F.lit(spec.column_name).alias("column_name"),
        F.lit(spec.check_name).alias("check_name"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def run_checks(specs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Run every enabled check in ``specs`` and report failures and a verdict per check.

    ``specs`` holds check_id, table_name, column_name, check_name, enabled;
    it is configuration (a handful of rows), read on the driver to plan the
    work.  All not-null checks of one table share one scan and one global
    aggregate; each unique check is one grouped count (partial counts first).
    The results are combined with a union into one report.
    """
    enabled = specs.where(F.col("enabled")).select("check_id", "table_name", "column_name", "check_name")
    planned = enabled.collect()
    for spec in planned:
        if spec.table_name not in tables:
            raise KeyError(f"check {spec.check_id}: unknown table {spec.table_name!r}")
        if spec.check_name not in CHECKS:
            raise KeyError(f"check {spec.check_id}: unknown check {spec.check_name!r}")
        if spec.column_name not in tables[spec.table_name].columns:
            raise KeyError(f"check {spec.check_id}: {spec.table_name} has no column {spec.column_name!r}")
    parts = []
    for table_name in sorted({s.table_name for s in planned}):
        table = tables[table_name]
        not_null = [s for s in planned if s.table_name == table_name and s.check_name == "not_null"]
        if not_null:
            counts = table.agg(
                *[F.count_if(F.col(s.column_name).isNull()).alias(f"n{i}") for i, s in enumerate(not_null)]
            )
            # Unpivoted inside the same plan, so one scan serves every column.
            rows = ", ".join(
                f"CAST({int(s.check_id)} AS BIGINT), {_sql_text(s.table_name)}, {_sql_text(s.column_name)}, "
                f"'not_null', n{i}"
                for i, s in enumerate(not_null)
            )
            unpivoted = counts.selectExpr(
                f"stack({len(not_null)}, {rows}) as (check_id, table_name, column_name, check_name, failures)"
            )
            parts.append(unpivoted.select(*CHECK_COLUMNS[:-2], F.col("failures").cast("bigint").alias("failures"),
                                          (F.col("failures") == 0).alias("passed")))
        for spec in planned:
            if spec.table_name == table_name and spec.check_name == "unique":
                parts.append(_report(unique_failures(table.select(spec.column_name), spec.column_name), spec))
    if not parts:
        spark: SparkSession = specs.sparkSession
        return spark.createDataFrame(
            [],
            "check_id bigint, table_name string, column_name string, check_name string, "
            "failures bigint, passed boolean",
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def key_violations(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Keys of ``batch`` that would break a primary key on ``key`` in ``stored``.

    Rows: (key, violation, rows) with violation ``null`` (one row, key NULL,
    when any batch key is NULL), ``repeated`` (per key held by more than one
    batch row) and ``stored`` (per batch key already present in ``stored``).
    rows is always the number of batch rows holding that key.

    The batch is counted per key once (partial aggregation first); the
    stored side is pruned to the batch's key range before a semi join, so
    Parquet statistics skip files that cannot match.
    """
    keys = batch.select(key)
    nulls = (
        keys.agg(F.count_if(F.col(key).isNull()).alias("rows"))
        .where(F.col("rows") > 0)
        .select(F.lit(None).cast(batch.schema[key].dataType).alias(key), F.lit("null").alias("violation"), "rows")
    )
    per_key = keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    repeated = per_key.where(F.col("rows") > 1).select(key, F.lit("repeated").alias("violation"), "rows")
    bounds = keys.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    stored_keys = stored.select(key).where(F.col(key).isNotNull())
    if bounds.lo is not None:
        stored_keys = stored_keys.where(F.col(key).between(bounds.lo, bounds.hi))
    already = per_key.join(stored_keys, key, "left_semi").select(key, F.lit("stored").alias("violation"), "rows")
    return nulls.unionByName(repeated).unionByName(already)


def require_key(df: DataFrame, key: str) -> None:
    """Raise unless every row has its own non-null ``key``."""
    broken = null_rows(df, key).select(key).unionByName(duplicate_values(df, key).select(key)).take(5)
    if broken:
        raise ValueError(f"{key} is NULL or repeated, e.g. {[r[0] for r in broken]}")


def distinct_estimate(df: DataFrame, column: str, relative_sd: float = 0.01) -> DataFrame:
    """Exact row and non-null counts with a HyperLogLog++ estimate of distinct values.

    One pass; each task keeps a fixed-size sketch, so memory does not grow
    with the table.  ``relative_sd`` of 0.01 keeps the estimate well inside
    a 5% error bound.
    """
    c = F.col(column)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(c).alias("non_null_rows"),
        F.approx_count_distinct(c, relative_sd).cast("double").alias("distinct_ids"),
    ).select(
        "rows",
        "non_null_rows",
        "distinct_ids",
        (F.col("non_null_rows") - F.col("distinct_ids")).alias("repeated_rows"),
    )


def differences(stored: DataFrame, exported: DataFrame, key: str = "id") -> DataFrame:
    """(key, difference, differing_columns) for every key whose rows differ between two tables of equal columns.

    ``difference`` is ``only_stored``, ``only_exported`` or ``changed``.  A column differs if
    the two sides hold different sets of values for the key.  NULL is a key like any other.
    """
    columns = [c for c in stored.columns if c != key]
    both = stored.withColumn("side", F.lit(1)).unionByName(exported.select(*stored.columns).withColumn("side", F.lit(2)))
    sides = both.groupBy(key).agg(F.bit_or("side").alias("sides"))
    # Keys of one side are settled by this alone, however many they are; only the others need their rows.
    lone = F.when(F.col("sides") == 1, "only_stored").otherwise("only_exported")
    alone = sides.where("sides <> 3").select(key, lone.alias("difference"), F.lit(None).cast("array<string>").alias("differing_columns"))
    shared = sides.where("sides = 3").select(F.col(key).alias("shared"))
    rows = both.join(shared, F.col(key).eqNullSafe(F.col("shared")), "left_semi")
    rows = rows.groupBy(*stored.columns).agg(F.bit_or("side").alias("sides"))
    # Most shared keys have the same rows on both sides; only the rest are looked at column by column.
    suspects = rows.groupBy(F.col(key).alias("suspect")).agg(F.count(F.lit(1)).alias("versions"), F.bit_and("sides").alias("common"))
    rows = rows.join(suspects.where("common <> 3").drop("common"), F.col(key).eqNullSafe(F.col("suspect")))
    # Of two versions, one is the least and one the greatest, and the columns in which they differ are the answer.
    version = F.struct(*columns)
    pairs = rows.where("versions = 2").groupBy(key).agg(F.min(version).alias("a"), F.max(version).alias("b"))
    changed = [F.when(~F.col("a")[c].eqNullSafe(F.col("b")[c]), F.lit(c)) for c in columns]
    pairs = pairs.select(key, F.lit("changed").alias("difference"), F.array_compact(F.array(*changed)).alias("differing_columns"))

    def text(name: str) -> Column:  # zero has one sign here, as in comparisons
        return (F.col(name) + F.lit(0.0) if dict(stored.dtypes)[name] == "double" else F.col(name)).cast("string")

    values = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), text(c).alias("value")) for i, c in enumerate(columns)]))
    held = rows.where("versions > 2").select(key, "sides", values.alias("v")).groupBy(key, "v.place", "v.value").agg(F.bit_or("sides").alias("sides"))
    by_column = held.groupBy(key, "place").agg(F.bit_and("sides").alias("common")).where("common <> 3")
    by_key = by_column.groupBy(key).agg(F.array_sort(F.collect_list("place")).alias("places"))
    names = F.transform("places", lambda i: F.array(*map(F.lit, columns))[i])
    several = by_key.select(key, F.lit("changed").alias("difference"), names.alias("differing_columns"))
    return alone.unionByName(pairs).unionByName(several)
