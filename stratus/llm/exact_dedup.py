"""Exact deduplication of texts that may be copied any number of times.

Equal texts are combined within a task (the partial aggregation), then within
a salted group, then across salts.  Rows are grouped by digest *and* full text
at every stage, so a digest never decides alone that two texts are equal, and
a text held by a third of all rows is one row per task before any shuffle.

NULL texts count as empty, and an empty text is a text like any other.  The
row with the largest id stays; a row without an id stays only if no equal text
has one.  An empty table gives an empty result, and extra columns never matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.storage import saved


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def _grouped(rows: DataFrame, salts: int, first: list[Column], then: list[Column]) -> DataFrame:
    """Combine (digest, text, id, ...) rows of equal text: per salt with ``first``, then overall with ``then``."""
    salt = F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt")
    return rows.groupBy("digest", "text", salt).agg(*first).groupBy("digest", "text").agg(*then)


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", salts: int = 16,
                    digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for every row of ``docs``.

    Rows find their group by digest alone, which moves a few bytes per row
    instead of its text.  Should different texts share a digest, the rows
    concerned are matched by their text as well.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("id"), content.alias("text"), digest(content).alias("digest"))

    def groups_of(some: DataFrame) -> DataFrame:
        return _grouped(some, salts, [F.max("id").alias("id"), F.count(F.lit(1)).alias("rows")],
                        [F.max("id").alias("keep_id"), F.sum("rows").alias("group_size")])

    groups = saved(groups_of(rows).drop("text"), "text_groups")
    ambiguous = groups.groupBy("digest").count().where("count > 1").select("digest")
    found = rows.drop("text").join(groups, "digest")
    if not ambiguous.isEmpty():
        ambiguous = saved(ambiguous, "shared_digests")
        unclear = rows.join(ambiguous, "digest", "left_semi")
        found = found.join(ambiguous, "digest", "left_anti").unionByName(
            unclear.join(groups_of(unclear), ["digest", "text"]).drop("text"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", salts: int = 16) -> DataFrame:
    """One whole row of ``docs`` per distinct text: the one with the largest id."""
    content = F.coalesce(F.col(text), F.lit(""))
    rest = [c for c in docs.columns if c != text]
    rows = docs.select(F.col(doc_id).alias("id"), content.alias("text"), sha256_hex(content).alias("digest"),
                       F.struct(F.col(text).isNull().alias("no_text"), F.struct(*rest).alias("rest")).alias("row"))
    order = F.struct(F.col("id").isNotNull(), F.col("id"))
    best = [F.max_by("row", order).alias("row"), F.max("id").alias("id")]
    kept = _grouped(rows, salts, best, best[:1])
    whole = {text: F.when(~F.col("row.no_text"), F.col("text"))}
    return kept.select(*[whole.get(c, F.col("row.rest")[c]).alias(c) for c in docs.columns])
