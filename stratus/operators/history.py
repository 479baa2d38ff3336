"""History of a table that arrives as whole snapshots: one row per version of a key."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALID_FROM, VALID_TO = "valid_from", "valid_to"


def first_snapshot(snapshot: DataFrame, taken_at: datetime) -> DataFrame:
    """A history that starts with ``snapshot``."""
    return snapshot.withColumn(VALID_FROM, _instant(taken_at)).withColumn(VALID_TO, F.lit(None).cast("timestamp"))


def next_snapshot(history: DataFrame, snapshot: DataFrame, taken_at: datetime) -> DataFrame:
    """The history after one more snapshot.

    Versions that the snapshot changes or no longer holds are closed at
    ``taken_at`` and what is new in it is opened.  Rows are compared in all
    columns of the snapshot, with NULL equal to NULL, so taking the same
    snapshot again changes nothing.
    """
    closed, valid = history.where(F.col(VALID_TO).isNotNull()), history.where(F.col(VALID_TO).isNull())

    def missing_in(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        a, b = left.alias("a"), right.alias("b")
        same = [F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`")) for c in snapshot.columns]
        return a.join(b, same, how)

    ended = missing_in(valid, snapshot, "left_anti").withColumn(VALID_TO, _instant(taken_at))
    kept = missing_in(valid, snapshot, "left_semi")
    opened = first_snapshot(missing_in(snapshot, valid, "left_anti"), taken_at)
    return closed.unionByName(ended).unionByName(kept).unionByName(opened)


def _instant(moment: datetime):
    """A TIMESTAMP literal; a time without a zone is UTC."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))
