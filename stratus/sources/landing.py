"""Landed JSON Lines files: read every line with its file and line number.

Spark's text source splits large files across tasks and does not number
lines.  Line numbers are rebuilt without moving any line: within a task,
``monotonically_increasing_id`` increases by one per line, and the lines of
one file split are contiguous.  A small per-split table (first id and line
count per file split, one row per split, not per line) is prefix-summed
per file, and over all splits for a gap-free landing key, then joined back.
Both the scanned lines with their positions and the split table are saved
once to the shared checkpoint folder: counting and joining then see the same
splits, however many cores come or go in between.  Adaptive execution chooses
the join by the real size of the split table.

The same numbering serves batch reads (``read_lines``) and micro-batches of
a file stream (``number_lines`` on the batch, see ``streaming.ingest``).
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_SCHEMA = "value string"


def _root_path(root: str) -> str:
    parsed = urlparse(root)
    path = parsed.path if parsed.scheme else os.path.abspath(root)
    return path.rstrip("/")


def relative_file(path: Column, root: str) -> Column:
    """A ``_metadata.file_path`` URI relative to ``root`` (decoded; "+" kept)."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring_index(decoded, _root_path(root) + "/", -1)


def with_line_columns(lines: DataFrame) -> DataFrame:
    """Attach the file, split and in-task position that ``number_lines`` needs.

    ``lines`` is a text scan with its ``value`` column (batch or one
    micro-batch of a file stream).
    """
    return lines.select(
        F.col("value").alias("payload"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )


def number_lines(
    raw: DataFrame,
    root: str,
    key: str | None = None,
) -> DataFrame:
    """(key?, source_file, line_no, payload) from the output of ``with_line_columns``.

    ``raw`` must give the same splits each time it is read: a checkpoint, or
    one micro-batch.

    ``key`` names an optional BIGINT column numbering all lines 1..n in file
    and line order, without gaps.
    """
    splits = raw.groupBy("_path", "_block").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines")
    )
    in_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One window over the split table (a row per split, never per line).
    overall = Window.orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_path",
        "_block",
        "_first_row",
        F.coalesce(F.sum("_lines").over(in_file), F.lit(0)).alias("_lines_before"),
        F.coalesce(F.sum("_lines").over(overall), F.lit(0)).alias("_all_before"),
    )
    splits = splits.checkpoint(eager=True)
    position = F.col("_row") - F.col("_first_row")
    extra = [(F.col("_all_before") + position + 1).alias(key)] if key else []
    # Sent to every task, so that lines stay where they were read and no file becomes one task's work.
    return raw.join(F.broadcast(splits), ["_path", "_block"]).select(
        *extra,
        relative_file(F.col("_path"), root).alias("source_file"),
        (F.col("_lines_before") + position + 1).cast("int").alias("line_no"),
        "payload",
    )


def text_reader(reader, glob: str = "*.jsonl"):
    """A batch or stream text reader for landed files: explicit schema, ``\\n`` only,
    every sub-folder, only files matching ``glob``."""
    return (
        reader.schema(LINE_SCHEMA)
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
    )


def read_lines(
    spark: SparkSession,
    root: str,
    glob: str = "*.jsonl",
    row_id: str | None = None,
) -> DataFrame:
    """Every line of every matching file under ``root``: (source_file, line_no, payload).

    ``source_file`` is the file path relative to ``root``; ``line_no`` counts
    from 1 within each file; ``payload`` is the line unchanged (empty and
    blank lines included).  Lines end at ``\\n`` only, so a stray carriage
    return stays part of its line.  ``row_id`` names an optional gap-free
    BIGINT key over all lines, usable as a landing key.
    """
    raw = with_line_columns(text_reader(spark.read, glob).text(root)).checkpoint(eager=True)
    return number_lines(raw, root, row_id)
