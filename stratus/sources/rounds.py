"""Land the answers of a polling round as a whole.

A folder listing shows files while a write is still going on, and those that a failed
write left behind.  So rounds are landed in two steps: their rows go to a folder of
their own under ``rounds/``, and only then does one small file per round appear under
``commits/``, naming that folder.  Loads read the commits and follow them, so they see
all of a round or nothing of it, and a round that is landed again changes nothing.

One lander writes a landing folder at a time; any number of loads may read it.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

COMMITS = "commits"


def _entries(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, without hidden ones; none if the folder does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in system.listStatus(path)] if system.exists(path) else []
    return [name for name in names if name[0] not in "._"]


def is_landed(spark: SparkSession, landing: str, name: str) -> bool:
    """Whether a round was landed; ``name`` may hold letters, digits, ``-`` and ``_``."""
    return bool(_entries(spark, f"{landing.rstrip('/')}/{COMMITS}/round={name}"))


def land_rounds(rows: DataFrame, landing: str, name: Column) -> list[str]:
    """Land ``rows`` in rounds called ``name``; returns the rounds that are new.

    ``rows`` is evaluated once.  Rounds landed before are left as they are.
    """
    spark, landing = rows.sparkSession, landing.rstrip("/")
    folder = f"rounds/{uuid.uuid4().hex}"
    rows.withColumn("round", name.cast("string")).write.partitionBy("round").parquet(f"{landing}/{folder}")
    new = [f for f in sorted(_entries(spark, f"{landing}/{folder}"))
           if f.startswith("round=") and not _entries(spark, f"{landing}/{COMMITS}/{f}")]
    if new:
        commits = spark.createDataFrame([(unquote(f[6:]), f"{folder}/{f}") for f in new], "round string, folder string")
        commits.coalesce(1).write.mode("append").partitionBy("round").text(f"{landing}/{COMMITS}")
    return [unquote(f[6:]) for f in new]


def prepare(spark: SparkSession, landing: str) -> str:
    """The folder of the commits, made if nothing was landed yet; a stream can read it as text."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{landing.rstrip('/')}/{COMMITS}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return path.toString()


def read_commits(commits: DataFrame, landing: str, schema: str) -> DataFrame:
    """The rows of the rounds that ``commits`` (one folder a row) lists."""
    spark = commits.sparkSession
    folders = [f"{landing.rstrip('/')}/{r.value}" for r in commits.select("value").collect()]  # one name a round
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def landed_rounds(spark: SparkSession, landing: str, schema: str) -> DataFrame:
    """All rows of all landed rounds."""
    commits = spark.read.schema("value string").option("recursiveFileLookup", "true").text(prepare(spark, landing))
    return read_commits(commits, landing, schema)
