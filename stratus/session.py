"""Session construction and the shared working folder for jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  UTC keeps TIMESTAMP columns readable
# as instants.  Adaptive execution re-plans joins, splits skewed join
# partitions and sizes shuffles at run time: every shuffle starts from
# 8192 partitions and is coalesced to about 128 MB each, so an exact
# uniqueness check over a huge table gets thousands of reducers while a
# small report gets a handful.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "stratus", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs: ``spark.checkpoint.dir``.

    On a cluster this must name storage every executor can reach.  Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stratus-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/stratus/{job}-{uuid.uuid4().hex[:12]}"


def run_namespace(job: str) -> str:
    """A new, unique catalog namespace name for one run of ``job``."""
    return f"stratus_{job}_{uuid.uuid4().hex[:10]}"


def workspace(spark: SparkSession, job: str) -> tuple[str, str]:
    """A new catalog namespace stored under a new folder of the shared folder.

    Returns (namespace, folder).  Runs of a job never share tables.
    """
    from stratus.operators.catalog import ensure_namespace

    location = run_dir(spark, job)
    namespace = run_namespace(job)
    ensure_namespace(spark, namespace, location + "/warehouse")
    return namespace, location
