"""Shared folder and per-run workspaces."""

from stratus import session


def test_shared_dir_comes_from_the_session(spark):
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    assert session.shared_dir(spark) == configured.rstrip("/")


def test_runs_never_share_a_folder_or_namespace(spark):
    dirs = {session.run_dir(spark, "job") for _ in range(20)}
    names = {session.run_namespace("job") for _ in range(20)}
    assert len(dirs) == len(names) == 20
    assert all(d.startswith(session.shared_dir(spark) + "/stratus/job-") for d in dirs)


def test_workspace_creates_a_namespace_under_the_shared_folder(spark):
    namespace, location = session.workspace(spark, "probe")
    assert spark.catalog.databaseExists(namespace)
    spark.sql(f"CREATE TABLE {namespace}.t (a int) USING parquet")
    spark.sql(f"INSERT INTO {namespace}.t VALUES (1)")
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {namespace}.t").collect()
    where = [r.data_type for r in detail if r.col_name == "Location"][0]
    assert location.replace("file:", "") in where
