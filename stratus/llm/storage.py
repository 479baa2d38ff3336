"""Saved intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.session import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later stages start from the files, so a lost executor never repeats the
    work before them, and Spark plans joins by their real size.
    """
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Saved steps of a job that moves about as much as its whole input several times.

    A step may name earlier ones that nothing needs any more; their files go once it is
    saved, and so do the shuffle files of finished queries.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: dict[int, str] = {}

    def save(self, df: DataFrame, name: str, done: tuple[DataFrame, ...] = ()) -> DataFrame:
        folder = run_dir(self.spark, name)
        df.write.parquet(f"{folder}/rows")
        rows = self.spark.read.schema(df.schema).parquet(f"{folder}/rows")
        self.folders[id(rows)] = folder
        for earlier in done:
            made = self.spark._jvm.org.apache.hadoop.fs.Path(self.folders.pop(id(earlier)))
            made.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
        # The scheduler holds on to the files of the last query until another one has run.
        self.spark.range(1).count()
        self.spark.sparkContext._jvm.System.gc()
        return rows
