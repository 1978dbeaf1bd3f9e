"""Looking at folders on any storage that Spark can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwatch.session import work_folder


def _locate(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    system, target = _locate(spark, path)
    return system.exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    system, target = _locate(spark, path)
    return system.exists(target) and system.getFileStatus(target).isDirectory()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``."""
    system, target = _locate(spark, path)
    return system.getContentSummary(target).getLength()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    system, target = _locate(spark, path)
    if not system.exists(target):
        return []
    return [s.getPath().getName() for s in system.listStatus(target) if s.isDirectory()]


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path``; none if it doesn't exist."""
    system, target = _locate(spark, path)
    if not system.exists(target):
        return []
    return [s.getPath().getName() for s in system.listStatus(target) if s.isFile()]


def read_parts(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows that the runs so far wrote below ``path``; none if there was no run."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once and written to a new folder on the shared storage."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
