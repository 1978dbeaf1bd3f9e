"""Parquet tables, read in batch or as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwatch.sources.storage import is_folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    With ``spread``, a table whose scan yields fewer splits than the cluster
    has cores (a single large row group, say) is spread round-robin over the
    cores before the CPU-heavy steps that follow. A large table already scans
    in many splits and is left alone, so this never adds a shuffle at scale.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def read_stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a file stream.

    A stream source needs a folder, so the folder is read with a glob filter
    that keeps only this table's file(s). The schema comes from the batch
    reader so that the stream never infers it.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(data_dir)
