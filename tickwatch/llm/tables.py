"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.session import work_folder

BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder) below ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and written to the shared checkpoint folder."""
    path = work_folder(df.sparkSession, "kept")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` narrow rows, else unchanged.

    Pass a frame that is cheap to count, such as the result of :func:`kept`.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
