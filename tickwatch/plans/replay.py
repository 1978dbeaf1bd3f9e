"""Continuous detectors over a stored tick log that arrives bit by bit.

A stored log is read in one go by a file stream. Here its records arrive in
several steps, in the order in which the recorded micro-batches of the
consumer read them. After each arrival the job runs until it has consumed
everything, stops, and resumes from its checkpoint at the next one, as a
scheduled job does. Results depend on where micro-batches end; comparing them
with the batch detectors shows by how much.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.operators.batches import PARTITION_KEY, batch_intervals
from tickwatch.plans.common import OFFSET_LOG, TICK_LOG
from tickwatch.plans.streams import run_late_ticks, run_point_alerts, run_running_window_alerts
from tickwatch.session import work_folder
from tickwatch.sources.storage import stored
from tickwatch.sources.tables import read_table

ARRIVALS = 4
BATCHES_EACH = 200  # recorded batches that make an arrival of their own worth while


def replay(spark: SparkSession, data_dir: str, name: str, job: Callable[[DataFrame, str], DataFrame], arrivals: int | None = ARRIVALS, uncommitted: bool = True) -> DataFrame:
    """Run ``job(stream, folder)`` after each arrival and return its last result.

    Records that no recorded micro-batch covers yet come with the last arrival,
    or not at all without ``uncommitted``. Without a number of ``arrivals``, a
    log with few recorded micro-batches comes in two and others in ARRIVALS.
    """
    root = work_folder(spark, name)
    log, offsets = read_table(spark, data_dir, TICK_LOG, spread=True), read_table(spark, data_dir, OFFSET_LOG)
    batches = (offsets.agg(F.max("batch_id")).first()[0] or 0) + 1
    arrivals = arrivals or max(2, min(ARRIVALS, batches // BATCHES_EACH))
    # An arrival is one range of offsets in each log partition, so the log is dealt out without a shuffle.
    step = F.floor(F.col("batch_id") * arrivals / batches).alias("arrival")
    ranges = batch_intervals(offsets).groupBy(*PARTITION_KEY, step).agg(F.min("start_offset").alias("first"), F.max("end_offset").alias("end"))
    read = [log[c] == ranges[c] for c in PARTITION_KEY] + [log["offset"] >= ranges["first"], log["offset"] < ranges["end"]]
    dealt = log.join(F.broadcast(ranges), read, "left" if uncommitted else "inner")
    arrival = F.coalesce("arrival", F.lit(arrivals - 1)).alias("arrival")
    dealt.select(*(log[c] for c in log.columns), arrival).write.partitionBy("arrival").parquet(f"{root}/arriving")
    arriving = spark.read.schema(f"{log._jdf.schema().toDDL()}, arrival int").parquet(f"{root}/arriving")
    for k in range(arrivals):
        arriving.where(F.col("arrival") == k).select(*log.columns).write.parquet(f"{root}/source/arrival={k}")
        result = job(spark.readStream.schema(log.schema).parquet(f"{root}/source/*"), f"{root}/job")
    return result


def stream_point_alerts_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tick detector, stopped half-way and resumed from its checkpoint."""
    return replay(spark, data_dir, "stream-resume", lambda log, root: run_point_alerts(spark, log, root), arrivals=2)


def all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offset log with one more micro-batch, which reads what no recorded one has covered yet."""
    log, offsets = read_table(spark, data_dir, TICK_LOG), read_table(spark, data_dir, OFFSET_LOG)
    following = (offsets.agg(F.max("batch_id")).first()[0] or 0) + 1
    rest = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    rest = rest.withColumns({"batch_id": F.lit(following), "committed_at": F.lit(None).cast("timestamp")})
    return stored(offsets.unionByName(rest.select(*offsets.columns)), "all-batches")


def stream_batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch detector: each symbol's last tick of every recorded micro-batch against its last one before."""
    offsets = all_batches(spark, data_dir)
    return replay(spark, data_dir, "stream-batch-alerts", lambda log, root: run_point_alerts(spark, log, root, offsets), arrivals=None)


def stream_running_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running-window detector: window averages as they stand after every recorded micro-batch."""
    offsets = all_batches(spark, data_dir)
    return replay(spark, data_dir, "stream-running-windows", lambda log, root: run_running_window_alerts(spark, log, root, offsets), arrivals=None)


def stream_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks that came too late for a window job, reported as they arrive."""
    return replay(spark, data_dir, "stream-late-ticks", lambda log, root: run_late_ticks(spark, log, root))
