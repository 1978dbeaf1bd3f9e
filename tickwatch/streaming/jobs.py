"""Continuous jobs over message logs read as streams.

Every job takes a streaming message log (Kafka, or a folder of parquet or
text files), writes to durable sinks and keeps its read position and state
in a checkpoint folder, so a stopped or failed job resumes where it left off
without repeating or losing output. The ``run_*`` helpers run a job until the
input available now is consumed, which is how a replay or a scheduled
catch-up runs; a live deployment starts the same query with a processing-time
trigger instead.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tickwatch.operators.ticks import RECORD_ID, TICK_COLUMNS, decode_log
from tickwatch.operators.windows import exact_average, exact_sum
from tickwatch.session import ROCKSDB_PROVIDER, use_utc
from tickwatch.sources.storage import exists, stored_bytes
from tickwatch.streaming.processors import WINDOW_ALERT_SCHEMA, WindowChangeProcessor

FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_BYTES = 4_000_000  # stored rows take several times as much in a shuffle


def prepare(spark: SparkSession) -> None:
    """Stateful processors need the RocksDB state store; calendar fields are UTC.

    The processor classes are shipped to the Python workers by value, so the
    workers need only pandas and numpy, not this package on their path.
    """
    from pyspark import cloudpickle

    from tickwatch.streaming import processors

    use_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    cloudpickle.register_pickle_by_value(processors)


def stream_ticks(log: DataFrame, keep: str = "valid") -> DataFrame:
    """Decoded records of a streaming tick log.

    Nothing is dropped by a watermark here: repeated copies of a record are
    removed inside each micro-batch by the consumer (the stateful processors
    and the batch writers), so a record that arrives late is still processed.
    """
    return decode_log(log, keep=keep)


def final_window_averages_stream(log: DataFrame, duration: str = "5 seconds", delay: str = "2 seconds") -> DataFrame:
    """Each (symbol, window) average and count, emitted once the watermark closes the window.

    Late ticks (at or before the watermark) are dropped by the watermarked
    operators and counted in the query progress as rows dropped by watermark.
    """
    ticks = decode_log(log, keep="valid").where(F.col("event_time").isNotNull())
    ticks = ticks.withWatermark("event_time", delay).dropDuplicates(RECORD_ID + ["event_time"])
    return (
        ticks.groupBy("symbol", F.window("event_time", duration).alias("w"))
        .agg(exact_sum(F.col("price")).alias("sum_price"), F.sum("price").alias("float_sum"), F.count(F.lit(1)).alias("data_points"))
        .select(
            "symbol",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            exact_average(F.col("sum_price"), F.col("data_points"), F.col("float_sum")).alias("avg_price"),
            "data_points",
        )
    )


def window_alerts_stream(log: DataFrame, threshold: float = 0.05, duration_seconds: int = 5, delay: str = "2 seconds") -> DataFrame:
    """Closed-window alerts: each window's average, once the watermark closes it, against the symbol's previous window.

    Only final averages reach the comparison, so a symbol sends it one row per
    window however many ticks it has.
    """
    return final_window_averages_stream(log, f"{duration_seconds} seconds", delay).groupBy("symbol").transformWithStateInPandas(
        statefulProcessor=WindowChangeProcessor(threshold),
        outputStructType=WINDOW_ALERT_SCHEMA,
        outputMode="Append",
        timeMode="None",
    )


def _start(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start a query whose stateful operators get ``state_partitions`` partitions.

    The count is fixed when a query first starts and kept in its checkpoint.
    By default it is the cluster's core count, so every core holds a share of
    the keyed state; the session setting is restored once the query started.
    """
    n = state_partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def run_to_folder(
    df: DataFrame, out_dir: str, checkpoint: str, name: str, fmt: str = "parquet", state_partitions: int | None = None
) -> StreamingQuery:
    """Append a stream to a file sink until the available input is consumed."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
    )
    q = _start(writer, df.sparkSession, state_partitions)
    q.awaitTermination()
    return q


def run_foreach_batch(
    df: DataFrame, fn, checkpoint: str, name: str, mode: str = "append", state_partitions: int | None = None
) -> StreamingQuery:
    writer = (
        df.writeStream.foreachBatch(fn)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
    )
    before = df.sparkSession.conf.get(FIRST_PARTITIONS, None)
    q = _start(writer, df.sparkSession, state_partitions)
    try:
        q.awaitTermination()
    finally:
        _first_partitions(df.sparkSession, before)
    return q


def _first_partitions(spark: SparkSession, number: str | int | None) -> None:
    """Set how many partitions shuffles start with, before Spark joins small ones; None for its default."""
    if number is None:
        spark.conf.unset(FIRST_PARTITIONS)
    else:
        spark.conf.set(FIRST_PARTITIONS, str(number))


def run_until_idle(df: DataFrame, fn, checkpoint: str, name: str) -> None:
    """Run ``fn`` on one micro-batch after another, as its source deals them out, until the source has no more."""
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    query = _start(writer, df.sparkSession, None)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """A file sink's committed output (the sink's log lists only finished batches)."""
    return spark.read.schema(schema).parquet(path)


class LateRows(StreamingQueryListener):
    """Counts the rows that watermarked operators drop as late, over the whole run of the queries named ``name``."""

    def __init__(self, name: str):
        self.name, self.count, self.runs, self.ended = name, 0, set(), Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.runs.add(event.runId)

    def onQueryProgress(self, event) -> None:
        if event.progress.runId in self.runs:
            self.count += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId in self.runs:
            self.ended.set()


class Delivered:
    """What earlier micro-batches of a job delivered: the highest offset of each log partition.

    Each micro-batch stores its own offsets under its id, so a repeated one
    sees the same as the first time. Offsets rise along a partition.

    A micro-batch is first written as it came and read again. Its shuffles then
    have as many partitions as its size asks for, even if the session names
    fewer; those of a streaming query keep the number that the query started with.
    """

    SCHEMA = "topic string, partition int, upto bigint, batch bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The distinct records of the batch that no earlier one held."""
        received = f"{self.path}-received/batch={batch_id}"
        batch.write.mode("overwrite").parquet(received)
        least = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        _first_partitions(self.spark, max(least, stored_bytes(self.spark, received) // PARTITION_BYTES))
        batch = self.received(batch, batch_id).distinct()
        if not exists(self.spark, self.path):
            return batch
        earlier = self.spark.read.schema(self.SCHEMA).parquet(self.path).where(F.col("batch") < batch_id)
        upto = earlier.groupBy("topic", "partition").agg(F.max("upto").alias("_upto"))
        joined = batch.join(upto, ["topic", "partition"], "left")
        return joined.where("_upto is null or offset < 0 or offset > _upto").select(*batch.columns)

    def received(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of the batch as :meth:`unseen` stored them, copies included."""
        return self.spark.read.schema(batch.schema).parquet(f"{self.path}-received/batch={batch_id}")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        upto = batch.groupBy("topic", "partition").agg(F.max("offset").alias("upto"))
        upto.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


class MicroBatch:
    """The folders of one micro-batch of a service below ``root``."""

    def __init__(self, spark: SparkSession, root: str, number: int):
        self.spark, self.root, self.number = spark, root, number

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}/batch={self.number}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def write_all(self, **rows: DataFrame) -> None:
        """Write results that don't need one another at the same time, so that small ones don't keep the cores waiting."""
        with ThreadPoolExecutor(len(rows)) as pool:
            for done in [pool.submit(inheritable_thread_target(self.spark)(self.write), *item) for item in rows.items()]:
                done.result()

    def with_earlier(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` and those that the micro-batch before this one left under ``name``."""
        if not self.number:
            return rows
        return rows.unionByName(self.spark.read.parquet(f"{self.root}/{name}/batch={self.number - 1}"))

    def ticks(self, log: DataFrame, time_column: str = "event_time") -> DataFrame:
        """Decode the records once, quarantine the bad ones and return the ticks."""
        decoded = decode_log(log)
        untimed = F.when(F.col(time_column).isNull(), F.lit("bad_timestamp"))
        decoded = decoded.withColumn("reason", F.coalesce("reason", untimed))
        decoded = self.write("decoded", decoded.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload"))))
        self.write("quarantine", decoded.where("reason is not null").select(*RECORD_ID, "sent_at", "reason", "payload"))
        return decoded.where("reason is null").select(*TICK_COLUMNS)


def start_live(
    df: DataFrame,
    checkpoint: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    processing_time: str = "500 milliseconds",
    name: str | None = None,
) -> StreamingQuery:
    """Start a long-running query that polls for new input every ``processing_time``.

    ``fmt`` is any streaming sink: ``parquet`` or ``json`` folders (give
    ``path``), ``kafka`` (give ``kafka.bootstrap.servers`` and ``topic``; the
    frame needs a ``value`` and optionally a ``key`` column) or ``console``.
    The checkpoint holds the read position and any state, so a restarted query
    resumes after the last delivered row.
    """
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if name:
        writer = writer.queryName(name)
    return _start(writer.trigger(processingTime=processing_time), df.sparkSession, None)


def alert_messages_for_kafka(alerts: DataFrame, value_col: str = "value", key_col: str | None = None) -> DataFrame:
    """Alerts as unkeyed (or keyed) Kafka records: ``key``/``value`` as text."""
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    return alerts.select(key.alias("key"), F.col(value_col).cast("string").alias("value"))
