"""A stream whose read position is the number of a recorded micro-batch.

A consumer's offset log tells which records each of its micro-batches read. This
source hands out the numbers of these batches, one micro-batch after another, and
the job reads the records that belong to them from the stored log. Its offset is
the next batch, so a job can stop after any batch and go on with the one after it.
Only batch numbers pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

NEXT = "next_batch"


class BatchNumbers(SimpleDataSourceStreamReader):
    def __init__(self, upto: int, each: int):
        self.end, self.each = upto + 1, each

    def initialOffset(self) -> dict:
        return {NEXT: 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        end = {NEXT: max(start[NEXT], min(start[NEXT] + self.each, self.end))}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(n,) for n in range(start[NEXT], end[NEXT])])


class RecordedBatches(DataSource):
    """Format ``recorded_batches``; options ``upto``, the last batch, and ``each``, batches per micro-batch."""

    @classmethod
    def name(cls) -> str:
        return "recorded_batches"

    def schema(self) -> str:
        return "batch_id bigint"

    def simpleStreamReader(self, schema) -> BatchNumbers:
        return BatchNumbers(int(self.options["upto"]), int(self.options.get("each", 1)))


def read_recorded_batches(spark: SparkSession, upto: int, each: int = 1) -> DataFrame:
    """Batch numbers from 0 to ``upto`` as a stream that brings ``each`` of them at a time."""
    from pyspark import cloudpickle

    from tickwatch.sources import recorded

    # Sent by value, so Python workers don't need this package on their path.
    cloudpickle.register_pickle_by_value(recorded)
    spark.dataSource.register(RecordedBatches)
    return spark.readStream.format("recorded_batches").option("upto", str(upto)).option("each", str(each)).load()


def records_between(log: DataFrame, intervals: DataFrame) -> DataFrame:
    """The records of ``log`` in the offset ranges that ``intervals`` span in each log partition.

    There is one condition per log partition, which the scan uses to skip the
    parts of the log that hold other offsets.
    """
    spans = intervals.groupBy("topic", "partition").agg(F.min("start_offset").alias("first"), F.max("end_offset").alias("end")).collect()
    column = F.col
    ranges = [
        (column("topic") == s.topic) & (column("partition") == s.partition) & (column("offset") >= s.first) & (column("offset") < s.end)
        for s in spans
    ]
    return log.where(reduce(or_, ranges, F.lit(False)))
