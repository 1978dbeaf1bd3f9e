"""Mixing sources into one training order, by weights that change in the course of training.

Each source has a weight schedule. Its integral over the whole training gives
the source's share of the words, and the integral up to a moment gives the
words that the source must have supplied by then. Turning this around gives
the moment at which each of its words is due. A source's documents are laid
end to end in a random order that is always the same; each gets the moment at
which its first word is due, and sorting by these moments mixes the sources.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.tables import kept, read_table, small

DOCS_EACH = 50_000  # documents that are numbered in one task
MANY_SOURCES = 100_000

# Weights at equally spaced moments, linear in between. Their means are 3, 1 and 2: the first
# source stays, the second fades in and the third fades out.
SCHEDULES = ((3.0, 3.0), (0.0, 1.0, 2.0), (3.0, 2.0, 1.0))


def schedule_steps(weights: Sequence[float]) -> list[tuple[float, float, float, float]]:
    """Per stretch of a schedule: its start, the share of the words due before it, and the rates at both ends.

    Moments run from 0 to 1, and so does the share of the words.
    """
    weights = np.asarray(weights, float)
    if len(weights) < 2 or weights.min() < 0 or weights.max() == 0:
        raise ValueError("a schedule needs two weights or more, none negative and one above 0")
    width = 1 / (len(weights) - 1)
    area = (weights[:-1] + weights[1:]) / 2 * width
    rates, before = weights / area.sum(), np.concatenate(([0], np.cumsum(area)[:-1])) / area.sum()
    return [(i * width, float(b), float(r), float(s)) for i, (b, r, s) in enumerate(zip(before, rates[:-1], rates[1:], strict=True))]


def mean_weight(weights: Sequence[float]) -> float:
    return float(np.mean((np.asarray(weights[:-1], float) + np.asarray(weights[1:], float)) / 2))


def due(share: Column, schedule: Column, schedules: Sequence[Sequence[float]]) -> Column:
    """The moment by which ``share`` (0 to 1) of a source's words are due; ``schedule`` is its number, from 0."""

    def moment(weights: Sequence[float]) -> Column:
        # Words due within a stretch grow with the square of the time, as its rate changes evenly.
        steps, found = schedule_steps(weights), None
        width = 1 / (len(weights) - 1)
        for start, before, first, last in steps:
            need = share - F.lit(before)
            root = F.sqrt(F.greatest(F.lit(first**2) + need * (2 * (last - first) / width), F.lit(0.0)))
            inside = F.lit(start) + F.when(need <= 0, 0.0).otherwise(2 * need / (F.lit(first) + root))
            found = inside if found is None else F.when(need > 0, inside).otherwise(found)
        return F.least(found, F.lit(1.0))

    return F.coalesce(*(F.when(schedule == k, moment(w)) for k, w in enumerate(schedules)))


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``size``, the number of words of the text, in place of the text; null has none.

    Words are what stands between blanks, tabs and line ends.
    """
    rest = [c for c in docs.columns if c not in (text_column, "size")]
    white = np.zeros(256, bool)
    white[[9, 10, 11, 12, 13, 32]] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("_text").cast(pa.large_binary())
            buffers, n = texts.buffers(), len(texts)
            ends = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + n + 1]
            sizes = np.zeros(n, np.int64)
            if n and ends[-1] > ends[0]:
                inside = ~white[np.frombuffer(buffers[2], np.uint8)[ends[0] : ends[-1]]]
                starts = inside.copy()
                starts[1:] &= ~inside[:-1]
                at = ends - ends[0]
                first = at[:-1][np.diff(at) > 0]  # a text's first byte follows no white space of its own
                starts[first] = inside[first]
                # Counted per text, as a running count of all bytes would take eight times their memory.
                sizes[np.diff(at) > 0] = np.add.reduceat(starts, first, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(sizes)], [*rest, "size"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in rest)
    return docs.select(*rest, F.col(text_column).alias("_text")).mapInArrow(count, f"{types}, size long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> DataFrame:
    """Words that each source supplies: ``source``, ``source_size``, ``schedule`` and ``target``.

    Sources take the weights in turn, in the order of their names with null
    last. They share ``budget`` times all words by weight, but none supplies
    more than ``repeats`` times its own; what it can't is shared by the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # From here on there is one row per source.
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    numbered = totals.withColumn("schedule", (F.row_number().over(by_name) - 1) % len(weights))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("schedule") + 1)
    limited = numbered.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(repeats))
    # The sources that reach their limit first are those with the smallest limit for their weight.
    full_first = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everywhere = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everywhere) * float(budget) - before) / others
    filled = limited.withColumn("level", level).withColumn("level", F.max("level").over(everywhere))
    return filled.select("source", "source_size", "schedule", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, budget: float = 1.5, repeats: int = 2, seed: int = 42
) -> DataFrame:
    """When each document is due in training, and how many of its words are taken.

    ``docs`` has ``doc_id``, ``source`` and ``text``. The result has a row for
    each row of it: ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target`` (the words its source supplies) and ``uses``, an array of
    ``moment`` (0 to 1) and ``words``. A document is used up to ``repeats``
    times; the one at which its source reaches the target is taken in part. A
    document that isn't needed has no uses, nor has one without words. Runs
    agree, as the order within a source depends on ``seed`` and the ids alone.

    A null source is a source of its own; null texts have no words; repeated
    rows count each. An empty table gives no rows.
    """
    sizes = kept(word_counts(docs.select("doc_id", "source", "text")))
    targets = kept(source_targets(sizes, [mean_weight(s) for s in schedules], budget, repeats))

    # Number the words of a source slice by slice, so that no task sees a whole source.
    slices = sizes.count() // DOCS_EACH + 1
    draw = F.xxhash64(F.lit(seed), "doc_id")
    rows = sizes.withColumn("draw", draw).withColumn("slice", F.pmod(F.shiftrightunsigned("draw", 20), F.lit(slices)))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    parts = parts.select(F.col("source").alias("_source"), F.col("slice").alias("_slice"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("slice_start"))
    within = Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same_slice = F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice"))
    placed = placed.join(small(kept(parts)), same_slice).withColumn("start", F.col("start") + F.col("slice_start"))
    names = targets.withColumnRenamed("source", "_name")
    placed = placed.join(small(names, MANY_SOURCES), F.col("source").eqNullSafe(F.col("_name")))

    def use(number: Column) -> Column:
        start = F.col("start") + number * F.col("source_size")
        words = F.greatest(F.least(F.round("target").cast("long") - start, F.col("size")), F.lit(0))
        moment = due(start / F.greatest("target", F.lit(1.0)), F.col("schedule"), schedules)
        return F.struct(moment.alias("moment"), words.alias("words"))

    uses = F.filter(F.array(*(use(F.lit(k)) for k in range(repeats))), lambda u: u["words"] > 0)
    return placed.select("doc_id", "source", "size", "source_size", "target", uses.alias("uses"))


def training_order(mixed: DataFrame) -> DataFrame:
    """The uses of all documents in the order of training: ``moment``, ``doc_id``, ``source`` and ``words``."""
    return mixed.select("doc_id", "source", F.explode("uses").alias("use")).select("use.moment", "doc_id", "source", "use.words").orderBy("moment", "doc_id")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in the order in which training first meets them, with the words taken of each.

    The mix has half as many words again as the corpus. Documents that it doesn't need come last.
    """
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["words"])
    first = F.try_element_at("uses", F.lit(1))["moment"]
    found = mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), first.alias("first_moment"))
    return found.orderBy(F.asc_nulls_last("first_moment"), "doc_id")
