"""Token counts of a corpus from an exact histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.tables import kept, read_table
from tickwatch.llm.tokens import tokenizer_file, word_encoder
from tickwatch.llm.words import column_chunks

BAND = 1024  # lengths whose running sums are taken in one group


def length_histogram(docs: DataFrame, tokenizer_path: str, text_column: str = "text") -> DataFrame:
    """Number of documents (``n_docs``) for each encoded length (``n_tokens``).

    Null and empty texts have length 0. Repeated rows count each time. An
    empty table gives no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in column_chunks(batches):
            lengths, docs_of = np.unique(encoder.column_lengths(batch.column("text")), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64()), pa.array(docs_of, pa.int64())], ["n_tokens", "n_docs"])

    texts = docs.select(docs[text_column].alias("text"))
    return texts.mapInArrow(count, "n_tokens long, n_docs long").groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit would keep, one row per length that occurs.

    With ``n_tokens`` as the limit: ``docs_within`` documents fit and hold
    ``tokens_within`` tokens, ``docs_over`` are longer, ``truncated_tokens``
    is the corpus size when those are cut at the limit, and ``quantile`` is
    the share of documents that fit. For a limit between two rows, take the
    lower row and add ``docs_over`` tokens for each step above it.

    Sums run inside bands of lengths and over one row per band, so no task
    needs the whole histogram. It is stored first, as it is read twice.
    """
    histogram = kept(histogram)
    tokens = F.col("n_tokens") * F.col("n_docs")
    banded = histogram.withColumn("band", F.floor(F.col("n_tokens") / BAND))
    bands = banded.groupBy("band").agg(F.sum("n_docs").alias("band_docs"), F.sum(tokens).alias("band_tokens"))
    up_to = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("band").rowsBetween(1, Window.unboundedFollowing)
    bands = bands.select(
        "band",
        F.coalesce(F.sum("band_docs").over(up_to), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("band_tokens").over(up_to), F.lit(0)).alias("tokens_before"),
        F.coalesce(F.sum("band_docs").over(after), F.lit(0)).alias("docs_after"),
    )
    here = Window.partitionBy("band").orderBy("n_tokens")
    longer = here.rowsBetween(1, Window.unboundedFollowing)
    summed = banded.join(bands, "band").select(
        "n_tokens",
        "n_docs",
        (F.col("docs_before") + F.sum("n_docs").over(here)).alias("docs_within"),
        (F.col("tokens_before") + F.sum(tokens).over(here)).alias("tokens_within"),
        (F.col("docs_after") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))).alias("docs_over"),
    )
    return summed.select(
        "*",
        (F.col("tokens_within") + F.col("n_tokens") * F.col("docs_over")).alias("truncated_tokens"),
        (F.col("docs_within") / (F.col("docs_within") + F.col("docs_over"))).alias("quantile"),
    )


def document_context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every context limit over all documents."""
    return context_limits(length_histogram(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")))
