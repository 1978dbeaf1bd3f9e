"""Clean a corpus for language-model training and encode it, stage by stage.

Each stage takes the documents that the one before kept. Results are written as
Parquet in the shared folder, so a stage never computes an earlier one again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm import toxicity
from tickwatch.llm.credentials import mask_secrets
from tickwatch.llm.leaks import find_leaks
from tickwatch.llm.pieces import encode_pieces
from tickwatch.llm.similar import similar_groups
from tickwatch.llm.tables import kept, read_table, small
from tickwatch.llm.tokens import tokenizer_file
from tickwatch.session import work_folder

MANY_IDS = 2_000_000  # row keys that may be sent to all tasks; more are joined by a shuffle


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, judged by the labelled ones among them.

    Null and empty texts show no toxic words and stay, as long as clean documents are labelled.
    """
    lexicon = toxicity.learn_from(docs, read_table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return toxicity.find_passages(rows, lexicon, "document").filter(toxicity.probability(lexicon) < 0.5).select("document.*")


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of each row that is the same whenever they are read, and that column's name.

    Ids can be missing or repeated, so they don't tell rows apart. Rows read
    straight from Parquet files are numbered by file and place there; others
    are stored first.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    except AnalysisException:
        return kept(docs.withColumn(key, F.monotonically_increasing_id())), key
    files = placed.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")))
    number = F.shiftleft(F.col("_number").cast("long"), 40) + F.col("_place")
    return placed.join(small(kept(files)), "_file").select(*docs.columns, number.alias(key)), key


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows whose key isn't among the ``dropped`` ones, without the key."""
    return rows.join(small(dropped, MANY_IDS), key, "left_anti").drop(key)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id.

    Null and empty texts are no copies of each other and stay.
    """
    rows, key = with_row_key(docs)
    groups = similar_groups(rows.select(F.col(key).alias("doc_id"), "text"), words_each=5, percent=80)
    groups = kept(groups.select(F.col("doc_id").alias(key), "component_id").join(rows.select(key, "doc_id"), key))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key)).alias("first")
    firsts = groups.groupBy("component_id").agg(first).select(f"first.{key}")
    return without(rows, kept(groups.join(firsts, key, "left_anti").select(key)), key)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, with or without changed numbers and names.

    Null and empty texts hold nothing and stay; each repeated row is judged alike.
    """
    rows, key = with_row_key(docs)
    leaks = find_leaks(rows.select(F.col(key).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return without(rows, kept(leaks.select(F.col("doc_id").alias(key)).distinct()), key)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of each secret; every document stays, also without a text."""
    return mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every whole text; a null or empty one has none."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", remove_secrets),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
