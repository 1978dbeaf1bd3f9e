"""Exact top-k search by inner product over an impact-ordered index.

Components are whole numbers, and their size is their impact. A block of
vectors is stored as segments of falling impact: first all components of at
least 64, then those from 32 to 63, and so on. Queries add up the segments in
this order. What the missing segments can still add is bounded by the lengths
of both remainders, so a search stops as soon as no other vector can reach the
best k, and the possible members are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.tables import read_table

IMPACTS = (64, 32, 16, 8, 4, 2, 1)  # least impact of each segment
BLOCK = 10_000  # vectors, and queries, that one task searches
QUERIES_AT_ONCE = 256
LARGEST = 1e150  # products of components below this are finite
LONG = (1 << 63) - 1


def vector_matrix(column: pa.ChunkedArray, scale: float, width: int) -> np.ndarray:
    """floor(scale * x) of each component; shorter vectors end in zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    return out


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the rows of its k best vectors other than its own, and their scores; ties to smaller ids."""
    size = np.abs(vectors)
    bounds = (np.inf, *IMPACTS)
    segments = [np.where((size >= low) & (size < high), vectors, 0.0).T for high, low in zip(bounds, IMPACTS, strict=False)]
    rest = [np.sqrt((np.where(size < low, vectors, 0.0) ** 2).sum(axis=1)) for low in IMPACTS]
    length, whole = np.sqrt((queries**2).sum(axis=1)), np.sqrt((vectors**2).sum(axis=1))
    out = []
    for a in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[a : a + QUERIES_AT_ONCE]
        own = query_ids[a : a + QUERIES_AT_ONCE, None] == ids
        sums = np.zeros((len(some), len(ids)))
        for segment, left in zip(segments, rest, strict=True):
            sums += some @ segment
            # The second part covers what sums of large numbers lose in rounding.
            more = length[a : a + QUERIES_AT_ONCE, None] * (left * (1 + 1e-9) + whole * 1e-12) + 1e-6
            sure = np.where(own, -np.inf, sums - more)
            least = np.partition(sure, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(some), -np.inf)
            possible = (sums + more >= least[:, None]) & ~own
            if possible.sum() <= 4 * k * len(some):
                break
        for i, query in enumerate(some):
            rows = np.flatnonzero(possible[i])
            scores = exact_products(vectors[rows], query)
            best = np.lexsort((ids[rows], -scores))[:k]
            out.append((rows[best], scores[best]))
    return out


def exact_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers. Those beyond 64 bits become the largest or smallest number that fits."""
    if np.abs(vectors).max(initial=0) * np.abs(query).sum() < LONG / 2:
        return vectors.astype(np.int64) @ query.astype(np.int64)
    whole = [int(x) for x in query]
    sums = [sum(int(x) * y for x, y in zip(v, whole, strict=True)) for v in vectors]
    return np.array([max(-LONG - 1, min(LONG, s)) for s in sums], np.int64)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The k highest inner products of each query row with all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; components are floor(scale * x).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer than k
    rows if there are fewer others. Rows without an id and vectors that are
    null or hold null, infinite or NaN components (or some above 10^150) take no part.
    Repeated rows count once. A shorter vector counts as ending in zeros.

    Blocks of vectors meet blocks of queries, so tasks stay of one size.
    """
    # NaN is greater than any number to Spark, so the comparison leaves it out too.
    fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / scale))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), is_query.alias("asks"))
    rows = rows.filter("vec_id is not null and vector is not null").filter(fine).distinct()
    size = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking"), F.max(F.size("vector")).alias("width")).first()
    blocks, query_blocks, width = size["all"] // BLOCK + 1, size["asking"] // BLOCK + 1, size["width"] or 0

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    stored = rows.select("vec_id", "vector", part(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asking = rows.filter("asks").select("vec_id", "vector", every(blocks).alias("block"), part(query_blocks).alias("query_block"))

    def best(own: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(own) or not len(asked):
            return SCHEMA.empty_table()
        ids, query_ids = own.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy()
        matrix = [vector_matrix(t.column("vector"), scale, width) for t in (own, asked)]
        found = search(matrix[0], ids, matrix[1], query_ids, k)
        counts = [len(r) for r, _ in found]
        return pa.table([np.repeat(query_ids, counts), ids[np.concatenate([r for r, _ in found])], np.concatenate([s for _, s in found])], schema=SCHEMA)

    keys = ["block", "query_block"]
    partial = stored.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


SCHEMA = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
