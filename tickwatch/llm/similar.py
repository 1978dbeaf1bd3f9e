"""Documents whose sets of word n-grams overlap: an exact Jaccard join and its groups.

1. Equal sets count as one.
2. Sets that may link are brought together: each set sends fingerprints of its
   smallest n-grams in many random orders, and equal ones make sets candidates.
3. Groups of candidates are joined exactly, in bins of bounded size. Inverted
   lists are ordered by set size, so each lookup skips to the stretch whose
   sizes can link. The overlaps of a set that closely resembles an earlier one
   are derived from the earlier answer by the few n-grams in which both differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickwatch.llm.components import connected_components
from tickwatch.llm.tables import kept, read_table, small
from tickwatch.llm.words import WordCache, mix, offsets, text_chunks

BIN_SIZE = 1_000_000  # n-grams that one task joins at a time
MODEL_BYTES = 50_000_000  # n-grams of large clusters' models that may be sent to all tasks
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BANDS = 64
# Random orders of the n-grams: a mask and an odd factor for each.
ORDERS = np.random.default_rng(7).integers(0, 1 << 32, (4 * BANDS, 2), dtype=np.uint32) | np.array([0, 1], np.uint32)


def shingle_sets(texts: list[str], words_each: int, codes: WordCache) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams.

    Letters A-Z are lower-cased and words end at ASCII white space. A text with
    fewer words than an n-gram has its whole sequence as one.
    """
    split = [t.encode("utf-8", "surrogatepass").lower().split() for t in texts]
    starts = offsets(map(len, split))
    words = codes.numbers([w for s in split for w in s])
    n = max(len(words) - words_each + 1, 0)
    grams = np.zeros(n, np.uint64)
    for i in range(words_each):
        grams = grams * GOLDEN + words[i : i + n]
    grams = mix(grams)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= words_each:
            yield np.unique(grams[a : b - words_each + 1])
        elif b > a:
            yield np.array([xxh64_intdigest(words[a:b].tobytes())], np.uint64)
        else:
            yield np.empty(0, np.uint64)


def word_codes() -> WordCache:
    return WordCache(xxh64_intdigest, np.uint64, limit=200_000)


def set_key(grams: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    digest = [xxh64_intdigest(grams.tobytes(), seed) for seed in (1, 2)]
    return tuple(d - (1 << 64) if d >> 63 else d for d in digest)


def prints(grams: np.ndarray) -> np.ndarray:
    """BANDS fingerprints; the chance that two sets with a similarity of 0.8 share none is below 10^-14.

    Each stands for the smallest n-grams of the set in four random orders. Two
    sets agree in one order with the probability of their similarity, so sets
    that only share a passage seldom have a fingerprint in common.
    """
    if not len(grams):
        return grams
    short, least = (grams >> np.uint64(32)).astype(np.uint32), np.full(len(ORDERS), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(least, ((short[i : i + 2048] ^ ORDERS[:, :1]) * ORDERS[:, 1:]).min(axis=1), out=least)
    out = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, -1).T:
        out = mix(out * GOLDEN + column)
    return out


def linked_groups(sets: list[np.ndarray], percent: int, base: int = 0, lost: np.ndarray | None = None) -> np.ndarray:
    """For each set, the index of the first set of its group; links are followed, not only direct.

    Exact for any sets: a link is ``100 * shared >= percent * union``. With
    ``base``, each set is given as its difference from one common set of that
    size: the n-grams that either has alone. ``lost`` counts those that only
    the common set has.
    """
    lost = np.zeros(len(sets), np.int64) if lost is None else lost
    given = np.array([len(s) for s in sets], np.int64)
    order = np.argsort(base + given - 2 * lost, kind="stable")
    given, lost = given[order], lost[order]
    sizes = base + given - 2 * lost
    n, group = len(sets), np.arange(len(sets))
    grams, token = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(given)))
    # One posting per set and n-gram, ordered by n-gram and then by position among the sizes.
    postings = np.sort(token * n + np.repeat(np.arange(n), given))
    owner = postings % n
    common = np.diff(np.searchsorted(postings, np.arange(len(grams) + 1) * n)) > 1
    own = [t[common[t]] for t in np.split(token, starts[1:-1])]
    reach = np.searchsorted(sizes, sizes * 100 // percent, "right")  # sets up to there can link
    further = np.searchsorted(sizes, (sizes * 100 // percent) * 100 // percent, "right")

    def count(tokens: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of the tokens each set from low to high has."""
        a, b = np.searchsorted(postings, tokens * n + low), np.searchsorted(postings, tokens * n + high)
        run = b - a
        at = np.arange(run.sum()) + np.repeat(a - (np.cumsum(run) - run), run)
        return np.bincount(owner[at] - low, minlength=high - low)

    def first(x: int) -> int:
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    model = np.full(n, -1)  # an earlier set that resembles this one and whose answers are kept
    answers: dict[int, np.ndarray] = {}
    waiting: dict[int, int] = {}
    for x in range(n):
        low, high = x + 1, int(reach[x])
        if (m := int(model[x])) >= 0:
            shared = answers[m][low - m - 1 : high - m - 1]
            gone, new = np.setdiff1d(own[m], own[x], assume_unique=True), np.setdiff1d(own[x], own[m], assume_unique=True)
            if high > low:
                shared = shared - count(gone, low, high) + count(new, low, high)
            waiting[m] -= 1
            if not waiting[m]:
                del answers[m], waiting[m]
        else:
            end = int(further[x])
            every = count(own[x], low, end) if end > low and len(own[x]) else np.zeros(max(end - low, 0), np.int64)
            shared = every[: high - low]
            alike = low + np.flatnonzero(4 * shared >= 3 * given[low:high])
            alike = alike[model[alike] < 0]
            if len(alike) > 1:
                model[alike], answers[x], waiting[x] = x, every, len(alike)
        # What two sets share of the common one is what neither has lost; n-grams that both lost were counted.
        shared = shared + (base - lost[x] - lost[low:high])
        mates = low + np.flatnonzero(100 * shared >= percent * (sizes[x] + sizes[low:high] - shared)) if high > low else ()
        if len(mates):
            roots = {first(int(r)) for r in np.unique(group[mates])} | {first(x)}
            group[list(roots)] = min(roots)
    roots = np.array([first(x) for x in range(n)])
    # Back to the order of the input; a group is named by its first set there.
    named = np.full(n, n)
    np.minimum.at(named, roots, order)
    out = np.empty(n, np.int64)
    out[order] = named[roots]
    return out


def similar_groups(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose n-gram sets have a Jaccard similarity of at least ``percent``.

    One row per input row: ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest id reachable over links, its own included.
    Null, empty and blank texts have no n-grams and link with nothing. Rows
    that repeat an id are one document with all their texts' links. Rows
    without an id link with nothing and have a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes()
        for batch, texts in text_chunks(batches):
            sets = list(shingle_sets(texts, words_each, codes))
            keys = [set_key(s) for s in sets]
            found = [prints(s) for s in sets]
            lists = pa.ListArray.from_arrays(pa.array(offsets(map(len, found)), pa.int32()), pa.array(np.concatenate(found).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(k, pa.int64()) for k in zip(*keys, strict=True)), lists],
                ["doc_id", "n_shingles", "key", "key2", "prints"],
            )

    schema = "doc_id long, n_shingles long, key long, key2 long, prints array<long>"
    described = kept(docs.mapInArrow(describe, schema))
    rows = described.select("doc_id", "n_shingles", "key", "key2")
    named = rows.filter("doc_id is not null and n_shingles > 0")
    classes = kept(named.groupBy("key", "key2", "n_shingles").agg(F.min("doc_id").alias("first_id")))

    # Equal sets have equal prints, so one of each is enough.
    one_each = small(classes.select("key", F.col("first_id").alias("doc_id")), 1_000_000)
    candidates = _candidate_clusters(described.select("key", "doc_id", "prints").join(one_each, ["key", "doc_id"]).select("key", "prints"))
    links = _join_candidates(docs, kept(classes.join(candidates, "key")), words_each, percent)

    # Rows with one id but several texts are one document.
    same = named.groupBy("doc_id").agg(F.count_distinct("key", "key2").alias("texts")).filter("texts > 1").select("doc_id")
    again = named.join(same, "doc_id").join(classes, ["key", "key2"]).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(links.union(again)).withColumnRenamed("node", "first_id")
    found = classes.join(groups, "first_id", "left").select("key", "key2", F.coalesce("component", "first_id").alias("component_id"))
    with_group = rows.join(found, ["key", "key2"], "left")
    component = F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component_id", "doc_id"))
    return with_group.select("doc_id", "n_shingles", component.alias("component_id"))


def _candidate_clusters(described: DataFrame) -> DataFrame:
    """``key`` and ``cluster`` of all sets that share prints with others, directly or through others.

    At first each set is linked only with the smallest one that it shares a
    print with, which joins nearly all that belong together. The few prints
    that still span several clusters then join these. A set that is the
    smallest at all its prints may have no link at first and is its own cluster.
    """

    def smallest(rows: DataFrame) -> DataFrame:
        return rows.withColumn("a", F.min("label").over(Window.partitionBy("print"))).filter("a != label")

    first = smallest(described.select(F.col("key").alias("label"), F.explode("prints").alias("print")))
    both = F.inline(F.array(F.struct(F.col("label").alias("b"), "a"), F.struct(F.col("a").alias("b"), "a")))
    nearest = kept(first.select(both).groupBy("b").agg(F.min("a").alias("a")))
    found = connected_components(nearest).withColumnRenamed("node", "b")
    found = kept(nearest.join(found, "b", "left").select(F.col("b").alias("key"), F.coalesce("component", "b").alias("label")))
    again = described.join(small(found, 1_000_000), "key").select("label", F.explode("prints").alias("print"))
    wider = connected_components(smallest(again).select("a", F.col("label").alias("b")).distinct())
    wider = wider.select(F.col("node").alias("label"), F.col("component").alias("wider"))
    return found.join(wider, "label", "left").select("key", F.coalesce("wider", "label").alias("cluster"))


SETS = "doc_id long, cluster long, n_shingles long, base long, lost long, grams binary"


def _gram_sets(docs: DataFrame, members: DataFrame, words_each: int) -> DataFrame:
    """The n-grams of the members' texts, or what sets them apart from the ``model`` of their row, if it has one."""
    texts = docs.join(members, docs["doc_id"] == F.col("first_id")).select("doc_id", "text", "key", "cluster", "model")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes()
        for batch, some in text_chunks(batches):
            sets = list(shingle_sets(some, words_each, codes))
            # An id may have other texts too; they have rows of their own.
            own = pa.array([set_key(s)[0] == k for s, k in zip(sets, batch.column("key").to_pylist(), strict=True)], pa.bool_())
            sizes, base, lost = [len(s) for s in sets], [0] * len(sets), [0] * len(sets)
            for i, model in enumerate(batch.column("model")):
                if model.is_valid:
                    common = np.frombuffer(model.as_buffer(), np.uint64)
                    sets[i] = np.setxor1d(sets[i], common, assume_unique=True)
                    base[i], lost[i] = len(common), (len(common) + len(sets[i]) - sizes[i]) // 2
            grams = pa.array([s.tobytes() for s in sets], pa.binary())
            numbers = [pa.array(x, pa.int64()) for x in (sizes, base, lost)]
            columns = [batch.column("doc_id"), batch.column("cluster"), *numbers, grams]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "cluster", "n_shingles", "base", "lost", "grams"]).filter(own)

    return texts.mapInArrow(fetch, SETS)


def _join_candidates(docs: DataFrame, members: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the members of each group, a the first id of its group.

    Small clusters share bins. The members of a cluster above the size of a bin
    are stored as their differences from one of them. If these still fill more
    than a bin, they are cut into bands of set size; linked sets lie in one band
    or in neighbouring ones, so each set goes to its own band and the next. A
    band that is too large even then is cut into blocks, and each pair of
    blocks is a bin.
    """
    model = F.min_by(F.struct("first_id", "key"), F.xxhash64("first_id")).alias("chosen")
    sizes = kept(members.groupBy("cluster").agg(F.sum("n_shingles").alias("total"), model))
    placed = members.join(small(sizes), "cluster")
    no_model = F.lit(None).cast("binary").alias("model")
    few = kept(placed.filter(F.col("total") <= BIN_SIZE).select("first_id", "key", "cluster", no_model))
    bins = (sizes.filter(F.col("total") <= BIN_SIZE).agg(F.sum("total")).first()[0] or 0) // BIN_SIZE + 1
    bin_of = F.pmod(F.xxhash64("cluster"), F.lit(bins)).cast("string")
    sets = _gram_sets(docs, small(few, 1_000_000), words_each).withColumn("bin", bin_of)

    large = sizes.filter(F.col("total") > BIN_SIZE)
    if not large.isEmpty():
        chosen = large.select("chosen.first_id", "chosen.key", "cluster", no_model)
        models = kept(_gram_sets(docs, small(chosen), words_each).select("cluster", F.col("grams").alias("model")))
        size = models.agg(F.sum(F.length("model"))).first()[0]
        models = F.broadcast(models) if size <= MODEL_BYTES else models
        many = small(kept(placed.filter(F.col("total") > BIN_SIZE).select("first_id", "key", "cluster")), 1_000_000)
        apart = kept(_gram_sets(docs, many.join(models, "cluster"), words_each))
        sets = sets.unionByName(_in_bins(apart, percent))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids, lost = table.column("doc_id").to_numpy(), table.column("lost").to_numpy()
        grams = [np.frombuffer(g, np.uint64) for g in table.column("grams").to_pylist()]
        groups = linked_groups(grams, percent, table.column("base")[0].as_py(), lost)
        linked = groups != np.arange(len(ids))
        return pa.table({"a": ids[groups[linked]], "b": ids[linked]})

    return sets.groupBy("bin").applyInArrow(join, "a long, b long")


def _in_bins(sets: DataFrame, percent: int) -> DataFrame:
    """The members of large clusters with their ``bin``, once for each bin in which they may find links."""
    weight = F.length("grams") / 8 + 1
    totals = sets.groupBy("cluster").agg(F.sum(weight).alias("total"))
    # A little wider than linked sizes can differ, so that rounding does no harm.
    band = F.floor(F.log("n_shingles") / math.log(101 / percent))
    bands = F.array(F.concat_ws(":", "cluster", band), F.concat_ws(":", "cluster", band + 1))
    cell = F.explode(F.when(F.col("total") <= BIN_SIZE, F.array(F.concat_ws(":", "cluster"))).otherwise(bands)).alias("cell")
    cells = sets.join(small(kept(totals)), "cluster").select(*sets.columns, cell)
    blocks = F.ceil(F.col("total") / BIN_SIZE * 2)
    counts = kept(cells.groupBy("cell").agg(F.sum(weight).alias("total")).withColumn("blocks", F.when(F.col("total") > BIN_SIZE, blocks).otherwise(1)))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.concat_ws(":", F.lit("large"), "cell", F.least(i, block), F.greatest(i, block)))
    return cells.join(small(counts), "cell").select(*sets.columns, F.explode(F.array_distinct(pairs)).alias("bin"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word n-grams."""
    return similar_groups(read_table(spark, data_dir, "documents"), words_each=4, percent=85)
