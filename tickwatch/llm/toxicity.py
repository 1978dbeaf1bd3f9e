"""Toxic passages: maximum-scoring segments over word log-odds.

Each word has the log-odds of standing in a toxic text rather than a clean
one, learnt from labelled documents. A Dirichlet prior takes the odds of the
words that begin alike, so rare and new forms follow their kin. Along a text,
other words cost a little, and one linear scan finds every passage whose sum
can't be raised by making it longer or shorter. By extreme-value statistics a
passage with sum S is expected n * exp(-S) times in a clean text of n words;
the passages' evidence adds up, and labelled documents that were kept apart turn it
into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.tables import kept, read_table, small
from tickwatch.llm.words import WordCache, offsets, text_chunks

STEM = 4  # first letters that kindred words share
PRIOR = 0.5  # documents that the prior counts as
SURE = 2.8  # standard errors by which log-odds must exceed 0
TELLING = 1.5  # log-odds that a word must have to count
AGAIN = 50  # words within which a repeated word adds nothing
MOST = 40.0  # evidence beyond which more makes no difference
STEP = 0.05  # cost of a word that says nothing
DIFFERENT = 0.05  # least difference between the weights of a word and of its stem for the word to be kept
MANY_STEMS = 500_000
CALIBRATION_ROWS = 50_000  # labelled documents, of those kept apart, that fit the last step, about
WORDS_AT_ONCE = 300_000


def bare(word: str) -> str:
    return re.sub(r"\W+", "", word).lower()


@dataclass
class Lexicon:
    """Log-odds of words and of stems, and the line that turns evidence into log-odds of a label."""

    words: dict[str, float]
    stems: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0
    cache: WordCache | None = field(default=None, repr=False)

    def weight(self, word: str) -> float:
        word = bare(word)
        return max(0.0, self.words.get(word, self.stems.get(word[:STEM], 0.0)))


def segments(positions: list[int], weights: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs of a text: first and last word, and sum.

    ``positions`` are the words with a positive weight; each word between them
    costs STEP. A run is (first, last, sum before it, sum up to its end); its
    ``before`` is the nearest earlier run that starts lower, which makes the
    scan linear.
    """
    runs: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for k, (p, w) in enumerate(zip(positions, weights, strict=True)):
        first, low = p, total - STEP * (p - k)
        total += w
        high = low + w
        before = len(runs) - 1
        while True:
            while before >= 0 and runs[before][2] >= low:
                before = runs[before][4]
            if before < 0 or runs[before][3] >= high:
                runs.append((first, p, low, high, before))
                break
            first, _, low, _, next_before = runs[before]
            del runs[before:]
            before = next_before
    return [(first, last, high - low) for first, last, low, high, _ in runs]


def evidence(sums: list[float], n_words: int) -> float:
    """log(1 + sum of 1 / E), E being how often chance gives such a passage in a clean text of this length."""
    return min(MOST, math.log1p(sum(math.exp(min(s, 600.0)) for s in sums) / max(n_words, 1)))


def without_repeats(positions: list[int], words: list[str], weights: list[float]) -> tuple[list[int], list[float]]:
    """Leave out a word that already stood a few words before, as in spam that repeats itself."""
    last: dict[str, int] = {}
    keep = []
    for i, p in enumerate(positions):
        if p - last.get(words[i], -AGAIN) >= AGAIN:
            keep.append(i)
        last[words[i]] = p
    return [positions[i] for i in keep], [weights[i] for i in keep]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents of each word, summed up as far as memory allows."""

    def told() -> pa.RecordBatch:
        words = list(toxic.keys() | clean.keys())
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array([toxic[w] for w in words], pa.int64()), pa.array([clean[w] for w in words], pa.int64())],
            ["word", "toxic", "clean"],
        )

    toxic, clean = Counter(), Counter()
    for batch, texts in text_chunks(batches):
        for text, label in zip(texts, batch.column("toxic").to_pylist(), strict=True):
            (toxic if label else clean).update({bare(w) for w in set(text.split())})
        if len(toxic) + len(clean) > WORDS_AT_ONCE:
            yield told()
            toxic, clean = Counter(), Counter()
    yield told()


def _log_odds(toxic: Column, clean: Column, prior: Column, base: float) -> tuple[Column, Column]:
    """Log-odds against the base rate with PRIOR documents split as ``prior`` says, and whether they are telling.

    They are if they are large and, with an even prior, many standard errors above 0.
    """
    level = math.log(base / (1 - base))
    odds = F.log((toxic + PRIOR * prior) / (clean + PRIOR * (1 - prior))) - level
    a, b = toxic + PRIOR, clean + PRIOR
    return odds, (odds >= TELLING) & ((F.log(a / b) - level) / F.sqrt(1 / a + 1 / b) >= SURE)


def learn(labelled: DataFrame, apart: Column) -> Lexicon:
    """Fit word weights on labelled rows (``text``, ``toxic``) and the calibration on those ``apart``.

    All other labelled rows are counted. Without toxic or without clean rows
    there is nothing to tell and every text gets the same probability.
    """
    labelled = labelled.filter("toxic is not null")
    rows = labelled.groupBy((F.col("toxic") != 0).alias("toxic")).agg(F.count_if(~apart).alias("n"), F.count_if(apart).alias("apart")).collect()
    n = {r.toxic: r.n for r in rows if r.n}
    if len(n) < 2:
        return Lexicon({}, {}, 0.0, 2.0 if n.get(True) else -2.0)
    base = n[True] / (n[True] + n[False])
    counted = labelled.filter(~apart).select("text", F.col("toxic") != 0).toDF("text", "toxic").mapInArrow(_count_words, "word string, toxic long, clean long")
    counted = kept(counted.filter("word != ''").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))

    stem = F.substring("word", 1, STEM)
    stems = counted.groupBy(stem.alias("stem")).agg(F.sum("toxic").alias("stem_toxic"), F.sum("clean").alias("stem_clean"))
    odds, telling = _log_odds(F.col("stem_toxic"), F.col("stem_clean"), F.lit(base), base)
    stems = small(kept(stems.withColumns({"stem_odds": odds, "stem_tells": telling})), MANY_STEMS)
    share = (F.col("stem_toxic") + base) / (F.col("stem_toxic") + F.col("stem_clean") + 1)
    odds, telling = _log_odds(F.col("toxic"), F.col("clean"), F.least(share, F.lit(0.95)), base)
    words = counted.withColumn("stem", stem).join(stems, "stem").select("word", odds.alias("odds"), telling.alias("tells"), "stem_tells", "stem_odds")
    # A word whose own weight is that of its stem needs no entry.
    otherwise = F.when(F.col("stem_tells"), F.greatest("stem_odds", F.lit(0.0))).otherwise(0.0)
    words = words.filter("tells or stem_tells").filter(F.abs(F.greatest("odds", F.lit(0.0)) - otherwise) >= DIFFERENT)
    kin = stems.filter("stem_tells")
    lexicon = Lexicon({r.word: r.odds for r in words.collect()}, {r.stem: r.stem_odds for r in kin.collect()})
    share = min(1.0, CALIBRATION_ROWS / max(1, sum(r.apart for r in rows)))
    some = labelled.filter(apart).filter(F.pmod(F.xxhash64("text", "toxic"), F.lit(1_000_000)) < share * 1_000_000)
    measured = find_passages(some, lexicon, "toxic").select("evidence", F.col("toxic") != 0).collect()
    lexicon.slope, lexicon.offset = _fit_line(np.array([r[0] for r in measured]), np.array([r[1] for r in measured], float))
    return lexicon


def _fit_line(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Logistic regression on one feature, with a weak pull towards slope 1 and a threshold of 1."""
    design = np.stack((x, np.ones_like(x)), axis=1)
    start = coefficients = np.array([1.0, -1.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ coefficients, -30, 30)))
        gradient = design.T @ (p - y) + 0.1 * (coefficients - start)
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        coefficients = coefficients - step / max(1.0, float(np.abs(step).max()))
    return float(coefficients[0]), float(coefficients[1])


def find_passages(docs: DataFrame, lexicon: Lexicon, *columns: str) -> DataFrame:
    """``columns`` of every row, its ``evidence`` and its toxic ``passages`` (first and last word from 0, sum).

    Whole texts are read. Passages that chance is expected to give once or more
    in a clean text of the same length are left out of ``passages``. Null and
    empty texts have none and no evidence.
    """
    schema = docs.select(*columns).schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(lexicon.weight, np.float64)
        for batch, texts in text_chunks(batches, "_text"):
            split = [t.split() for t in texts]
            starts = offsets(map(len, split))
            words = [w for s in split for w in s]
            weights = cache.numbers(words)
            hits = np.flatnonzero(weights)
            bounds = np.searchsorted(hits, starts)
            found, strength = [], np.zeros(len(texts))
            for i in range(len(texts)):
                own = hits[bounds[i] : bounds[i + 1]]
                n = len(split[i])
                runs = segments(*without_repeats((own - starts[i]).tolist(), [words[k] for k in own], weights[own].tolist()))
                strength[i] = evidence([s for *_, s in runs], n)
                found.append([{"first": a, "last": b, "sum": s} for a, b, s in runs if s > math.log(n)])
            arrays = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(strength), pa.array(found, PASSAGES)], [*columns, "evidence", "passages"])

    out = "evidence double, passages array<struct<first:long, last:long, sum:double>>"
    return docs.select(*columns, F.col("text").alias("_text")).mapInArrow(scan, f"{fields}, {out}")


PASSAGES = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("sum", pa.float64())]))


def probability(lexicon: Lexicon) -> Column:
    return 1 / (1 + F.exp(-(F.col("evidence") * lexicon.slope + lexicon.offset)))


def fold(doc_id: str = "doc_id") -> Column:
    """One of five parts that a document's id puts it in; part 0 is never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def learn_from(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn from all labelled documents outside part 0; part 4 is kept apart for the calibration."""
    marks = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = docs.select("doc_id", "text").filter(fold() != 0).join(small(marks, 2_000_000), "doc_id")
    return learn(labelled, fold() == 4)


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per row: ``doc_id``, ``held_out``, ``score``, ``predicted`` and the toxic ``passages``."""
    score = probability(lexicon)
    found = find_passages(docs, lexicon, "doc_id")
    return found.select(
        "doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "passages"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every whole document, learnt from the labels table."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, learn_from(docs, read_table(spark, data_dir, "labels")))
