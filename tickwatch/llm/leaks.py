"""Benchmark decontamination by template matching.

A question leaks into a corpus word for word, or with new numbers, names and
units. Both texts are therefore written as templates: each number, unit after
a number and capitalised word becomes a placeholder of its type. Windows of
template words are looked up in a hash table of the benchmark's windows. Where
they meet, the values behind the placeholders must be exchanged consistently:
one value of the question always for the same value of the document.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickwatch.llm.tables import read_table
from tickwatch.llm.words import WordCache, mix, offsets, text_chunks

WIDTH = 5  # words in a window
COVERAGE = 0.8  # share of an item's words that a document must hold
ITEMS_AT_ONCE = 20_000  # benchmark items that tasks look up in one pass over the documents
NUMBER, UNIT, NAME = np.uint64(2), np.uint64(4), np.uint64(6)
UNITS = (
    "mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr hrs inch inches foot feet yard yards mile miles "
    "meter meters metre metres kilometer kilometers kilometre kilometres gram grams kilogram kilograms pound pounds "
    "ounce ounces liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years percent dollar dollars euro euros cent cents degree degrees mph kph"
).split()


def word_code(word: str) -> int:
    """The placeholder of a number, else an even hash of the bare word, plus 1 if it is capitalised."""
    bare = re.sub(r"\W+", "", word)
    if any(c.isdigit() for c in bare):
        return int(NUMBER)
    return xxh64_intdigest(bare.lower()) & ~1 | (bare[:1].isupper() and (len(bare) == 1 or bare[1:].islower()))


UNIT_CODES = np.array([word_code(u) for u in UNITS], np.uint64)


def templates(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with placeholders for numbers and units, and also for capitalised words."""
    plain = codes & ~np.uint64(1)
    after = np.flatnonzero(codes[:-1] == NUMBER) + 1
    plain[after[np.isin(plain[after], UNIT_CODES)]] = UNIT
    return plain, np.where(codes & np.uint64(1) == 1, NAME, plain)


def windows(words: np.ndarray) -> np.ndarray:
    """A hash of each run of WIDTH words, by the position of its first word."""
    n = max(len(words) - WIDTH + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(WIDTH):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mix(out)


@dataclass
class Index:
    """Windows of benchmark items: sorted hashes, each with its item and position there."""

    hashes: np.ndarray
    item: np.ndarray
    position: np.ndarray
    items: list[tuple[int, list[str], np.ndarray]]  # item id, words, template
    seen: np.ndarray  # by the low bits of a hash, whether any window has them

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Index:
        items, found = [], []
        for item_id, text in rows:
            words = (text or "").split()
            if len(words) >= WIDTH:
                plain, named = templates(np.array([word_code(w) for w in words], np.uint64))
                for template in (plain, named):
                    h = windows(template)
                    found.append(np.stack((h, np.full(len(h), len(items), np.uint64), np.arange(len(h), dtype=np.uint64))))
                items.append((item_id, words, named))
        table = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.uint64)
        table = np.unique(table, axis=1)
        seen = np.zeros(1 << 20, bool)
        seen[table[0] & np.uint64(len(seen) - 1)] = True
        return cls(table[0], table[1].astype(np.int64), table[2].astype(np.int64), items, seen)

    def hits(self, template: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Position in the template, item and position in the item of each equal window."""
        h = windows(template)
        at = np.flatnonzero(self.seen[h & np.uint64(len(self.seen) - 1)])
        low, high = np.searchsorted(self.hashes, h[at]), np.searchsorted(self.hashes, h[at], "right")
        for p, a, b in zip(at[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist(), strict=True):
            for k in range(a, b):
                yield p, int(self.item[k]), int(self.position[k])


def covered(item: tuple[int, list[str], np.ndarray], words: list[str], matches: list[tuple[int, int]]) -> tuple[float, bool]:
    """Share of the item's words that the matched windows hold, and whether any value was exchanged.

    ``matches`` has pairs of positions, in the document and in the item. Those
    at one distance belong to one passage, and the passage with the most windows
    goes first. A window that exchanges a value differently from earlier ones is
    left out, so a similar sentence elsewhere doesn't hide the item.
    Placeholders alone are no evidence: half of what is held must be words.
    """
    _, own, template = item
    swapped: dict[str, str] = {}
    held: set[int] = set()
    passages = Counter(p - j for p, j in matches)
    for p, j in sorted(matches, key=lambda m: (-passages[m[0] - m[1]], m)):
        new = {}
        for i in range(WIDTH):
            a, b = (re.sub(r"\W+", "", w).lower() for w in (own[j + i], words[p + i]))
            if template[j + i] in (NUMBER, UNIT, NAME) and new.setdefault(a, b) != b or swapped.get(a, b) != b:
                break
        else:
            swapped |= new
            held.update(range(j, j + WIDTH))
    literal = sum(template[i] not in (NUMBER, UNIT, NAME) or swapped.get(re.sub(r"\W+", "", own[i]).lower()) == re.sub(r"\W+", "", own[i]).lower() for i in held)
    return (len(held) / len(own) if 2 * literal >= len(held) else 0.0), any(a != b for a, b in swapped.items())


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``coverage`` and ``changed``.

    One row for each document row and item of which at least ``coverage`` of the
    words are found, in whole texts. ``changed`` tells that numbers, names or
    units were exchanged. Null texts hold nothing. Items of fewer than five
    words can't be told from ordinary text and match nothing. A large benchmark
    is looked up in several passes, so tasks hold a bounded part of it.
    """
    passes = -(-benchmark.count() // ITEMS_AT_ONCE) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = None
    for k in range(passes):
        rows = [(r.item_id, r.text) for r in benchmark.filter(part == k).select("item_id", "text").distinct().collect()]
        leaks = _matches(docs, Index.of(rows), coverage)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _matches(docs: DataFrame, index: Index, coverage: float) -> DataFrame:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCache(word_code, np.uint64)
        for batch, texts in text_chunks(batches):
            split = [t.split() for t in texts]
            starts = offsets(map(len, split))
            words = [w for s in split for w in s]
            found = defaultdict(set)
            for template in templates(codes.numbers(words)):
                for p, item, j in index.hits(template):
                    doc = int(np.searchsorted(starts, p, "right")) - 1
                    if p + WIDTH <= starts[doc + 1]:
                        found[doc, item].add((p, j))
            rows = []
            for (doc, item), matches in found.items():
                share, changed = covered(index.items[item], words, list(matches))
                if share >= coverage:
                    rows.append({"doc_id": batch.column("doc_id")[doc].as_py(), "item_id": index.items[item][0], "coverage": share, "changed": changed})
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(match, "doc_id long, item_id long, coverage double, changed boolean")


SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("changed", pa.bool_())])


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark table."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
