"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. Tokens that overlap belong together, and so
do the tokens that overlap those, up to the next place where both end. Every
token points to the token that reaches farthest to the right of all that overlap
it. Following two pointers at once doubles the distance in each round, until
every token points to the last one of its group.

A corpus repeats its words, and no token reaches from one word into the next,
so each task aligns a word when it first meets it and puts texts together from
what it knows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.tables import kept, read_table, small
from tickwatch.llm.tokens import Growing, tokenizer_file
from tickwatch.llm.words import offsets, ragged, text_chunks

SPACE = "▁"  # stands for a space in pieces
WORD_START = re.compile(r"(?<=\S)(?=[ \n])")
TWO_SPACES = re.compile(r"\s\s")
WORDS_AT_ONCE = 20_000
REMEMBERED_BYTES = 100_000_000
MANY_PAIRS = 1_000_000  # pairs of ids that may be sent to all tasks; more are joined by a shuffle


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others follow from code point 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def follow(pointers: np.ndarray) -> np.ndarray:
    """Where each chain of pointers ends; the last element of a chain points to itself."""
    while not np.array_equal(further := pointers[pointers], pointers):
        pointers = further
    return pointers


def last_of_group(a_end: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """For all tokens of A, then all of B: the token of B, counted from 0, that ends its group.

    The ends rise, and both texts end at the same byte.
    """
    n = len(a_end)
    by_a = n + np.searchsorted(b_end, a_end)  # the token of B that holds the last byte reaches at least as far
    other = np.searchsorted(a_end, b_end)
    by_b = np.where(a_end[other] > b_end, other, n + np.arange(len(b_end)))
    return follow(np.concatenate((by_a, by_b))) - n


class TwoTokenizers:
    """Encodes words with a byte-level tokenizer (A) and a model of pieces (B).

    A word is given without the space before it. If it starts with a space or
    a line end, it stands for exactly these characters instead.
    """

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        names = sorted(self.a.get_vocab(with_added_tokens=True).items(), key=lambda item: item[1])
        self.a_bytes = [b""] * (names[-1][1] + 1)
        for name, i in names:
            self.a_bytes[i] = bytes(alphabet[c] for c in name) if all(c in alphabet for c in name) else name.encode()
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for i, p in enumerate(pieces) if not self.b.is_control(i)):
            raise ValueError("the model has pieces that reach across words")
        self.space = self.b.piece_to_id(SPACE)
        self.a_size, self.b_size = (np.array([len(b) for b in x], np.int64) for x in (self.a_bytes, self.b_bytes))

    def encode(self, words: list[str]) -> tuple[list[bytes], tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """The bytes of each word; for A and for B all ids, flat, and their number per word."""
        whole = [w if w[:1] in (" ", "\n") and w else " " + w for w in words]
        found = self.a.encode(whole, is_pretokenized=True, add_special_tokens=False)
        a_counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
        # The model puts a space in front of each text.
        pieces = self.b.encode([w if w[0] == "\n" else w[1:] for w in whole], num_threads=1)
        pieces = [p[1:] if w[0] == "\n" else p or [self.space] for w, p in zip(whole, pieces, strict=True)]
        b_counts = np.fromiter(map(len, pieces), np.int64, len(words))
        b_ids = np.array([i for p in pieces for i in p], np.int64)
        return [w.encode() for w in whole], (np.array(found.ids, np.int64), a_counts), (b_ids, b_counts)

    def wrong(self, spelled: list[bytes], a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Which words their tokens don't spell."""
        wrong = np.zeros(len(spelled), bool)
        for (ids, counts), names in ((a, self.a_bytes), (b, self.b_bytes)):
            if b"".join(map(names.__getitem__, ids.tolist())) != b"".join(spelled):
                bounds = offsets(counts)
                for i, word in enumerate(spelled):
                    wrong[i] |= b"".join(names[k] for k in ids[bounds[i] : bounds[i + 1]]) != word
        return wrong


class Aligner:
    """Aligns words and remembers them, up to a number of bytes."""

    def __init__(self, tokenizers: TwoTokenizers, remember: int = REMEMBERED_BYTES):
        self.tokenizers, self.remember = tokenizers, remember
        self.names = np.array([str(i) for i in range(max(len(tokenizers.a_bytes), len(tokenizers.b_bytes)))], object)
        self.digits = np.array([len(n) for n in self.names])
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[str] = []
        # Per word: tokens of A, tokens of B, groups, and 1 if its tokens don't spell it.
        self.counts = Growing(np.int64)
        self.pairs, self.starts, self.held = Growing(np.int64), Growing(np.int64), 0

    def places(self, words: list[str]) -> np.ndarray:
        """Where what is known of each word is kept."""
        if self.held > self.remember:
            self._forget()
        new = list(set(words).difference(self.index))
        for i in range(0, len(new), WORDS_AT_ONCE):
            self._add(new[i : i + WORDS_AT_ONCE])
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def _add(self, words: list[str]) -> None:
        spelled, a, b = self.tokenizers.encode(words)
        wrong = self.tokenizers.wrong(spelled, a, b)
        if wrong.any():
            a, b = ((ids[~np.repeat(wrong, counts)], np.where(wrong, 0, counts)) for ids, counts in (a, b))
        (a_ids, a_counts), (b_ids, b_counts) = a, b
        a_end, b_end = np.cumsum(self.tokenizers.a_size[a_ids]), np.cumsum(self.tokenizers.b_size[b_ids])
        last = last_of_group(a_end, b_end)
        ends = np.unique(last)
        n_groups = np.diff(np.searchsorted(ends, offsets(b_counts)))
        partner = np.searchsorted(a_end, b_end[ends])

        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words)), strict=True))
        self.groups += self._written(np.concatenate((a_ids, b_ids)), last, len(a_ids), a_counts + b_counts)
        self.starts.add(self.pairs.size + np.cumsum(n_groups) - n_groups)
        self.pairs.add(a_ids[partner] * len(self.tokenizers.b_bytes) + b_ids[ends])
        self.counts.add(np.stack((a_counts, b_counts, n_groups, wrong), axis=1).ravel())
        # Strings and their places in memory take about 250 bytes besides their characters.
        self.held += sum(map(len, spelled)) + sum(map(len, self.groups[-len(words) :])) + 250 * len(words)

    def _written(self, ids: np.ndarray, last: np.ndarray, n_a: int, counts: np.ndarray) -> list[str]:
        """The groups of each word as text: ids of A, a bar, ids of B, and a semicolon between groups."""
        side = 2 * last + (np.arange(len(ids)) >= n_a)
        order = np.argsort(side, kind="stable")
        ids, side = ids[order], side[order]
        following = np.diff(side, append=-1)
        marks = np.where(following == 0, ",", np.where(side % 2 == 0, "|", ";"))
        parts = np.empty(2 * len(ids), object)
        parts[::2], parts[1::2] = self.names[ids], marks
        text = "".join(parts.tolist())
        bounds = np.concatenate(([0], np.cumsum(self.digits[ids] + 1)))[offsets(counts)].tolist()
        return [text[i : j - 1] if j > i else "" for i, j in zip(bounds[:-1], bounds[1:], strict=True)]


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(TwoTokenizers(definition, model))


def split_words(text: str) -> list[str]:
    """A text as words for :class:`TwoTokenizers`. Runs of white space stay in one word."""
    text = " " + text
    if TWO_SPACES.search(text):
        return WORD_START.split(text)
    return text[1:].replace("\n", " \n").split(" ")


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """How the tokens of each text correspond, for a byte-level tokenizer (A) and a piece model (B).

    ``docs`` has ``doc_id`` and ``text``. The result has ``doc_id``, ``n_a``
    and ``n_b`` (tokens), ``n_groups``, ``groups`` (such as ``1,2|7;3|8,9``:
    ids of A, then of B, group by group) and ``pairs``: the ids ``a`` and ``b``
    of tokens that end together, with the number of times ``n`` in this text.

    Both encode the text with a space in front. Texts that are null or empty,
    or that the tokens of one side don't spell, have no tokens. Repeated rows
    stay and other columns go.
    """
    with open(byte_level_path, encoding="utf-8") as file:
        definition = json.dumps(json.load(file))
    with open(piece_path, "rb") as file:
        model = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, model)
        width = len(aligner.tokenizers.b_bytes)
        for batch, texts in text_chunks(batches):
            words = [split_words(t) if t else [] for t in texts]
            at, bounds = aligner.places([w for text in words for w in text]), offsets(map(len, words))
            counts = aligner.counts.values.reshape(-1, 4)[at]
            sums = np.diff(np.concatenate((np.zeros((1, 4), np.int64), np.cumsum(counts, axis=0)))[bounds], axis=0)
            good = sums[:, 3] == 0
            sums *= good[:, None]
            groups = [";".join(map(aligner.groups.__getitem__, at[i:j].tolist())) if ok else "" for i, j, ok in zip(bounds[:-1], bounds[1:], good, strict=True)]

            row = np.repeat(np.arange(len(texts)), np.diff(bounds))
            at, row, n_pairs = at[good[row]], row[good[row]], counts[good[row], 2]
            pairs = aligner.pairs.values[ragged(aligner.starts.values[at], n_pairs)]
            distinct, times = np.unique(np.repeat(row, n_pairs) << 40 | pairs, return_counts=True)
            a, b = np.divmod(distinct & ((1 << 40) - 1), width)
            items = pa.StructArray.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(times, pa.int32())], ["a", "b", "n"])
            starts = np.searchsorted(distinct >> 40, np.arange(len(texts) + 1))
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), items)
            columns = [batch.column("doc_id"), *(pa.array(sums[:, k]) for k in range(3)), pa.array(groups, pa.string()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs"])

    some = docs.select(F.col("doc_id").cast("long"), "text")
    return some.mapInArrow(align, "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<struct<a: int, b: int, n: int>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often tokens ``a`` and ``b`` end together in all texts, and whether no other ``a`` does so more often with ``b``."""
    pairs = kept(aligned.select(F.explode("pairs").alias("p")).groupBy("p.a", "p.b").agg(F.sum("p.n").alias("count")))
    highest = pairs.groupBy("b").agg(F.max("count").alias("highest"))
    return pairs.join(small(highest), "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens correspond in each document, and how usual its pairs of tokens are in the corpus."""
    docs = read_table(spark, data_dir, "documents")
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = kept(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "pairs", F.monotonically_increasing_id().alias("row")))
    counts = small(kept(pair_counts(rows)), MANY_PAIRS)
    links = rows.select("row", F.explode("pairs").alias("p")).select("row", "p.*").join(counts, ["a", "b"])
    usual = links.groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    found = rows.drop("pairs").join(usual, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
