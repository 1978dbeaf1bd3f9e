"""SentencePiece encoding and decoding by suffix-array matching.

The words of a batch are laid end to end and indexed by a suffix array. A
binary search finds the range of suffixes that start with each piece of the
vocabulary, which gives every place where the piece could be used: an edge
from its first to its last character. The edges are sorted by position and
relaxed from left to right. For a byte-pair vocabulary the right path is not
the one of best total score but the only one on which no two neighbouring
pieces would have been merged differently, so an edge is relaxed if it agrees
with the last piece before it. The ids equal those of the SentencePiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickwatch.llm.tables import read_table
from tickwatch.llm.tokens import TextEncoder, tokenizer_file
from tickwatch.llm.words import offsets, ragged, text_chunks

SPACE = "▁"  # the character that stands for a space in pieces
NEVER = np.int64(1 << 40)
# A word takes its leading spaces along; line ends belong to no piece.
WORDS = re.compile(r" *[^ \n]+| +|\n")
WINDOW_CHARS = 100_000  # text indexed at once
REMEMBERED_BYTES = 75_000_000  # words and their ids, per worker


@dataclass
class PieceTable:
    """A byte-pair vocabulary as arrays. ``rank`` is the order in which merges apply."""

    pieces: list[str]
    rank: np.ndarray  # of the merge that makes a piece; -1 for single characters
    left: np.ndarray  # the two pieces that merge into it
    right: np.ndarray
    pairs: np.ndarray  # sorted left * n + right of every possible merge
    pair_rank: np.ndarray
    byte_ids: np.ndarray  # id of the piece for each of the 256 bytes
    alphabet: np.ndarray  # sorted code points that pieces use
    usable: np.ndarray  # ids of pieces that encoding can give
    widest: int

    def agree(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether encoding the text of piece x and piece y gives just these two.

        Both pieces are taken apart again, latest merge first. If the parts on
        either side of the border could merge before one of them is used up,
        that merge would have come first.
        """
        n, fine = len(self.pieces), np.ones(len(x), bool)
        x_used, y_used = np.full(len(x), NEVER), np.full(len(x), NEVER)
        at = np.arange(len(x))
        while len(at):
            key = x * n + y
            i = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.where(self.pairs[i] == key, self.pair_rank[i], NEVER)
            crossed = (rank < x_used) & (rank <= y_used) & (rank < NEVER)
            fine[at[crossed]] = False
            x_rank, y_rank = self.rank[x], self.rank[y]
            go = ~crossed & ((x_rank >= 0) | (y_rank >= 0))
            undo_y = y_rank >= x_rank
            x_used, y_used = np.where(undo_y, x_used, x_rank)[go], np.where(undo_y, y_rank, y_used)[go]
            x, y = np.where(undo_y, x, self.right[x])[go], np.where(undo_y, self.left[y], y)[go]
            at = at[go]
        return fine


def piece_table(model: bytes) -> PieceTable:
    """Read a byte-pair model with byte fallback, as SentencePiece stores it."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_proto=model)
    n = sp.get_piece_size()
    pieces = [sp.id_to_piece(i) for i in range(n)]
    special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i) for i in range(n)]
    ids = {p: i for i, p in enumerate(pieces) if not special[i]}
    if any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in ids):
        raise ValueError("the vocabulary has pieces that reach across words")
    order = {s: r for r, s in enumerate(sorted({sp.get_score(i) for i in ids.values()}, reverse=True))}
    merge_rank = {p: order[sp.get_score(i)] for p, i in ids.items()}
    rank, left, right = np.full(n, -1, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    usable, pairs = [], {}
    for piece, i in ids.items():
        parts, split = list(piece), None
        while len(parts) > 1:
            options = [(merge_rank[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ids]
            if not options:
                break
            k = min(options)[1]
            split = parts[k : k + 2]
            parts[k : k + 2] = ["".join(split)]
        if len(parts) == 1:
            usable.append(i)
            if split:
                rank[i], left[i], right[i] = merge_rank[piece], ids.get(split[0], 0), ids.get(split[1], 0)
        for k in range(1, len(piece)):
            if piece[:k] in ids and piece[k:] in ids:
                pairs[ids[piece[:k]] * n + ids[piece[k:]]] = merge_rank[piece]
    keys = np.array(sorted(pairs), np.int64)
    return PieceTable(
        pieces=pieces, rank=rank, left=left, right=right, pairs=keys,
        pair_rank=np.array([pairs[k] for k in keys.tolist()], np.int64),
        byte_ids=np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]),
        alphabet=np.array(sorted({ord(c) for p in ids for c in p})),
        usable=np.array(usable), widest=max(map(len, ids)),
    )


class PieceEncoder:
    """Encodes distinct words (leading spaces included) with a piece table."""

    def __init__(self, table: PieceTable):
        self.table = table
        names = [table.pieces[i] for i in table.usable]
        codes, lengths = self._codes("".join(names)), np.fromiter(map(len, names), np.int64)
        first = self._windows(codes, offsets(lengths)[:-1], lengths)
        self.lengths, self.low = lengths, first.view(f"S{2 * table.widest}").ravel()
        high = np.where(np.arange(2 * table.widest) < 2 * lengths[:, None], first, 255).astype(np.uint8)
        self.high = high.view(f"S{2 * table.widest}").ravel()
        self.known = np.full(1 << 20, -1, np.int64)  # answers of agree(), found by a hash of the pair
        self.answer = np.zeros(1 << 20, bool)

    def _codes(self, text: str) -> np.ndarray:
        """Two bytes from 1 to 254 per character, in the order of the alphabet; 254, 254 if it isn't in it."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        i = np.minimum(np.searchsorted(self.table.alphabet, points), len(self.table.alphabet) - 1)
        i = np.where(self.table.alphabet[i] == points, i, 253 * 254 + 253)
        return np.stack((i // 254 + 1, i % 254 + 1), axis=1).astype(np.uint8)

    def _windows(self, codes: np.ndarray, starts: np.ndarray, left: np.ndarray) -> np.ndarray:
        """What follows each start, up to the longest piece or the end of the word."""
        w = self.table.widest
        padded = np.concatenate((codes, np.zeros((w, 2), np.uint8))).ravel()
        out = np.lib.stride_tricks.sliding_window_view(padded, 2 * w)[2 * starts]
        return np.where(np.arange(2 * w) < 2 * left[:, None], out, 0).astype(np.uint8)

    def _agree(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        key = x * len(self.table.pieces) + y
        slot = (key * 0x9E3779B1 >> 12) & (len(self.known) - 1)
        out, new = self.answer[slot], self.known[slot] != key
        if new.any():
            fresh = np.unique(key[new])
            answers = self.table.agree(*np.divmod(fresh, len(self.table.pieces)))
            out[new] = answers[np.searchsorted(fresh, key[new])]
            self.known[slot[new]], self.answer[slot[new]] = key[new], out[new]
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, flat, and the number of ids of each."""
        ids, counts, start, size = [], [], 0, 0
        for i, word in enumerate(words):
            size += len(word)
            if size > WINDOW_CHARS or i == len(words) - 1:
                found = self._encode(words[start : i + 1])
                ids.append(found[0])
                counts.append(found[1])
                start, size = i + 1, 0
        return np.concatenate(ids), np.concatenate(counts)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = "".join(words).replace(" ", SPACE)
        bounds = offsets(map(len, words))
        lengths, n = np.diff(bounds), len(text)
        inside = np.arange(n) - np.repeat(bounds[:-1], lengths)  # position of each character in its word
        codes = self._codes(text)

        suffixes = self._windows(codes, np.arange(n), np.repeat(lengths, lengths) - inside).view(f"S{2 * self.table.widest}").ravel()
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.low), np.searchsorted(suffixes, self.high, "right")
        start = order[ragged(low, high - low)]
        piece, length = np.repeat(self.table.usable, high - low), np.repeat(self.lengths, high - low)
        other = np.flatnonzero((codes == 254).all(axis=1))  # characters that no piece has
        start, piece = np.concatenate((start, other)), np.concatenate((piece, np.zeros(len(other), np.int64)))
        end = start + np.concatenate((length, np.ones(len(other), np.int64)))

        # Words advance together: an edge is relaxed once all that end before it are.
        reach = inside[end - 1]
        by_reach = np.argsort(reach, kind="stable")
        start, piece, end = start[by_reach], piece[by_reach], end[by_reach]
        steps = np.concatenate(([0], np.cumsum(np.bincount(reach))))
        last, before, first = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64), inside[start] == 0
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            s, p = start[a:b], piece[a:b]
            good = first[a:b] | self._agree(last[s], p)
            e = end[a:b][good]
            last[e], before[e] = p[good], s[good]

        used, at, word_start = np.zeros(n + 1, bool), bounds[1:][lengths > 0], bounds[:-1][lengths > 0]
        while len(at):
            used[at] = True
            at = before[at]
            more = at > word_start
            at, word_start = at[more], word_start[more]
        ends = np.flatnonzero(used)
        ids, counts = last[ends], np.diff(np.searchsorted(ends, bounds, "right"))
        if len(other):
            ids, counts = self._with_bytes(text, ends, ids, counts)
        return ids, counts

    def _with_bytes(self, text: str, ends: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters that no piece has as the bytes of their UTF-8 form."""
        odd = np.flatnonzero(ids == 0)
        spelled = [text[ends[i] - 1].encode("utf-8", "surrogatepass") for i in odd]
        size = np.ones(len(ids), np.int64)
        size[odd] = [len(b) for b in spelled]
        out = np.repeat(ids, size)
        out[np.repeat(ids == 0, size)] = self.table.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        total = np.concatenate(([0], np.cumsum(size)))[np.concatenate(([0], np.cumsum(counts)))]
        return out, np.diff(total)


@lru_cache(maxsize=2)
def _encoder(table_key: int, holder: Holder) -> TextEncoder:
    return TextEncoder(PieceEncoder(holder.table).encode_words, limit=REMEMBERED_BYTES)


class Holder:
    """Carries a piece table into tasks; equal keys share one encoder per Python worker."""

    def __init__(self, table: PieceTable, key: int):
        self.table, self.key = table, key

    def __hash__(self) -> int:
        return self.key

    def __eq__(self, other) -> bool:
        return self.key == other.key

    def encoder(self) -> TextEncoder:
        return _encoder(self.key, self)


@lru_cache(maxsize=4)
def load_pieces(path: str) -> Holder:
    """The piece table of a model file on the driver."""
    import zlib

    with open(path, "rb") as file:
        model = file.read()
    return Holder(piece_table(model), zlib.crc32(model))


def split_words(text: str) -> list[str]:
    return WORDS.findall(" " + text.replace(SPACE, " ")) if text else []


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``ids`` (piece ids of the whole text) and ``n_tokens``.

    A null or empty text has no ids. Repeated rows stay, other columns go.
    """
    holder = load_pieces(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = holder.encoder()
        for batch, texts in text_chunks(batches, "text"):
            ids, counts = encoder.encode([split_words(t) for t in texts])
            lists = pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(counts, pa.int64())], ["doc_id", "ids", "n_tokens"])

    some = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    return some.mapInArrow(encode, "doc_id long, ids array<int>, n_tokens long")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Rows of :func:`encode_pieces` with ``text``, the text that their ids spell.

    Encoding keeps every character, so this is the original text, except that
    the character that stands for a space comes back as a space. Null ids give
    an empty text.
    """
    holder = load_pieces(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = holder.table
        spelling = [p.replace(SPACE, " ").encode("utf-8") for p in table.pieces]
        for value, i in enumerate(table.byte_ids.tolist()):
            spelling[i] = bytes([value])
        for batch in batches:
            texts = [
                b"".join(map(spelling.__getitem__, ids.values.to_numpy()[:].tolist())).decode("utf-8", "replace")[1:] if ids.is_valid else ""
                for ids in batch.column("ids")
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.select("doc_id", "ids", "n_tokens").mapInArrow(decode, "doc_id long, ids array<int>, n_tokens long, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: ids, their number and the text they spell."""
    path = tokenizer_file("piece_bpe_32k.model")
    return decode_pieces(encode_pieces(read_table(spark, data_dir, "documents"), path), path)
