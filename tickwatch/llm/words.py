"""Words of whole texts as numbers, for operators that work on numpy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_CHARS = 1_000_000


class WordCache(dict):
    """Maps a word to a number that is computed once for each distinct word.

    Corpora repeat their words, so a lookup replaces most of the work. The
    cache is emptied when it holds ``limit`` words, which bounds its memory.
    """

    def __init__(self, value: Callable, dtype=np.int64, limit: int = 400_000):
        super().__init__()
        self.value, self.dtype, self.limit = value, dtype, limit

    def __missing__(self, word):
        self[word] = value = self.value(word)
        return value

    def numbers(self, words: list) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), self.dtype, len(words))


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", chars: int = CHUNK_CHARS
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The slices of :func:`column_chunks` and their texts. A null text counts as empty."""
    for batch in column_chunks(batches, column, chars):
        yield batch, [t or "" for t in batch.column(column).to_pylist()]


def column_chunks(batches: Iterable[pa.RecordBatch], column: str = "text", chars: int = CHUNK_CHARS) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``chars`` characters of text each. One longer text makes a slice of its own."""
    for batch in batches:
        texts = batch.column(column)
        ends = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = done = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(ends, done + chars, "right")))
            yield batch.slice(start, end - start)
            start, done = end, ends[end - 1]


def offsets(lengths: Iterable[int]) -> np.ndarray:
    """Start of each run in a flat array, and the total length at the end."""
    return np.concatenate(([0], np.cumsum(np.fromiter(lengths, np.int64))))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs ``starts[i] .. starts[i] + lengths[i]``, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser constants of splitmix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
