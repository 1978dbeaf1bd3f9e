"""Token ids of whole texts, encoded once per distinct word of a task.

Tokenizers that never join characters across white space encode a text as the
concatenation of its words' ids, so each task encodes a word when it first
meets it and assembles the texts with numpy.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwatch.llm.words import offsets, ragged

WORDS_AT_ONCE = 20_000
REMEMBERED_BYTES = 150_000_000
ENTRY_BYTES = 150  # what a word takes in memory besides its characters and ids
# Latin letters followed by common punctuation, which tokenizers with word ends encode apart.
MARKS = ".,;:!?%$&*#"
LETTERS = "".join(chr(c) for c in range(0x100) if chr(c).isalpha() and chr(c) not in "ªµº")
PLAIN_WORD = f"^[{LETTERS}]+$"


class Growing:
    """An array that is seldom copied when values are added at its end."""

    def __init__(self, dtype):
        self.values, self.size = np.empty(1 << 16, dtype), 0

    def add(self, new: np.ndarray) -> None:
        end = self.size + len(new)
        if end > len(self.values):
            self.values = np.concatenate((self.values[: self.size], np.empty(2 * end - self.size, self.values.dtype)))
        self.values[self.size : end] = new
        self.size = end


class TextEncoder:
    """Encodes lists of words; remembers each word's ids until they take ``limit`` bytes.

    ``encode_words`` takes distinct words and returns their ids, flat, and the
    number of ids of each.
    """

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = REMEMBERED_BYTES):
        self.encode_words, self.limit = encode_words, limit
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.starts, self.counts, self.held = Growing(np.int32), Growing(np.int64), Growing(np.int32), 0

    def _places(self, words: list[str]) -> np.ndarray:
        """Where the ids of each word are kept."""
        if self.held > self.limit:
            self._forget()
        if new := [w for w in dict.fromkeys(words) if w not in self.index]:
            ids, counts = self.encode_words(new)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
            self.starts.add(self.ids.size + np.cumsum(counts) - counts)
            self.ids.add(ids)
            self.counts.add(counts)
            self.held += sum(map(sys.getsizeof, new)) + ENTRY_BYTES * len(new) + 4 * len(ids)
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, flat, and the number of ids of each text."""
        return self._ids(self._places([w for text in texts for w in text]), offsets(map(len, texts)))

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode`, for texts whose words :func:`column_words` tells apart."""
        words, at, bounds = column_words(texts)
        return self._ids(self._places(words)[at], bounds)

    def column_lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        words, at, bounds = column_words(texts)
        at = self._places(words)[at]  # first, as new words may move the counts
        return self._sums(self.counts.values[at], bounds)

    def _ids(self, at: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.counts.values[at]
        return self.ids.values[ragged(self.starts.values[at], counts)], self._sums(counts, bounds)

    @staticmethod
    def _sums(counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(counts)))[bounds])


def column_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of a column, the number of each word of the texts among them, and where each text starts.

    Words end at spaces and line ends; other white space stays in them. Null counts as empty.
    """
    lists = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
    words = lists.flatten().dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def word_encoder(definition: str, remember: int = REMEMBERED_BYTES) -> TextEncoder:
    """Encoder for a tokenizer of the ``tokenizers`` library, given its JSON definition.

    It must drop white space and split there, and between letters and
    punctuation, as tokenizers with word ends do. New words are first looked up
    by these parts, which are far fewer. Words and parts may take ``remember``
    bytes each; with more of them fewer are encoded again.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"

    def encode_some(words: list[str], joined: bool) -> tuple[np.ndarray, np.ndarray]:
        text = " ".join(words) if joined else words
        found = tokenizer.encode(text, is_pretokenized=not joined, add_special_tokens=False)
        return np.array(found.ids, np.int32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Words of letters alone are encoded faster as one text, in which each of them is a word again.
        plain = np.fromiter(map(str.isalpha, words), bool, len(words))
        order, ids, counts = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain))), [], []
        for joined, places in ((True, np.flatnonzero(plain)), (False, np.flatnonzero(~plain))):
            for i in range(0, len(places), WORDS_AT_ONCE):
                some = [words[k] for k in places[i : i + WORDS_AT_ONCE].tolist()]
                found = encode_some(some, joined)
                if len(found[1]) != len(some):
                    found = encode_some(some, False)
                ids.append(found[0])
                counts.append(found[1])
        ids, counts = np.concatenate(ids), np.concatenate(counts)
        starts = (np.cumsum(counts) - counts)[np.argsort(order)]
        counts = counts[np.argsort(order)]
        return ids[ragged(starts, counts)], counts

    parts = TextEncoder(encode_words, limit=remember)

    def encode_by_parts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as their letters and the marks behind them; other words stay whole."""
        whole = pa.array(words, pa.string())
        letters = pc.utf8_rtrim(whole, MARKS)
        plain = pc.match_substring_regex(letters, PLAIN_WORD)
        first = pc.if_else(plain, pc.utf8_lower(letters) if lowers else letters, whole)
        second = pc.if_else(plain, pc.utf8_ltrim(whole, LETTERS), "")
        both = pa.concat_arrays([first, second]).dictionary_encode()
        at = parts._places(both.dictionary.to_pylist())[both.indices.to_numpy()]
        return parts._ids(at.reshape(2, -1).T.ravel(), np.arange(0, 2 * len(words) + 1, 2))

    return TextEncoder(encode_by_parts, limit=remember)
