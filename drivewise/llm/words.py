"""Words of whole texts inside Arrow tasks, and tables that cache work per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Code points that end a word: space and the control characters 9 to 13.
SEPARATORS = " \t\n\x0b\x0c\r"


def utf8(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The column's texts as UTF-8 bytes, a null as an empty text.

    ``bytes.split()`` then cuts words at exactly the characters in
    `SEPARATORS`, and ``bytes.lower()`` changes the letters A to Z only.
    """
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


class PerWord(dict):
    """Word -> value, made once per word.

    ``make`` gets a list of new words and returns their values.  At `limit`
    entries the table starts afresh, so a task's memory doesn't grow with the
    vocabulary; values depend on the word alone, so nothing else changes.
    """

    def __init__(self, make: Callable[[list[bytes]], Iterable], limit: int = 1_000_000):
        super().__init__()
        self.make, self.limit = make, limit

    def learn(self, words: list[bytes]) -> None:
        """Make the values that `words` lack; afterwards all can be looked up."""
        new = [x for x in set(words) if x not in self]
        if not new:
            return
        if len(self) + len(new) > self.limit and self:
            self.clear()
            new = list(set(words))
        self.update(zip(new, self.make(new), strict=True))

    def values_of(self, words: list[bytes]) -> list:
        self.learn(words)
        return list(map(self.__getitem__, words))


class WordTable(dict):
    """Word -> value, made when a word is first looked up; like `PerWord`, but one word at a time."""

    def __init__(self, make: Callable[[bytes], object], limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, word: bytes) -> object:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.make(word)
        return value

    def values_of(self, words: list[bytes]) -> list:
        return list(map(self.__getitem__, words))


def word_hashes(limit: int = 1_000_000) -> WordTable:
    """A table of 64-bit word hashes that agree on every executor."""
    return WordTable(xxhash.xxh64_intdigest, limit)


def shingles(words: list[bytes], table: WordTable, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of each run of `size` words.

    Fewer words give one hash of the whole sequence; no words give none.
    """
    if not words:
        return np.empty(0, np.uint64)
    h = np.array(table.values_of(words), np.uint64)
    return distinct(runs(h, min(size, len(h))))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for 64-bit hashes a plain sort is several times as fast as ``np.unique``."""
    found = np.sort(values)
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def runs(h: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` neighbouring word hashes, in order."""
    n = len(h) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = (out ^ h[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out
