"""Words, hashes and shingles of whole batches of text as flat arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  The functions take an Arrow string column and work
on its data buffer at once, so no Python object is made per document or word.
A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_U64 = np.uint64
_MIX1, _MIX2 = _U64(0xBF58476D1CE4E5B9), _U64(0x94D049BB133111EB)
_STEP = _U64(0x9E3779B97F4A7C15)

# 1 for the six bytes that separate words.
IS_SPACE = np.zeros(256, np.bool_)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# 1 for every ASCII byte but letters and digits: with these as separators, words lose their punctuation.
IS_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection, so no collisions)."""
    x = x ^ (x >> _U64(30))
    x *= _MIX1
    x ^= x >> _U64(27)
    x *= _MIX2
    x ^= x >> _U64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts (one more entry than texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Every word of a batch: byte span, and per text the range of its words."""

    data: np.ndarray    # bytes of all texts
    texts: np.ndarray   # byte offset of each text, one more entry than texts
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    first: np.ndarray   # index of each text's first word, one more entry than texts

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def split_words(column: pa.Array, lower: bool = False, separators: np.ndarray = IS_SPACE) -> Words:
    """Find all words; ``lower`` folds A-Z to a-z first."""
    data, texts = text_bytes(column)
    if lower and len(data):
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    # A text's edge also ends a word: texts lie end to end without a separator.
    edges = texts[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, texts, start, end, np.searchsorted(start, texts))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    at = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = end - start
    keep = (_U64(1) << (_U64(8) * np.arange(8, dtype=_U64))) - _U64(1)
    out = np.zeros(len(start), _U64)
    live, done = None, 0
    while True:
        s = start if live is None else start[live]
        left = (length if live is None else length[live]) - done
        block = at[s + done]
        short = left < 8
        block[short] &= keep[left[short]]
        if live is None:
            out = mix(block + _STEP * length.astype(_U64))
        else:
            out[live] = mix(out[live] * _MIX1 + block + _STEP)
        done += 8
        live = np.flatnonzero(length > done) if live is None else live[left > 8]
        if not len(live):
            return out


def word_hashes(words: Words) -> np.ndarray:
    return hash_spans(words.data, words.start, words.end)


def gram_hashes(items: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each size, a hash of every run of so many consecutive items.

    Runs of 1, 2, 4, ... items are hashed once and joined to the sizes asked for.  Runs
    may cross texts; the caller leaves those out.
    """

    def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = a[:max(0, len(b))] * _STEP
        out ^= out >> _U64(32)
        out += b[:len(out)]
        out *= _MIX1
        return out

    out: list[np.ndarray | None] = [None] * len(sizes)
    done, power, run = [0] * len(sizes), 1, items
    while power <= max(sizes):
        for k, size in enumerate(sizes):
            if size & power:
                out[k] = run if out[k] is None else joined(out[k], run[done[k]:])
                done[k] += power
        run, power = joined(run, run[power:]), 2 * power
    return [mix(x) for x in out]


class WordMemory:
    """Rows of numbers for words, worked out once for each distinct word that a worker meets.

    ``describe`` gets a list of words as bytes and returns one row per word.  After
    ``limit`` words the memory starts afresh.
    """

    def __init__(self, describe: Callable[[list[bytes]], np.ndarray], limit: int = 1_000_000):
        self.describe, self.limit = describe, limit
        self.keys, self.rows = np.zeros(0, _U64), None

    def __call__(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the distinct words, and for each word the number of its row."""
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self.keys, self.rows = np.zeros(0, _U64), None
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        if new.any() or self.rows is None:
            whole, at = words.data.tobytes(), first[new]
            rows = self.describe([whole[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist())])
            keys = np.concatenate([self.keys, distinct[new]])
            order = np.argsort(keys, kind="stable")
            self.keys = keys[order]
            self.rows = (rows if self.rows is None else np.concatenate([self.rows, rows]))[order]
        return self.rows[np.searchsorted(self.keys, distinct)], which
