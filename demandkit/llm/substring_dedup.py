"""Removing word sequences that occur elsewhere, by compressed FM-indexes.

Each shard's words lie in an FM-index: the Burrows-Wheeler transform in a wavelet matrix
of packed bits.  The shard's documents stream through it backwards.  A step narrows the
range of suffixes that start with the words read so far; if too few are left, the last
words are let go until enough match again.  The lengths matched are the matching
statistics, and every window as long as the threshold is reported.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.repeats import Windows, covered_items, marked, with_lists
from demandkit.llm.tables import keyed, map_texts, read
from demandkit.llm.words import split_words, word_hashes

WINDOW = 35
ANCHOR = 16


class WaveletMatrix:
    """Ranks of symbols in a sequence, one packed bit row per binary digit."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.digits = max(1, int(n_symbols - 1).bit_length())
        self.rows, self.zeros = [], []
        for digit in reversed(range(self.digits)):
            ones = (symbols >> digit & 1).astype(np.uint8)
            packed = np.packbits(np.concatenate([ones, np.zeros(64 + -len(ones) % 64, np.uint8)]), bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.rows.append((packed, before))
            self.zeros.append(len(ones) - int(ones.sum()))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        every = np.arange(n_symbols)
        self.base = self.descend(every, np.zeros(n_symbols, np.int64))

    def descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for k, (packed, before) in enumerate(self.rows):
            word, bit = place >> 6, (place & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            place = np.where(symbol >> (self.digits - 1 - k) & 1, self.zeros[k] + ones, place - ones)
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        return self.descend(symbol, place) - self.base[symbol]


class FmIndex:
    """Backward search for sequences that occur at least twice, up to ``depth`` symbols.

    ``weight`` tells how many places each symbol's suffix stands for.  Symbol 0 only
    separates segments.
    """

    def __init__(self, text: np.ndarray, weight: np.ndarray, depth: int):
        self.depth, n = depth, len(text)
        n_symbols = int(text.max()) + 1
        # Ranks of the next 1, 2, 4, ... symbols; the last one gives the suffix order.
        ranks, size = [text], 1
        while size < depth:
            ahead = np.append(ranks[-1][size:], np.zeros(min(size, n), np.int64))
            ranks.append(np.unique(ranks[-1] * (n + 1) + ahead, return_inverse=True)[1] + 1)
            size *= 2
        order = np.argsort(ranks[-1], kind="stable")
        self.wavelet = WaveletMatrix(text[order - 1], n_symbols)
        self.start = np.append(0, np.cumsum(np.bincount(text, minlength=n_symbols)))
        self.weight = np.append(0, np.cumsum(weight[order]))
        # Common prefixes of neighbours, from the longest power of two down, at most ``depth``.
        common = np.zeros(n - 1, np.int64)
        a, b = order[:-1], order[1:]
        for k in reversed(range(len(ranks))):
            x, y = np.minimum(a + common, n - 1), np.minimum(b + common, n - 1)
            common += np.where((ranks[k][x] == ranks[k][y]) & (np.maximum(a, b) + common < n), 1 << k, 0)
        self.common = np.concatenate([[0], np.minimum(common, depth), [0]])
        # For every boundary, the nearest ones to both sides with a shorter common prefix.
        places = np.arange(n + 1)
        self.left, self.right = np.zeros(n + 1, np.int64), np.full(n + 1, n)
        for length in range(1, depth + 1):
            own = self.common == length
            if own.any():
                shorter = self.common < length
                self.left[own] = np.maximum.accumulate(np.where(shorter, places, 0))[own]
                self.right[own] = np.minimum.accumulate(np.where(shorter, places, n)[::-1])[::-1][own]

    def matches(self, segments: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        """For each symbol of the segments, how many symbols from it on occur at least twice (at most ``depth``)."""
        out = np.zeros(len(segments), np.int64)
        at = begin + length - 1
        low, high, size = np.zeros(len(at), np.int64), np.full(len(at), len(self.common) - 1), np.zeros(len(at), np.int64)
        live = np.flatnonzero(length > 0)
        while len(live):
            lo, hi, depth = low[live], high[live], size[live]
            # The next longer range, and how many symbols its suffixes share.
            longer = np.maximum(self.common[lo], self.common[hi])
            edge = np.where(self.common[lo] >= self.common[hi], lo, hi)
            # At full depth the last word goes first; that may widen the range.
            full = depth == self.depth
            widen = full & (longer == depth - 1)
            lo, hi = np.where(widen, self.left[edge], lo), np.where(widen, self.right[edge], hi)
            depth = depth - full
            symbol = segments[at[live]]
            new_lo = self.start[symbol] + self.wavelet.rank(symbol, lo)
            new_hi = self.start[symbol] + self.wavelet.rank(symbol, hi)
            enough = self.weight[new_hi] - self.weight[new_lo] >= 2
            # Too few: let the last words go, as many as it takes to widen the range.
            longer = np.maximum(self.common[lo], self.common[hi])
            edge = np.where(self.common[lo] >= self.common[hi], lo, hi)
            stuck = ~enough & (depth == 0)
            low[live] = np.where(enough, new_lo, np.where(stuck, lo, self.left[edge]))
            high[live] = np.where(enough, new_hi, np.where(stuck, hi, self.right[edge]))
            size[live] = np.where(enough, depth + 1, np.where(stuck, 0, longer))
            moved = live[enough | stuck]
            out[at[moved]] = size[moved]
            at[moved] -= 1
            live = live[at[live] >= begin[live]]
        return out


def repeated_windows(rows: pa.Table) -> np.ndarray:
    """Marks of a shard's windows that start at two places at least."""
    body = rows["body"].combine_chunks()
    sizes = np.diff(np.frombuffer(body.buffers()[1], np.int32)[body.offset:body.offset + len(body) + 1]) // 8
    words = np.frombuffer(b"".join(body.to_pylist()), np.uint64)
    distinct, symbol = np.unique(words, return_inverse=True)
    owner = np.repeat(np.arange(len(body)), sizes)
    begin = np.cumsum(sizes) - sizes + np.arange(len(body))
    text = np.zeros(len(words) + len(body), np.int64)
    text[np.arange(len(words)) + owner] = symbol + 1
    weight = np.repeat(rows["copies"].to_numpy(), sizes + 1)
    # Only places where a window of the segment starts stand for windows of their own.
    segment = np.repeat(np.arange(len(body)), sizes + 1)
    found = FmIndex(text, weight, WINDOW).matches(text, begin, sizes)
    inner = np.arange(len(text)) - begin[segment]
    hit = np.flatnonzero((found >= WINDOW) & (inner < rows["n"].to_numpy()[segment]))
    marks = np.zeros(len(body), np.int64)
    np.bitwise_or.at(marks, segment[hit], np.int64(1) << inner[hit])
    return marks


def _items(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(column)
    return word_hashes(words), words.first


def _cut(column: pa.Array, text: np.ndarray, at: np.ndarray, n: np.ndarray) -> list[bytes]:
    hashes, first = _items(column)
    whole, start = hashes.tobytes(), first[text] + at
    return [whole[a:b] for a, b in zip((8 * start).tolist(), (8 * (start + n + WINDOW - 1)).tolist())]


WORD_WINDOWS = Windows(WINDOW, ANCHOR, _items)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining words, joined by single spaces), ``n_words`` and ``n_removed``.

    A word goes if it lies in ``WINDOW`` consecutive words of its document that also start
    at any other place, in the same document or another; no copy is spared.  Windows are
    judged on the input.  A null text has no words.  Words are compared by 64-bit hashes.
    """
    docs = keyed(docs.select(F.col("doc_id").cast("long"), "text"))
    places = marked(docs, WORD_WINDOWS, _cut, repeated_windows, F.col("marks"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"))
        kept = ~covered_items(batch, words.first, WINDOW)
        # Keep the words' bytes and one space after each; the last space of a text is cut off.
        sizes = np.where(kept, words.end - words.start + 1, 0)
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        source = np.repeat(words.start - ends + sizes, sizes) + np.arange(total)
        out = np.append(words.data, np.uint8(32))[source]
        out[ends[kept] - 1] = 32
        whole, at = out.tobytes(), np.append(0, ends)[words.first].tolist()
        removed = np.diff(np.append(0, np.cumsum(~kept))[words.first])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([whole[a:max(a, b - 1)] for a, b in zip(at, at[1:])], pa.binary()),
             pa.array(words.counts()), pa.array(removed)], ["doc_id", "kept", "n_words", "n_removed"])

    return map_texts(with_lists(docs, places, ["at", "marks"]), work,
                     "doc_id long, kept binary, n_words long, n_removed long")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated word sequences from all documents and return a digest of what remains."""
    return remove_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
