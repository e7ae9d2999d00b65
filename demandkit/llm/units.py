"""Encoding whole texts by way of their distinct units.

The split pattern of byte-level BPE never joins a character with white space
after it.  So a text may be cut before each run of white space, each unit (white
space and what follows it) be encoded by itself, and the ids be put end to end:
the result is the same as for the whole text.  Corpora repeat most units, so a
worker encodes each distinct one once and looks up the rest.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from demandkit.llm.words import IS_SPACE, hash_spans, text_bytes

# Distinct units that a worker remembers before it starts afresh (about 100 bytes each).
CACHE_UNITS = 1_000_000


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each offset is white space outside ASCII; such a run isn't cut."""
    a, b, c = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    two = (b == 0xC2) & ((a == 0x85) | (a == 0xA0))
    general = (c == 0xE2) & (b == 0x80) & ((a <= 0x8A) | (a == 0xA8) | (a == 0xA9) | (a == 0xAF))
    return two | general | ((c == 0xE2) & (b == 0x81) & (a == 0x9F)) | ((c == 0xE1) & (b == 0x9A) & (a == 0x80)) \
        | ((c == 0xE3) & (b == 0x80) & (a == 0x80))


def cut_units(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where units start; each text that isn't empty starts one."""
    space = IS_SPACE[data]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    at = np.flatnonzero(begins)
    at = at[~_after_wide_space(data, at)]
    return np.union1d(at, texts[:-1][np.diff(texts) > 0])


class UnitEncoder:
    """Ids of texts through a memory of distinct units.

    ``encode`` gets a list of distinct units as bytes and returns their ids end to
    end with the number of ids of each.  Units are known by a 64-bit hash.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, units: list[bytes]) -> None:
        ids, size = self.encode(units)
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        order = np.argsort(np.concatenate([self.keys, keys]), kind="stable")
        self.keys = np.concatenate([self.keys, keys])[order]
        self.at = np.concatenate([self.at, at])[order]
        self.size = np.concatenate([self.size, size])[order]

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the offset of each text's first id (one more entry)."""
        data, texts = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        start = cut_units(data, texts)
        end = np.append(start[1:], len(data))
        distinct, first, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        if len(self.keys) > CACHE_UNITS:
            self.clear()
        found = np.searchsorted(self.keys, distinct)
        known = found < len(self.keys)
        known[known] = self.keys[found[known]] == distinct[known]
        if not known.all():
            new, whole = first[~known], data.tobytes()
            self._learn(distinct[~known], [whole[a:b] for a, b in zip(start[new].tolist(), end[new].tolist())])
            found = np.searchsorted(self.keys, distinct)
        at, size = self.at[found][which], self.size[found][which]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(at - ends + size, size) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(start, texts)]
