"""Byte-level BPE encoding and decoding from a table of merge ranks.

Distinct words are encoded together: their bytes lie in one flat array, and each
step of the fold merges, in every word at once, the neighbours whose joined bytes
have that word's lowest rank, until no joined pair has a rank.  Decoding looks up
the bytes of each id and puts them end to end.

The rank table is a small vocabulary file; its rows travel with the task.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from demandkit.llm.tables import map_texts, read
from demandkit.llm.units import UnitEncoder

# How the public rank files split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_RANK = np.int64(1 << 40)


def read_ranks(path: str) -> bytes:
    """Content of a rank file: per line a token in base 64 and its rank."""
    with open(path, "rb") as f:
        return f.read()


class ByteBpe:
    """Encoder and decoder for one rank table."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        pairs = [line.split() for line in ranks.splitlines() if line.strip()]
        rank = {base64.b64decode(token): int(number) for token, number in pairs}
        self.pattern = regex.compile(pattern)
        self.byte_id = np.array([rank[bytes([b])] for b in range(256)], np.int64)
        # Every way to join two tokens to a third: key left << 32 | right, value the joined rank.
        joins = {rank[t[:k]] << 32 | rank[t[k:]]: r for t, r in rank.items()
                 for k in range(1, len(t)) if t[:k] in rank and t[k:] in rank}
        self.join_key = np.fromiter(sorted(joins), np.int64, len(joins))
        self.join_rank = np.fromiter((joins[k] for k in self.join_key.tolist()), np.int64, len(joins))
        size = np.zeros(max(rank.values()) + 1, np.int64)
        for token, r in rank.items():
            size[r] = len(token)
        self.token_size, self.token_at = size, np.cumsum(size) - size
        self.token_bytes = np.frombuffer(b"".join(sorted(rank, key=rank.get)), np.uint8)
        self.texts = UnitEncoder(self.encode_units)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << np.int64(32) | right
        at = np.minimum(np.searchsorted(self.join_key, key), len(self.join_key) - 1)
        return np.where(self.join_key[at] == key, self.join_rank[at], NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words end to end, and how many each has."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.byte_id[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), size)
        done_ids, done_word = [], []
        while len(ids):
            # The rank of each token joined with the next one of its word.
            rank = np.full(len(ids), NO_RANK)
            inner = np.flatnonzero(word[1:] == word[:-1])
            rank[inner] = self._ranks(ids[inner], ids[inner + 1])
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            count = np.diff(np.append(first, len(ids)))
            low = np.minimum.reduceat(rank, first)
            open_ = np.repeat(low < NO_RANK, count)
            done_ids.append(ids[~open_])
            done_word.append(word[~open_])
            hit = (rank == np.repeat(low, count)) & open_
            # In a run of overlapping hits (as in "aaaa") every other one merges, from the left.
            at = np.flatnonzero(hit)
            fresh = np.append(True, np.diff(at) != 1)[:len(at)]
            start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - start) % 2 == 0]
            ids[at] = rank[at]
            open_[at + 1] = False
            ids, word = ids[open_], word[open_]
        word = np.concatenate(done_word) if done_word else np.zeros(0, np.int64)
        order = np.argsort(word, kind="stable")
        ids = np.concatenate(done_ids)[order] if done_ids else np.zeros(0, np.int64)
        return ids, np.bincount(word, minlength=len(words))

    def encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.pattern.findall(u.decode("utf-8", "replace")) for u in units]
        ids, size = self.merge([p.encode() for found in parts for p in found])
        owner = np.repeat(np.arange(len(units)), [len(found) for found in parts])
        return ids, np.bincount(owner, size, len(units)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        size = self.token_size[ids]
        ends = np.cumsum(size)
        if not len(ids):
            return b""
        return self.token_bytes[np.repeat(self.token_at[ids] - ends + size, size) + np.arange(ends[-1])].tobytes()


@lru_cache(maxsize=2)
def coder(ranks: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """One coder per rank table and worker."""
    return ByteBpe(ranks, pattern)


def encode(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (32-bit little-endian numbers) of every whole text.

    A null text is encoded as an empty one; repeated rows stay repeated.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, at = coder(table.value, pattern).texts(batch.column("text"))
        raw, bounds = ids.astype("<u4").tobytes(), (at * 4).tolist()
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(at), pa.int64()),
             pa.array([raw[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary())], ["doc_id", "n_tokens", "ids"])

    return map_texts(docs.select("doc_id", "text"), work, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The bytes that each row's ``ids`` stand for, as ``decoded``, beside ``doc_id`` and the ids."""
    table = encoded.sparkSession.sparkContext.broadcast(ranks)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = coder(table.value)
        texts = [own.decode(np.frombuffer(x.as_buffer(), "<u4")) if x.is_valid else b"" for x in batch.column("ids")]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_tokens"), batch.column("ids"), pa.array(texts, pa.binary())],
            ["doc_id", "n_tokens", "ids", "decoded"])

    return map_texts(encoded.select("doc_id", "n_tokens", "ids"), work,
                     "doc_id long, n_tokens long, ids binary, decoded binary", "ids")


def default_ranks() -> bytes:
    """The multilingual rank file of the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    ranks = read_ranks(ranks_path) if ranks_path else default_ranks()
    both = decode(encode(read(spark, tables_dir, "documents"), ranks), ranks)
    return both.selectExpr("doc_id", "n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256")


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents."""
    return encode(docs, default_ranks())
