"""Packing documents into training sequences of one length, with few cuts and little padding.

Best fit decreasing: the longest piece goes first, each into the open sequence with the
least room that still takes it.  Documents longer than a sequence are first cut into
whole ones.  Every task packs the documents that it reads, block by block, so nothing is
shuffled and memory doesn't grow with the table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.tables import read, slices
from demandkit.llm.token_files import library_tokenizer
from demandkit.session import ship_package

# Ids packed together; four bytes each, held about three times.
BLOCK_IDS = 8_000_000
# Room that may stay as padding, as a share of a sequence.
SPARE = 1 / 128


class OpenSequences:
    """Open sequences by the room they have left: a segment tree over rooms, with a list of sequences per leaf."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.filled = [0] * (2 * self.leaves)   # per node, the leaves below it that have sequences
        self.sequences: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += by
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        if not self.sequences[room]:
            self._change(room, 1)
        self.sequences[room].append(sequence)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the sequence with the least room of at least ``length``; return its room and number."""
        node = length + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        sequence = self.sequences[room].pop()
        if not self.sequences[room]:
            self._change(room, -1)
        return room, sequence


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; no length is over ``size``."""
    open_sequences, n = OpenSequences(size), 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        found = open_sequences.take(length)
        if found is None:
            found, n = (size, n), n + 1
        room, sequence[piece] = found
        offset[piece] = size - room
        if room > length:
            open_sequences.add(room - length, found[1])
    return sequence, offset


def pack(lengths: np.ndarray, size: int) -> np.ndarray:
    """Rows ``document, start, length, sequence, offset`` that cover documents of these lengths.

    Sequences that best fit leaves with much room are put end to end and cut anew.  The
    last of them is cut at powers of two, as such lengths need no padding.
    """
    lengths = lengths.astype(np.int64)
    whole, rest = lengths // size, lengths % size
    full = np.repeat(np.arange(len(lengths)), whole)
    turn = np.arange(len(full)) - np.repeat(np.cumsum(whole) - whole, whole)
    rows = [np.stack([full, turn * size, np.full(len(full), size), np.arange(len(full)), np.zeros(len(full), np.int64)], 1)]
    tails = np.flatnonzero(rest)
    sequence, offset = best_fit_decreasing(rest[tails], size)
    used = np.bincount(sequence, rest[tails]).astype(np.int64)
    loose = (size - used > size * SPARE) & (used & (used - 1) != 0)
    tail = np.stack([tails, whole[tails] * size, rest[tails], len(full) + sequence, offset], 1)
    rows.append(tail[~loose[sequence]])
    poured = tail[loose[sequence]]
    poured = poured[np.lexsort([poured[:, 4], poured[:, 3]])]
    ends = np.cumsum(poured[:, 2])
    if len(poured):
        total = int(ends[-1])
        bounds = list(range(0, total - total % size + 1, size))
        for power in reversed(range(size.bit_length())):
            if total % size >> power & 1:
                bounds.append(bounds[-1] + (1 << power))
        begins = np.union1d(ends - poured[:, 2], bounds[:-1])
        piece, part = np.searchsorted(ends, begins, "right"), np.searchsorted(bounds, begins, "right") - 1
        into = begins - (ends - poured[:, 2])[piece]
        rows.append(np.stack([poured[piece, 0], poured[piece, 1] + into, np.diff(begins, append=total),
                              len(full) + len(used) + part, begins - np.array(bounds)[part]], 1))
    return np.concatenate(rows)


def _packed_rows(doc_ids: pa.Array, ids: np.ndarray, at: np.ndarray, size: int, first: int) -> pa.RecordBatch:
    """One row per sequence of a block; sequences are numbered from ``first``."""
    rows = pack(np.diff(at), size)
    rows = rows[np.lexsort([rows[:, 4], rows[:, 3]])]
    document, start, length, sequence, offset = rows.T
    ends = np.cumsum(length)
    packed = ids[np.repeat(at[document] + start - ends + length, length) + np.arange(ends[-1])].astype("<u4").tobytes()
    begins = np.flatnonzero(np.diff(sequence, prepend=-1))
    pieces = pa.StructArray.from_arrays(
        [doc_ids.take(pa.array(document)), pa.array(start), pa.array(length), pa.array(np.diff(at)[document]), pa.array(offset)],
        ["doc_id", "start", "length", "doc_tokens", "offset"])
    cuts = (4 * np.append((ends - length)[begins], ends[-1])).tolist()
    return pa.RecordBatch.from_arrays(
        [pa.array(first + np.arange(len(begins))), pa.array([packed[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
         pa.ListArray.from_arrays(pa.array(np.append(begins, len(rows)), pa.int32()), pieces)], ["sequence_id", "ids", "pieces"])


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``ids`` (32-bit little-endian numbers) and its ``pieces``.

    Every text is encoded whole, with ``end_id`` after it; a null text has only that.
    ``tokenizer`` is the content of a tokenizer file.  A piece says which ids of which
    document stand at which offset of the sequence.  A sequence is at most ``size`` ids
    long, without its padding.  Rows keep a null or repeated ``doc_id``.

    How documents meet depends on the files that a task reads: write the result before
    using it twice.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = library_tokenizer(content.value).texts
        first = TaskContext.get().partitionId() << 40
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            sizes = np.concatenate([size for _, _, size in held])
            return _packed_rows(pa.concat_arrays([doc for doc, _, _ in held]), np.concatenate([ids for _, ids, _ in held]),
                                np.append(0, np.cumsum(sizes)), size, first)

        for batch in slices(batches, "text"):
            ids, at = texts(batch.column("text"))
            held.append((batch.column("doc_id"), np.insert(ids, at[1:], end_id), np.diff(at) + 1))
            if sum(len(ids) for _, ids, _ in held) >= BLOCK_IDS:
                out = block()
                first += out.num_rows
                held.clear()
                yield out
        if held:
            yield block()

    piece = "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"sequence_id long, ids binary, pieces array<{piece}>")


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents and return every piece with its place and the checksum of its ids."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        packed = pack_documents(read(spark, tables_dir, "documents"), f.read())
    own = F.transform("pieces", lambda p: p.withField(
        "ids_crc32", F.crc32(F.substring("ids", (p["offset"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int")))))
    return packed.select("sequence_id", F.inline(own)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
