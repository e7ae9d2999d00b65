"""Finding where windows of text occur again, without comparing all pairs.

Texts are sequences of items (words or bytes).  Every window of ``window`` items has
an anchor: its run of ``anchor`` items with the smallest hash.  Equal windows have equal
anchors, so only windows of one anchor need comparing.  Consecutive windows with the
same anchor form a segment.

1. Segments whose anchor occurs once in the corpus can't repeat; they go first.
2. Equal segments are counted and stand for each other; one copy of each is cut out.
3. Copies are dealt by anchor to shards, and an index of each shard tells which windows
   to mark.  The index is the caller's.
4. The marks go back to every place that the segment stands for.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.tables import ROW, SLICE_BYTES, map_texts, release_shuffles, written
from demandkit.llm.words import gram_hashes

# Bytes of segments in one shard's index, but for an anchor with more of its own.
SHARD_BYTES = 2_000_000
# Column for the list of a text's segments; unlikely among a document's own.
ROWS = "_segment_rows"
# Tasks that index shards; beyond this number, each takes several shards in turn.
MOST_PARTITIONS = 20_000


@dataclass(frozen=True)
class Windows:
    """What a window is.  ``items`` gives a batch's item hashes and where each text's begin.

    A segment has at most window - anchor + 1 windows; its marks must fit into 64 bits.
    """

    window: int
    anchor: int
    items: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    slice_bytes: int = SLICE_BYTES

    def segments(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """Anchor hash, content hash, text, first window and number of windows of each segment."""
        items, first = self.items(column)
        span = self.window - self.anchor + 1
        if len(items) < self.window:
            return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
        anchors, whole = gram_hashes(items, self.anchor, self.window)
        # The smallest hash in each window, and the leftmost of equals: the place is in the low bits.
        bits = np.uint64(int(len(items)).bit_length())
        low = (anchors >> bits << bits) | np.arange(len(anchors), dtype=np.uint64)
        size = 1
        while 2 * size <= span:
            low, size = np.minimum(low[:-size], low[size:]), 2 * size
        if size < span:
            low = np.minimum(low[:len(low) - (span - size)], low[span - size:])
        place = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        inside = text[:len(place)] == text[self.window - 1:]
        begins = inside.copy()
        begins[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= (place[1:] != place[:-1]) | ~inside[1:]
        a, b = np.flatnonzero(begins), np.flatnonzero(ends)
        # First and last window overlap, so with their distance they tell the whole segment.
        content = gram_hashes(np.stack([whole[a], whole[b] + (b - a).astype(np.uint64)], 1).ravel(), 2)[0][::2]
        return anchors[place[a]], content, text[a], a - first[text[a]], b - a + 1


def repeated_segments(docs: DataFrame, windows: Windows) -> DataFrame:
    """``anchor``, ``content``, ``turn``, ``ROW``, ``at`` and ``n`` of all segments whose anchor occurs again."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        anchor, content, text, at, n = windows.segments(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
             *(batch.column(c).take(pa.array(text)) for c in ("turn", ROW)), pa.array(at), pa.array(n.astype(np.int8))],
            ["anchor", "content", "turn", ROW, "at", "n"])

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        anchors, n = np.unique(windows.segments(batch.column("text"))[0], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], ["anchor", "k"])

    # Texts are read twice: counts add up before they are dealt out, and Spark can split the join.  So an
    # anchor that a third of all texts have doesn't meet in one task.
    again = written(map_texts(docs, count, "anchor long, k long", limit=windows.slice_bytes)
                    .groupBy("anchor").agg(F.sum("k").alias("k")).where("k > 1").select("anchor"), "repeated_anchors")
    found = map_texts(docs, work, f"anchor long, content long, turn long, {ROW} long, at long, n byte",
                      limit=windows.slice_bytes)
    return written(found.join(again, "anchor", "left_semi"), "repeated_segments")


def with_lists(docs: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """Join to each text the list of its segments, which is bounded by the text's length."""
    lists = rows.groupBy(ROW).agg(F.collect_list(F.struct(*columns)).alias(ROWS))
    return docs.join(lists, ROW, "left")


def flat_rows(batch: pa.RecordBatch) -> tuple[pa.StructArray, np.ndarray]:
    """The structs of the lists end to end, and for each the number of its text."""
    lists = batch.column(ROWS)
    sizes = np.diff(lists.offsets.to_numpy())
    sizes[lists.is_null().to_numpy(zero_copy_only=False)] = 0
    return lists.flatten(), np.repeat(np.arange(len(lists)), sizes)


def marked(docs: DataFrame, windows: Windows, cut: Callable[..., list[bytes]],
           index: Callable[[pa.Table], np.ndarray], place_marks: Column, lone_marks: Column | None = None,
           turn: str = "0") -> DataFrame:
    """``ROW``, ``at`` and ``marks`` of every segment with a marked window; ``docs`` has ``ROW``.

    ``cut(column, text, at, n)`` returns segments' contents as bytes.  ``index`` gets a
    shard's distinct segments (``copies``, ``turn``, ``ROW``, ``at``, ``n``, ``body``), each at its
    first place by ``turn``, row and ``at``, and returns their marks: bit k for window k.
    ``place_marks`` makes from ``marks``, ``n`` and ``is_first`` the marks of each place that
    has the segment.  ``turn`` is an expression without nulls that orders the documents.

    Windows of one segment differ from each other.  So if an anchor has copies of a single
    segment only, an index has nothing to tell; with ``lone_marks`` such segments get those.
    """
    repeated = repeated_segments(docs.select(F.expr(turn).cast("long").alias("turn"), ROW, "text"), windows)
    distinct = (repeated.groupBy("anchor", "content")
                .agg(F.count("*").alias("copies"), F.min(F.struct("turn", ROW, "at", "n")).alias("first"))
                .select("anchor", "content", "copies", "first.*"))

    def fetch(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        rows, text = flat_rows(batch)
        if not len(rows):
            return None
        own = {name: rows.field(name) for name in ("anchor", "content", "copies", "turn", "at", "n")}
        body = cut(batch.column("text"), text, own["at"].to_numpy(), own["n"].to_numpy().astype(np.int64))
        return pa.RecordBatch.from_arrays([*own.values(), batch.column(ROW).take(pa.array(text)),
                                           pa.array(body, pa.binary())], [*own, ROW, "body"])

    several = (repeated.groupBy("anchor").agg(F.min("content").alias("a"), F.max("content").alias("b"))
               .where("a != b").select("anchor"))
    indexed = distinct if lone_marks is None else distinct.join(several, "anchor", "left_semi")
    wanted = with_lists(docs, indexed, ["anchor", "content", "copies", "turn", "at", "n"]).where(F.col(ROWS).isNotNull())
    bodies = written(map_texts(
        wanted, fetch, f"anchor long, content long, copies long, turn long, at long, n byte, {ROW} long, body binary"),
        "segments")
    shards = 1 + (bodies.agg(F.sum(F.length("body"))).first()[0] or 0) // SHARD_BYTES

    def search(rows: pa.Table) -> pa.Table:
        marks = pa.array(index(rows), pa.int64())
        places = rows.select(["anchor", "content", ROW, "at"])
        return places.rename_columns(["anchor", "content", "first_row", "first_at"]).append_column("marks", marks)

    # A stated number of partitions, as shards take long for their size.
    found = (bodies.withColumn("shard", F.pmod(F.hash("anchor"), F.lit(shards)))
             .repartition(min(shards, MOST_PARTITIONS), "shard").groupBy("shard")
             .applyInArrow(search, "anchor long, content long, first_row long, first_at long, marks long"))
    release_shuffles(docs.sparkSession)
    if lone_marks is not None:
        found = found.unionAll(distinct.join(several, "anchor", "left_anti").select(
            "anchor", "content", ROW, "at", lone_marks))
    return (repeated.join(found, ["anchor", "content"])
            .withColumn("is_first", F.expr(f"{ROW} = first_row AND at = first_at"))
            .select(ROW, "at", place_marks.alias("marks")).where("marks != 0"))


def covered_items(batch: pa.RecordBatch, first: np.ndarray, window: int) -> np.ndarray:
    """Which items of a batch lie in a marked window; ``first`` is where each text's items begin."""
    rows, text = flat_rows(batch)
    edge = np.zeros(int(first[-1]) + 1, np.int64)
    if len(rows):
        start, marks = rows.field("at").to_numpy() + first[text], rows.field("marks").to_numpy()
        for k in range(64):
            at = start[(marks >> np.int64(k)) & 1 == 1] + k
            np.add.at(edge, at, 1)
            np.add.at(edge, at + window, -1)
    return np.cumsum(edge)[:-1] > 0
