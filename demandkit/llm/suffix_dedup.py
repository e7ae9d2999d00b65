"""Removing byte strings that occur earlier in the corpus, by suffix arrays.

Each shard's text is sorted in two stages: only the suffixes smaller than their
successors are sorted directly; scanning the buckets of first bytes from the smallest on
puts all others into place.  Common prefixes of neighbours then show which
windows are equal, and all but the earliest one are marked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.decontamination import leaking_rows
from demandkit.llm.repeats import Windows, covered_items, marked, with_lists
from demandkit.llm.tables import ROW, keyed, map_texts, read
from demandkit.llm.words import text_bytes

WINDOW = 100
ANCHOR = 37
SLICE_BYTES = 1_500_000
# Column for rows whose strings are spared last; unlikely among a table's own.
LATE = "_late"


def _chunks(text: np.ndarray, depth: int) -> list[np.ndarray]:
    """The bytes after each place as big-endian numbers, eight at a time, ``depth`` in all."""
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    at = np.ndarray(len(text) + depth + 1, ">u8", padded, strides=(1,)).astype(np.uint64)
    out = [at[k:k + len(text)] for k in range(0, depth, 8)]
    if depth % 8:
        out[-1] = out[-1] >> np.uint64(8 * (8 - depth % 8))
    return out


def _sorted_by(place: np.ndarray, chunks: list[np.ndarray]) -> np.ndarray:
    """``place`` in the order of its chunks; each further chunk is looked at for ties only."""
    place = place[np.argsort(chunks[0][place])]
    key = chunks[0][place]
    same = key[1:] == key[:-1]
    for chunk in chunks[1:]:
        live = np.flatnonzero(np.append(False, same) | np.append(same, False))
        if not len(live):
            break
        group = np.cumsum(np.append(True, ~same))[live]
        key = chunk[place[live]]
        by = np.lexsort((key, group))
        place[live], key = place[live][by], key[by]
        same[live[1:] - 1] = (group[1:] == group[:-1]) & (key[1:] == key[:-1])
    return place


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` in the order of their next ``depth`` bytes; ``text`` ends with its only lowest byte run.

    Suffixes that agree in all those bytes are neighbours, in any order.
    """
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    run_end = np.append(change, n - 1)
    rises = np.append(text[change + 1] > text[change], True)     # the end counts as a rise: nothing follows
    small = np.repeat(rises, np.diff(np.append(-1, run_end)))
    # Stage one: sort the suffixes that are smaller than their successors.
    direct = _sorted_by(np.flatnonzero(small), _chunks(text, depth))
    size, own = np.bincount(text, minlength=256), np.bincount(text[direct], minlength=256)
    start = np.cumsum(size) - size
    order, fill = np.empty(n, np.int64), start.copy()
    done = 0
    # Stage two: what precedes a sorted suffix and is larger goes to the next free place of its bucket.
    for c in range(256):
        low = start[c]
        while True:
            if low < fill[c]:
                scan, low = order[low:fill[c]], fill[c]
            elif own[c]:
                scan = direct[done:done + own[c]]
                order[start[c] + size[c] - own[c]:start[c] + size[c]] = scan
                done, own[c] = done + own[c], 0
            else:
                break
            before = scan[scan > 0] - 1
            before = before[~small[before]]
            bucket = text[before]
            by = np.argsort(bucket, kind="stable")
            count = np.bincount(bucket, minlength=256)
            offset = np.cumsum(count) - count
            order[fill[bucket[by]] + np.arange(len(by)) - offset[bucket[by]]] = before[by]
            fill += count
    return order


def equal_neighbours(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix has a common prefix of at least ``depth`` bytes with the one before it."""
    live = np.arange(1, len(order))
    for chunk in _chunks(text, depth):
        live = live[chunk[order[live]] == chunk[order[live - 1]]]
    out = np.zeros(len(order), np.bool_)
    out[live] = True
    return out


def later_windows(rows: pa.Table) -> np.ndarray:
    """Marks of all windows of a shard that also start earlier, by document and then by place."""
    body = rows["body"].cast(pa.large_binary()).combine_chunks()
    data, at = text_bytes(body)
    # A zero byte after each segment; UTF-8 has no byte 255, so all others can move up by one.
    text = np.zeros(len(data) + len(body), np.uint8)
    owner = np.repeat(np.arange(len(body)), np.diff(at))
    text[np.arange(len(data)) + owner] = data + np.uint8(1)
    begin = at[:-1] + np.arange(len(body))
    n = rows["n"].to_numpy().astype(np.int64)
    order = suffix_order(text, WINDOW)
    same = equal_neighbours(text, order, WINDOW)
    # Only places where a window of a segment starts count.
    segment = np.repeat(np.arange(len(body)), np.diff(np.append(begin, len(text))))
    inner = np.arange(len(text)) - begin[segment]
    group = np.cumsum(~same)
    valid = inner[order] < n[segment[order]]
    order, group = order[valid], group[valid]
    doc = np.unique(np.stack([rows[c].to_numpy() for c in ("turn", ROW)], 1), axis=0, return_inverse=True)[1].ravel()
    when = (doc[segment[order]].astype(np.int64) << 40) + rows["at"].to_numpy()[segment[order]] + inner[order]
    edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    earliest = np.repeat(np.minimum.reduceat(when, edges), np.diff(np.append(edges, len(when))))
    late = order[when > earliest]
    marks = np.zeros(len(body), np.int64)
    np.bitwise_or.at(marks, segment[late], np.int64(1) << inner[late])
    return marks


def _items(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, texts = text_bytes(column)
    return data.astype(np.uint64) + np.uint64(1), texts


def _cut(column: pa.Array, text: np.ndarray, at: np.ndarray, n: np.ndarray) -> list[bytes]:
    data, texts = text_bytes(column)
    whole, start = data.tobytes(), texts[text] + at
    return [whole[a:b] for a, b in zip(start.tolist(), (start + n + WINDOW - 1).tolist())]


BYTE_WINDOWS = Windows(WINDOW, ANCHOR, _items, SLICE_BYTES)


def _with_places(docs: DataFrame) -> DataFrame:
    """``docs``, which has ``ROW``, and per text its segments with repeated windows.

    Every later copy of a segment goes whole.  Rows without an id come last, and so do those
    that ``LATE`` marks.
    """
    late = LATE if LATE in docs.columns else "false"
    return with_lists(docs, marked(
        docs, BYTE_WINDOWS, _cut, later_windows,
        F.expr("IF(is_first, marks, shiftrightunsigned(-1L, 64 - int(n)))"), lone_marks=F.lit(0).cast("long"),
        turn=f"IF({late} OR doc_id IS NULL, {2**63 - 1}, cast(doc_id AS long))"),
        ["at", "marks"])


def _remaining(batch: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """What is left of each text, which bytes of the batch are gone, and where each text begins."""
    data, texts = text_bytes(batch.column("text"))
    gone = covered_items(batch, texts, WINDOW)
    kept, at = data[~gone].tobytes(), np.append(0, np.cumsum(~gone))[texts].tolist()
    return [kept[a:b] for a, b in zip(at, at[1:])], gone, texts


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    A byte goes if a string of ``WINDOW`` bytes over it also starts earlier: in a document
    with a smaller ``doc_id``, or further left in the same one.  Documents without an id come
    last, and rows with the same one in the order of the table.  Strings are judged on the
    input.  A null text counts as an empty one.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, gone, texts = _remaining(batch)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = texts[:-1][np.diff(texts) > 0]
        begins[inner] = gone[inner]
        total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[texts])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(np.diff(texts)), pa.array(total(gone)),
             pa.array(total(begins))], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return map_texts(_with_places(keyed(docs.select(F.col("doc_id").cast("long"), "text"))), work,
                     "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated byte strings from all documents and return a digest of what remains."""
    return remove_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without the repeated strings in their texts; documents of which nothing is left go.

    A character that loses some of its bytes goes whole.  ``n_chars`` follows the text.  Of
    equal strings, one in a document without benchmark items is spared if there is any, as
    the others are to be dropped.
    """
    names = docs.columns
    rows = keyed(docs)
    leaking = leaking_rows(rows, read(spark, tables_dir, "benchmark"))
    ranked = rows.join(leaking.withColumn(LATE, F.lit(True)), ROW, "left").fillna(False, LATE)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [x.decode("utf-8", "ignore") for x in _remaining(batch)[0]]
        columns = {name: batch.column(name) for name in names} | {"text": pa.array(texts, pa.string())}
        return pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    left = map_texts(_with_places(ranked), work, docs.schema).where("trim(text) != ''")
    if "n_chars" not in names:
        return left
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
