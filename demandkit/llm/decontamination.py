"""Finding test items in documents, a few edits aside.

An item within k edits of a passage shares at least one of its k + 1 pieces with it
exactly.  So the pieces of all items are searched at once, and around each hit the
whole item is compared by Myers' bit-parallel edit distance.

Texts are compared in lower case with each run of white space as one space.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass, field
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.tables import ROW, keyed, map_texts, read, written

# Edits allowed per character of an item.  Items of fewer characters must occur as they are, as whole words.
EDIT_SHARE, SHORT_CHARS = 0.06, 30
# With fewer words, an item is an everyday phrase.
LEAST_WORDS = 3
# Items that one pass over the documents searches; more take further passes.
BLOCK_ITEMS = 20_000


# What may stand next to a whole word.
EDGES = string.whitespace + string.punctuation + "¡¿«»‹›“”„‘’‚…–—"


def plain(text: str) -> str:
    return " ".join(text.lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``text``, and where the first such part ends."""
    m, places = len(item), {}
    for k, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << k
    full, top = (1 << m) - 1, 1 << m - 1
    up, down, score, best, end = full, 0, m, m, 0
    for at, c in enumerate(text, 1):
        eq = places.get(c, 0)
        zero = (((eq & up) + up) ^ up) | eq | down
        plus, minus = down | ~(zero | up) & full, up & zero
        score += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(zero | plus) & full, plus & zero
        if score < best:
            best, end = score, at
    return best, end


@dataclass
class ItemSearch:
    """Searches plain texts for items given as (id, plain text)."""

    items: list[tuple[int, str]]
    edit_share: float = EDIT_SHARE
    pieces: ahocorasick.Automaton | None = field(default=None, repr=False)

    def build(self) -> None:
        owners: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item) in enumerate(self.items):
            n = self.budget(item) + 1
            cuts = [len(item) * j // n for j in range(n + 1)]
            for a, b in zip(cuts, cuts[1:]):
                owners.setdefault(item[a:b], []).append((k, b))
        self.pieces = ahocorasick.Automaton()
        for piece, own in owners.items():
            self.pieces.add_word(piece, own)
        self.pieces.make_automaton()

    def budget(self, item: str) -> int:
        return math.floor(len(item) * self.edit_share) if len(item) >= SHORT_CHARS else 0

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """Per item found: its number of edits and the end of the passage (the best, then the first)."""
        found: dict[int, tuple[int, int]] = {}
        if not self.items:
            return found
        if self.pieces is None:
            self.build()
        done: dict[int, int] = {}
        for last, owners in self.pieces.iter(text):
            for k, piece_end in owners:
                start = last + 1 - piece_end
                item_id, item = self.items[k]
                # Hits come from left to right; those of one passage lie within the budget of each other.
                spare = self.budget(item)
                if found.get(item_id, (1, 0))[0] == 0 or start <= done.get(k, -1):
                    continue
                if len(item) < SHORT_CHARS and (text[max(0, start - 1):start] + text[last + 1:last + 2]).strip(EDGES):
                    continue
                low = max(0, start - spare)
                edits, end = best_match(item, text[low:start + len(item) + spare])
                if edits <= spare:
                    done[k] = start + spare
                    found[item_id] = min(found.get(item_id, (edits, low + end)), (edits, low + end))
        return found


def find_items(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_edits`` and ``end_char`` of every item found in a document.

    Items of fewer than ``LEAST_WORDS`` words, or null, can't tell a leak and are left out.
    Items go to the tasks in blocks of bounded size, one after the other, each a pass over
    the documents.  ``end_char`` counts in the plain text.
    """
    spark = docs.sparkSession
    items = items.where(F.size(F.split(F.trim("text"), r"\s+")) >= LEAST_WORDS).select("item_id", "text").dropDuplicates()
    blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))

    def search(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        texts = [(r.item_id, plain(r.text)) for r in own]
        shared = spark.sparkContext.broadcast(ItemSearch(texts, edit_share))

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = [(doc_id, item_id, *hit) for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")))
                    if text for item_id, hit in shared.value.find(plain(text)).items()]
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] if rows else
                                              [pa.array([], pa.int64())] * 4, ["doc_id", "item_id", "n_edits", "end_char"])

        return map_texts(docs.select("doc_id", "text"), work, "doc_id long, item_id long, n_edits long, end_char long")

    if blocks == 1:
        return search(0)
    return reduce(DataFrame.unionAll, [written(search(block), "found_items") for block in range(blocks)])


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def leaking_rows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``ROW`` of every row of ``docs``, which has it, that holds an item."""
    found = find_items(docs.select(F.col(ROW).alias("doc_id"), "text"), items)
    return written(found.select(F.col("doc_id").alias(ROW)).distinct(), "leaking_rows")


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without any benchmark item.  Rows are judged by themselves, also if they share an id or have none."""
    rows = keyed(docs)
    return rows.join(leaking_rows(rows, read(spark, tables_dir, "benchmark")), ROW, "left_anti").select(docs.columns)
