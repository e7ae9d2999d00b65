"""Fill-in-the-middle texts: a random middle piece moves to the end, behind markers.

A text is a list of units: a word with the white space before it, or white space at the
end.  Both cuts are ranks of units, drawn from a hash of ``doc_id``; strings are cut by
code points.  An indexable skip list leads from one to the other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.tables import map_texts, read
from demandkit.llm.words import IS_SPACE, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# One node of this many also stands in the lane above.
STRIDE = 16


class SkipList:
    """A list whose express lanes know how many units and code points each of their steps passes."""

    def __init__(self, code_points: np.ndarray):
        self.lanes = [(np.ones(len(code_points), np.int64), code_points)]
        while len(code_points) > STRIDE:
            starts = np.arange(0, len(code_points), STRIDE)
            self.lanes.append(tuple(np.add.reduceat(width, starts) for width in self.lanes[-1]))
            code_points = self.lanes[-1][1]

    def code_points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Code points before the unit of each rank.  All ranks go down the lanes together."""
        node, units, points = (np.zeros(len(ranks), np.int64) for _ in range(3))
        for unit_width, point_width in reversed(self.lanes):
            node *= STRIDE
            going = np.arange(len(ranks))
            while len(going):
                going = going[node[going] < len(unit_width)]
                going = going[units[going] + unit_width[node[going]] <= ranks[going]]
                units[going] += unit_width[node[going]]
                points[going] += point_width[node[going]]
                node[going] += 1
        return points


def unit_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Byte offsets where units start: at white space after a word, and where a text starts."""
    space = IS_SPACE[data]
    space[1:] &= ~space[:-1]
    return np.union1d(np.flatnonzero(space), texts[:-1][np.diff(texts) > 0])


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, texts = text_bytes(batch.column("text"))
    starts = unit_starts(data, texts)
    first = np.searchsorted(starts, texts)
    n = np.diff(first)
    points = np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    draws = [batch.column(name).to_numpy(zero_copy_only=False) % (n + 1) for name in ("_draw1", "_draw2")]
    ranks = [first[:-1], first[:-1] + np.minimum(*draws), first[:-1] + np.maximum(*draws)]
    begin, low, high = SkipList(points).code_points_before(np.concatenate(ranks)).reshape(3, -1)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("text"), batch.column("form"), pa.array(n), pa.array(low - begin),
         pa.array(high - low)], ["doc_id", "text", "form", "n", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every whole text.

    ``percent`` of the texts are rearranged: ``suffix_first_percent`` of those as ``spm``
    (suffix, prefix, middle), the others as ``psm``.  The rest stays ``plain``, with null
    lengths; so do empty and null texts (as "") and texts that hold a marker.  The draws
    depend on ``seed`` and ``doc_id`` only, so rows with equal ids, or without one, share them.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring("_digest", 8 * k - 7, 8), 16, 10).cast("long")
    text = F.col("text")
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (draw(3) % 100 >= percent)
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("_digest")).select(
        "doc_id", "text", F.when(plain, "plain").when(draw(4) % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
        draw(1).alias("_draw1"), draw(2).alias("_draw2"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    cut = map_texts(drawn, _cut, f"doc_id {kind}, text string, form string, n long, prefix_chars long, middle_chars long")
    a, b = F.col("prefix_chars").cast("int"), F.col("middle_chars").cast("int")
    prefix, middle, suffix = F.substring(text, F.lit(1), a), F.substring(text, a + 1, b), F.substring(text, a + b + 1, F.length(text))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(text))
    moved = F.col("form") != "plain"
    return cut.select("doc_id", "n", "form", F.when(moved, F.col("prefix_chars")).alias("prefix_chars"),
                      F.when(moved, F.col("middle_chars")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of the given ``form``."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def fill_in_middle_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document, put it back together, and return digests of both texts."""
    return fill_in_middle(read(spark, tables_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
