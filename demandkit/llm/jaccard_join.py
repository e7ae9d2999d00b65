"""Groups of near-duplicate texts by an exact Jaccard join of their word n-grams.

The Jaccard distance is a metric, so texts can be compared by regions around pivots: a
text belongs to its nearest pivot, and by the triangle inequality it can have partners
only in regions whose pivots are hardly farther away, where it is a visitor.  Texts far
from all pivots have a region of their own.  Regions are parted in the same way, round by
round over the cluster, until each is small enough for a task.

Most texts of a corpus are at distance 1 from each other, where pivots tell nothing.  So
what can't have a partner is first taken out by exact rules, and texts that share none of
their rarest n-grams are parted before the pivots are chosen.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.components import components
from demandkit.llm.decontamination import leaking_rows
from demandkit.llm.tables import ROW, beside, keyed, map_texts, only_rows, read, written
from demandkit.llm.words import gram_hashes, mix, split_words, word_hashes

# One n-gram in four, by hash, is counted over the corpus.
COUNTED = np.uint64(4)
TWO = np.uint64(2)
# Texts and n-grams that one task compares; larger regions are parted by pivots.
PART_TEXTS, PART_GRAMS = 256, 1_000_000
# Pivots of a large region in each round.
PIVOTS = 16
# Pivots part a region only if no new region keeps more than this share of it, ...
STUCK = 0.7
# ... and the new regions together hold at most this many times its texts.
COPIES = 2
# Texts that are compared directly instead of by pivots.
LEAF = 64


@dataclass(frozen=True)
class Likeness:
    """Texts link if 100 * shared n-grams >= ``percent`` * all n-grams of both."""

    words: int = 5
    percent: int = 80

    def missing(self, n: np.ndarray) -> np.ndarray:
        """How many of a text's ``n`` n-grams a linked text can lack at most."""
        return n * (100 - self.percent) // 100

    def links(self, shared: np.ndarray, both: np.ndarray) -> np.ndarray:
        """Whether texts link that share ``shared`` n-grams and have ``both`` in sum."""
        return 100 * shared >= self.percent * (both - shared)

    def windows(self, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pivots' regions each text (row) is in, and whether it is in the far region.

        Let r be the largest distance of a link.  If one of two linked texts is within 1 - 2r of
        its nearest pivot, the other is within 1 - r of that pivot, and at most 2r farther from it
        than from its own nearest one: they meet there.  If neither is, they meet in the far region.
        """
        r, slack = 1 - self.percent / 100, 1e-6
        nearest = distance.min(1, keepdims=True)
        return (distance <= np.minimum(nearest + 2 * r, 1 - r) + slack), nearest[:, 0] > 1 - 2 * r - slack


def gram_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, end to end, and where each text's begin.

    A-Z are folded to lower case.  A text with fewer words than an n-gram has its whole
    sequence as the only one; a text without words has none.
    """
    found = split_words(column, lower=True)
    hashes, owner, counts = word_hashes(found), found.owner(), found.counts()
    grams = gram_hashes(hashes, words)[0]
    inside = owner[:len(grams)] == owner[words - 1:]
    grams, text = grams[inside], owner[:len(grams)][inside]
    for size in range(1, words):
        short = np.flatnonzero(counts == size)
        if len(short):
            whole = gram_hashes(hashes, size)[0][found.first[short]] + np.uint64(size)
            grams, text = np.append(grams, whole), np.append(text, short)
    by = np.lexsort((grams, text))
    grams, text = grams[by], text[by]
    new = np.append(True, (grams[1:] != grams[:-1]) | (text[1:] != text[:-1]))[:len(grams)]
    return grams[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def shared_grams(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many n-grams each of ``rows`` shares with each of ``columns``."""
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, which, count = np.unique(grams, return_inverse=True, return_counts=True)
    common = count > 1
    which, owner = (np.cumsum(common) - 1)[which[common[which]]], owner[common[which]]
    by = np.argsort(which, kind="stable")
    which, owner = which[by], owner[by]
    out, width = np.zeros((len(rows), len(columns)), np.float32), 8192
    for low in range(0, int(common.sum()), width):
        a, b = np.searchsorted(which, [low, low + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], which[a:b] - low] = 1
        out += has[rows] @ has[columns].T
    return out


def region_links(sets: list[np.ndarray], like: Likeness) -> list[tuple[int, int]]:
    """Enough linked pairs of ``sets`` to connect all that links connect."""
    size = np.array([len(s) for s in sets], np.float64)
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    out, todo = [], [np.arange(len(sets))]
    while todo:
        own = todo.pop()
        local = [sets[k] for k in own]
        everyone = np.arange(len(own))
        if len(own) > LEAF:
            pivots = everyone[::max(1, len(own) // 8)]
            shared = shared_grams(local, everyone, pivots)
            distance = 1 - shared / (size[own][:, None] + size[own][pivots] - shared)
            inside, far = like.windows(distance)
            inside = np.column_stack([inside, far])
            if inside.sum(0).max() < STUCK * len(own):
                todo += [own[part] for part in inside.T if part.sum() > 1]
                continue
        for low in range(0, len(own), 512):
            rows = everyone[low:low + 512]
            shared = shared_grams(local, rows, everyone)
            linked = like.links(shared, size[own][rows][:, None] + size[own])
            for a, b in np.argwhere(linked & (rows[:, None] < everyone)).tolist():
                x, y = int(own[a + low]), int(own[b])
                if (p := find(x)) != (q := find(y)):
                    root[p] = q
                    out.append((x, y))
    return out


def gram_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in column.to_pylist()]


def parted_regions(regions: DataFrame, sets: DataFrame, like: Likeness) -> tuple[DataFrame, DataFrame]:
    """Part large ``regions`` (``region``, ``ROW``, ``bytes``) by pivots: the regions left to join, and links found.

    A region is left when a task can hold it, or when pivots hardly part it.  Then ``near``
    marks the texts linked with the pivot that has most links.  These are connected already,
    so a region of only such texts is finished.
    """
    def around(texts: pa.Table, pivots: pa.Table) -> pa.Table:
        own, centres = gram_arrays(texts["grams"]), gram_arrays(pivots["pivot_grams"])
        rows, columns = np.arange(len(own)), np.arange(len(own), len(own) + len(centres))
        size = np.array([len(x) for x in own + centres], np.float64)
        both = size[rows][:, None] + size[columns]
        shared = shared_grams(own + centres, rows, columns)
        inside, far = like.windows(1 - shared / (both - shared))
        text, pivot = np.nonzero(inside)
        alone = np.flatnonzero(far)
        names = pivots["pivot"].to_numpy()[pivot]
        take = pa.array(np.append(text, alone))
        return pa.table({
            "region": texts["region"].take(take), ROW: texts[ROW].take(take), "bytes": texts["bytes"].take(take),
            "n": texts["n"].take(take),
            "pivot": pa.array(np.append(names, np.zeros(len(alone), np.int64)), mask=np.arange(len(take)) >= len(text)),
            "near": pa.array(np.append(like.links(shared, both)[text, pivot], np.zeros(len(alone), np.bool_)))})

    small = F.expr(f"n <= {PART_TEXTS} AND all_bytes <= {8 * PART_GRAMS}")
    todo, turn, links = regions.withColumn("near", F.lit(False)), 0, []
    left = [todo.where("false")]
    while True:
        sizes = todo.groupBy("region").agg(F.count("*").alias("n"), F.sum("bytes").alias("all_bytes"),
                                           F.bool_and("near").alias("finished"))
        sized = written(todo.join(sizes.where("n > 1 AND NOT finished").drop("finished"), "region"), "regions")
        left.append(sized.where(small).select("region", ROW, "bytes", F.lit(False).alias("near")))
        large = sized.where(~small)
        if large.isEmpty():
            break
        # Texts are dealt to tasks by hash; each task gets the region's pivots.
        large = large.withColumn("tasks", F.expr(f"ceil(greatest(n / {PART_TEXTS}, all_bytes / {8 * PART_GRAMS}))"))
        draw = F.xxhash64(ROW, F.lit(turn))
        pivots = (large.groupBy("region", "tasks", F.pmod(draw, F.lit(PIVOTS)))
                  .agg(F.min(F.struct(draw.alias("draw"), ROW))[ROW].alias("pivot"))
                  .join(sets.select(F.col(ROW).alias("pivot"), "grams"), "pivot")
                  .select("region", "pivot", "grams", F.explode(F.expr("sequence(0L, tasks - 1)")))
                  .toDF("around", "pivot", "pivot_grams", "with_task"))
        texts = (large.join(sets.select(ROW, "grams"), ROW)
                 .select("region", F.expr(f"pmod(xxhash64({ROW}), tasks)").alias("task"), ROW, "bytes", "n", "grams"))
        found = written(texts.groupBy("region", "task").cogroup(pivots.groupBy("around", "with_task")).applyInArrow(
            around, f"region long, {ROW} long, bytes long, n long, pivot long, near boolean"), "around_pivots")
        links.append(found.where(f"near AND pivot != {ROW}").selectExpr(f"{ROW} AS a", "pivot AS b"))
        new = found.groupBy("region", "pivot", "n").agg(F.count("*").alias("k"), F.count_if("near").alias("linked"))
        judged = new.groupBy("region").agg(
            (F.max(F.col("k") / F.col("n")) > STUCK).alias("kept"), (F.sum(F.col("k") / F.col("n")) > COPIES).alias("copied"),
            F.max_by("pivot", "linked").alias("best")).selectExpr("region", "kept OR copied AS stuck", "best")
        found = found.join(judged, "region")
        whole = (found.where("stuck").groupBy("region", ROW, "bytes")
                 .agg(F.bool_or(F.col("near") & F.col("pivot").eqNullSafe(F.col("best"))).alias("near")))
        left.append(whole.select("region", ROW, "bytes", "near"))
        todo = found.where("NOT stuck").select(F.xxhash64("region", "pivot").alias("region"), ROW, "bytes", "near")
        turn += 1
    none = sets.selectExpr(f"{ROW} AS a", f"{ROW} AS b").where("false")
    return written(reduce(DataFrame.unionByName, left), "parted"), reduce(DataFrame.unionByName, links, none)


def near_copies(docs: DataFrame, like: Likeness, last: DataFrame | None = None) -> DataFrame:
    """``ROW``, ``doc_id``, ``n`` (n-grams) and ``first`` of every row of ``docs``, which has ``ROW``.

    ``first`` is the row that stands for all that links lead to: the one with the smallest
    ``doc_id``, and rows without an id come last.  Rows of ``last`` (``ROW``) stand for
    others only among themselves.  It is null for texts without n-grams.
    """
    docs = docs.select(ROW, F.col("doc_id").cast("long"), "text")

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, at = gram_sets(batch.column("text"), like.words)
        total = np.append(np.uint64(0), np.cumsum(mix(grams)))
        check = np.append(np.uint64(0), np.cumsum(mix(grams ^ np.uint64(0x5DEECE66D))))
        counted = np.flatnonzero(grams % COUNTED == 0)
        some, ends = grams[counted].view(np.int64), np.searchsorted(counted, at).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column(ROW), batch.column("doc_id"), pa.array(np.diff(at)), pa.array(np.diff(total[at]).view(np.int64)),
             pa.array(np.diff(check[at]).view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(some))],
            [ROW, "doc_id", "n", "key", "check", "some"])

    # What has a row for each text or n-gram is shuffled: Spark may take it for small and send it through the driver.
    # Equal sets have equal sums of hashes; one row stands for all of them.
    described = map_texts(docs, describe, f"{ROW} long, doc_id long, n long, key long, check long, some array<long>")
    texts = written(described, "gram_sets")
    ranked = texts.withColumn("late", F.lit(False)) if last is None else \
        texts.join(last.withColumn("late", F.lit(True)), ROW, "left").fillna(False, "late")
    same = (ranked.where("n > 0").groupBy("key", "check", "n")
            .agg(F.min(F.struct("late", F.isnull("doc_id").alias("no_id"), "doc_id", ROW)).alias("first"))
            .withColumn("leader", F.col("first")[ROW]))

    # An n-gram in one set only can't be shared.  With more of those than links allow, a set has no partner.
    counts = (texts.select("key", F.explode("some").alias("gram")).groupBy("gram")
              .agg(F.min("key").alias("key"), F.max("key").alias("other")))
    alone = counts.where("key = other").groupBy("key").agg(F.count("*").alias("n_alone"))
    open_ = written(same.join(alone.hint("merge"), "key", "left")
                    .where(f"coalesce(n_alone, 0) <= n * {100 - like.percent} div 100").selectExpr(f"leader AS {ROW}"), "open")

    def halves(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Each set with its even n-grams, and as many odd ones as the even ones fall short of a beginning."""
        grams, at = gram_sets(batch.column("text"), like.words)
        own = [grams[x:y] for x, y in zip(at, at[1:])]
        need = like.missing(np.diff(at)) + 1
        even = [x[x % TWO == 0].view(np.int64) for x in own]
        odd = [x[x % TWO == 1][:max(0, n - len(e))].view(np.int64) for x, e, n in zip(own, even, need)]
        return pa.RecordBatch.from_arrays(
            [batch.column(ROW), pa.array([x.tobytes() for x in own], pa.binary()), pa.array(need),
             pa.array(even, pa.list_(pa.int64())), pa.array(odd, pa.list_(pa.int64()))],
            [ROW, "grams", "need", "even", "odd"])

    sets = written(map_texts(only_rows(docs, open_), halves,
                             f"{ROW} long, grams binary, need long, even array<long>, odd array<long>"), "open_sets")

    # Linked sets share one of their first n-grams, in any order that is the same for all sets.  The
    # rarest come first: so those of one set only use up places, and frequent ones hardly matter.
    grams = sets.select(ROW, F.explode("even").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("k")).where("k > 1")
    rarest = grams.join(shared.hint("merge"), "gram").groupBy(ROW).agg(F.sort_array(F.collect_list(F.struct("k", "gram"))).alias("shared"))
    begun = (sets.select(ROW, "need", "odd", F.size("even").alias("n_even")).join(rarest.hint("merge"), ROW, "left")
             .withColumn("shared", F.coalesce("shared", F.array().cast("array<struct<k:bigint,gram:bigint>>")))
             .withColumn("places", F.expr("need - (n_even - size(shared))")).where("places > 0"))
    firsts = written(begun.select(ROW, F.explode(F.concat(
        F.expr("slice(shared, 1, int(places)).gram"), "odd")).alias("gram")), "first_grams")
    meeting = firsts.groupBy("gram").agg(F.min(ROW).alias("b"), F.max(ROW).alias("c")).where("b != c")
    regions = components(firsts.join(meeting.hint("merge"), "gram").where(f"{ROW} != b").selectExpr(f"{ROW} AS a", "b").distinct())

    # Regions that pivots don't part are cut by hash, and each pair of parts is one task's work.  Texts
    # linked with the region's pivot have parts of their own, which needn't be compared with each other.
    members = sets.select(ROW, F.length("grams").cast("long").alias("bytes")).join(beside(regions).toDF(ROW, "region"), ROW)
    left, near_pivots = parted_regions(members, sets, like)
    parts = written(left.groupBy("region").agg(*(
        F.ceil(F.greatest(F.count_if(which) / PART_TEXTS, F.sum(F.when(which, F.col("bytes")).otherwise(0)) / (8 * PART_GRAMS)))
        .alias(name) for name, which in (("open", ~F.col("near")), ("closed", F.col("near"))))).where("open > 0"), "parts")
    paired = (left.join(beside(parts), "region")
              .withColumn("part", F.expr(f"if(near, open + pmod(xxhash64({ROW}), greatest(closed, 1)), pmod(xxhash64({ROW}), open))"))
              .withColumn("with", F.explode(F.expr("sequence(0L, if(near, open, open + closed) - 1)")))
              .select("region", F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j"), ROW)
              .join(sets.select(ROW, "grams"), ROW))

    def join_region(rows: pa.Table) -> pa.Table:
        own = gram_arrays(rows["grams"])
        ids = rows[ROW].to_pylist()
        pairs = region_links(own, like)
        return pa.table({"a": pa.array([ids[x] for x, _ in pairs], pa.int64()), "b": pa.array([ids[y] for _, y in pairs], pa.int64())})

    links = written(paired.groupBy("region", "i", "j").applyInArrow(join_region, "a long, b long"), "links")
    linked = components(links.unionByName(near_pivots)).withColumnRenamed("node", "leader")
    # One row stands for each component.
    own = beside(linked)
    firsts_of = own.join(same, "leader").groupBy("component").agg(F.min("first").alias("best"))
    leaders = same.join(own.join(firsts_of, "component").hint("merge"), "leader", "left").select(
        "key", "check", "n", F.coalesce("best", "first").alias("first"))
    return texts.drop("some").join(leaders.hint("merge"), ["key", "check", "n"], "left").select(ROW, "doc_id", "n", "first")


def near_duplicates(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    The component is the smallest ``doc_id`` that links lead to, the document's own
    included.  A null text counts as an empty one; those have no n-grams and no links.
    Rows are compared by their texts, also if they have the same ``doc_id`` or none.
    """
    return near_copies(keyed(docs.select("doc_id", "text")), like).select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word n-grams."""
    return near_duplicates(read(spark, tables_dir, "documents"), Likeness(words=4, percent=85))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without near duplicates, and of each group one row: that with the smallest id.

    A row that holds a benchmark item is kept only if all of its group do.  Such rows are
    to be dropped, and must not take the group with them.
    """
    rows = keyed(docs)
    leaking = leaking_rows(rows, read(spark, tables_dir, "benchmark"))
    kept = near_copies(rows, Likeness(), leaking).where(f"first IS NULL OR first.{ROW} = {ROW}").select(ROW)
    return rows.join(kept, ROW, "left_semi").select(docs.columns)
