"""Whitening of embedding vectors: uncorrelated leading components of unit variance.

Spark adds up the covariance.  Its eigenvectors are found in single precision and then
refined in double precision by matrix products alone (Ogita and Aishima).  The covariance
has one row and column per dimension, so the driver's share doesn't grow with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.tables import read, written
from demandkit.session import ship_package

MAX_ROUNDS = 12
# Eigenvalues this close, of a matrix whose largest entry is 1, would turn rounding into visible corrections.
NEAR = 1e-6


# --- eigenvectors -------------------------------------------------------------------

def _clusters(near: np.ndarray) -> Iterator[slice]:
    """Runs of neighbours in falling order whose eigenvalues can't be told apart."""
    ends = np.flatnonzero(~np.append(np.diagonal(near, 1), False)) + 1
    for start, end in zip(np.append(0, ends[:-1]), ends):
        if end - start > 1:
            yield slice(int(start), int(end))


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as columns.

    Each round measures how far the vectors are from being orthonormal and from making
    the matrix diagonal, and corrects both at once; errors fall quadratically.  Where
    eigenvalues lie too close to tell apart by it, only the space they span is settled, and a
    small problem inside it gives the vectors.
    """
    scale = float(np.abs(matrix).max(initial=0)) or 1.0
    a = matrix / scale
    vectors = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.float64)
    for _ in range(MAX_ROUNDS):
        product = a @ vectors
        gram, inner = vectors.T @ vectors, vectors.T @ product
        values = np.diagonal(inner) / np.diagonal(gram)
        order = np.argsort(-values, kind="stable")
        vectors, values = vectors[:, order], values[order]
        loose, inner = np.eye(len(a)) - gram[np.ix_(order, order)], inner[np.ix_(order, order)]
        bound = 2 * (np.linalg.norm(inner - np.diag(values), 2) + np.linalg.norm(a, 2) * np.linalg.norm(loose, 2))
        gap = values[None, :] - values[:, None]
        near = np.abs(gap) <= max(bound, NEAR)
        change = np.where(near, loose / 2, (inner + values * loose) / np.where(near, 1.0, gap))
        vectors = vectors + vectors @ change
        for own in _clusters(near):
            part = vectors[:, own]
            centred = part.T @ (a @ part - values[own].mean() * part)
            vectors[:, own] = part @ np.linalg.eigh((centred + centred.T) / 2)[1][:, ::-1]
        # Rounding alone changes vectors by about this much.
        if np.abs(change).max(initial=0) <= len(a) * np.finfo(float).eps:
            break
    return np.diagonal(vectors.T @ a @ vectors) * scale, vectors


# --- sums over tables ---------------------------------------------------------------

def _rows(column: pa.Array) -> np.ndarray:
    """A list column without nulls, whose lists are equally long, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``work``'s matrix over all batches of the one column.

    A task sends one row per matrix row, and the sums of each are formed apart.
    """
    ship_package(vectors.sparkSession)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = work(_rows(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["i", "row"])

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"i": rows["i"][:1], "row": pa.array([_rows(rows["row"].combine_chunks()).sum(0)])})

    schema = f"i int, row array<{kind}>"
    sums = vectors.mapInArrow(part, schema).groupBy("i").applyInArrow(add, schema).orderBy("i").collect()
    return np.array([r.row for r in sums])


@dataclass
class Centre:
    """The mean of integer vectors: the nearest whole vector and the exact rest, times ``n``."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def apart(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def squares(self, x: np.ndarray) -> list[int]:
        """Per vector the exact sum of ``(n * x - sum) ** 2``."""
        off = x - self.whole
        largest = self.n * (int(np.abs(off).max(initial=0)) + 1)
        off = off if largest * largest * x.shape[1] < 2 ** 63 else off.astype(object)
        return ((self.n * off - self.rest) ** 2).sum(1).tolist()


@dataclass
class Whitening:
    """What turns a vector into its leading components."""

    centre: Centre
    projection: np.ndarray   # dimensions by components, scaled to unit variance
    explained: list[float]   # share of the whole variance per component


def centre_of(vectors: DataFrame) -> Centre:
    # The last number of each row counts it.
    totals = _added(vectors, lambda x: np.append(x.sum(0), len(x))[None, :], "long")[0]
    n, sums = int(totals[-1]), totals[:-1]
    whole = (2 * sums + n) // (2 * n)
    return Centre(n, whole, sums - n * whole)


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Learn from a table of one column of integer vectors, all of one length; None if it is empty.

    There are fewer components where the vectors span fewer dimensions.
    """
    if vectors.isEmpty():
        return None
    centre = centre_of(vectors)

    def products(x: np.ndarray) -> np.ndarray:
        off = centre.apart(x)
        return off.T @ off

    covariance = _added(vectors, products, "double") / centre.n
    values, directions = eigenvectors(covariance)
    k = min(components, int((values > len(values) * np.finfo(float).eps * np.trace(covariance)).sum()))
    return Whitening(centre, directions[:, :k] / np.sqrt(values[:k]), (values[:k] / np.trace(covariance)).tolist())


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity: the largest entry."""
    if not model.explained:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        white = model.centre.apart(x) @ model.projection
        return white.T @ white

    return float(np.abs(_added(vectors, products, "double") / model.centre.n - np.eye(len(model.explained))).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` (sum of ``(n * x - sum) ** 2``) and the ``whitened`` components of each ``vector``."""
    ship_package(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch.column("vector"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(model.centre.squares(x), pa.decimal128(38, 0)),
                     pa.array(list(model.centre.apart(x) @ model.projection), pa.list_(pa.float64()))],
                    ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(
        run, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


# --- the embeddings table -------------------------------------------------------------

def whole_steps(embedding: Column, steps: int = 256) -> Column:
    """Entries in whole steps of 1/``steps``, rounded down; null if any entry is null or not finite."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda c: F.floor(c.cast("double") * steps).cast("long")))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 4) -> DataFrame:
    """One row per usable embedding and component; each distinct vector counts once in the fit.

    Embeddings that are null, empty or hold a null or non-finite entry give no rows, nor do
    those of another length than most distinct ones.  Repeated ids keep their rows.
    """
    usable = read(spark, tables_dir, "embeddings").select("vec_id", whole_steps(F.col("embedding")).alias("vector")) \
        .where(F.size("vector") > 0)
    distinct = written(usable.select("vector").distinct(), "distinct_vectors")
    most = distinct.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = most["length"] if most else 0
    distinct = distinct.where(F.size("vector") == length)
    model = fit(distinct, components)
    if model is None:
        return usable.selectExpr("vec_id", "1 AS component", "0L AS n", "0L AS deviation", "0D AS whitened",
                                 "0D AS explained", "0D AS identity_error").limit(0)
    error = identity_error(distinct, model)
    shares = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return (whiten(usable.where(F.size("vector") == length), model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
            .select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.centre.n).cast("long").alias("n"),
                    F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
                    F.get(shares, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error")))
