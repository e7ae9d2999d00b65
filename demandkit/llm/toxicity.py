"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams.

Features are the distinct words, word pairs and pairs with one word between them,
hashed to a fixed number of places.  Every coordinate has its own learning rate, and
the L1 term leaves most weights at exactly zero, so the model is small to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.tables import bounded_sample, held_out, map_texts, read, slices
from demandkit.llm.words import IS_PUNCTUATION, mix, split_words, word_hashes
from demandkit.session import ship_package

PLACES = 1 << 20
# Labelled documents that the model learns from, at most.
SAMPLE_ROWS = 16_000


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct places of each text's features, and the owner of each."""
    words = split_words(column, lower=True, separators=IS_PUNCTUATION)
    h, owner = word_hashes(words), words.owner()
    keys = [owner << 20 | (h % np.uint64(PLACES)).astype(np.int64)]
    for gap in (1, 2):
        pair = mix(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:]) % np.uint64(PLACES)
        same = owner[:-gap] == owner[gap:]
        keys.append((owner[:-gap] << 20 | pair.astype(np.int64))[same])
    keys = np.unique(np.concatenate(keys))
    return keys & (PLACES - 1), keys >> 20


@dataclass
class Ftrl:
    """Settings of the optimiser."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    passes: int = 4

    def fit(self, places: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Places and values of the weights that aren't zero, and the bias, from each text's places."""
        z, n = np.zeros(PLACES + 1), np.zeros(PLACES + 1)

        def weights(x: np.ndarray | slice) -> np.ndarray:
            return -np.sign(z[x]) * np.maximum(np.abs(z[x]) - self.l1, 0) / ((self.beta + np.sqrt(n[x])) / self.alpha + self.l2)

        for _ in range(self.passes):
            for k, label in enumerate(labels):
                x = np.append(places[k], PLACES)    # one more place is the bias
                w = weights(x)
                g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
                z[x] += g - (np.sqrt(n[x] + g * g) - np.sqrt(n[x])) / self.alpha * w
                n[x] += g * g
        w = weights(slice(None))
        kept = np.flatnonzero(w[:-1])
        return kept, w[kept], float(w[-1])


def fit(labelled: DataFrame, settings: Ftrl = Ftrl(), sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from ``doc_id``, ``text`` and ``label`` of a bounded sample, in one task.

    The optimiser takes the documents one after another, in the order of a hash of their ids.
    """
    ship_package(labelled.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, labels = [], []
        for batch in slices(batches, "text"):
            place, owner = features(batch.column("text"))
            places += np.split(place.astype(np.int32), np.searchsorted(owner, np.arange(1, batch.num_rows)))
            labels += batch.column("label").to_pylist()
        if labels:
            place, value, bias = settings.fit(places, np.array(labels))
            yield pa.RecordBatch.from_arrays([pa.array([place.astype("<i4").tobytes()]), pa.array([value.tobytes()]),
                                              pa.array([bias])], ["place", "value", "bias"])

    rows = (labelled.where("label IS NOT NULL").repartition(1)
            .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").select("text", F.col("label").cast("double"))
            .mapInArrow(run, "place binary, value binary, bias double").collect())
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0), 0.0
    return np.frombuffer(rows[0]["place"], "<i4").astype(np.int64), np.frombuffer(rows[0]["value"]), rows[0]["bias"]


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; a text without words gets the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        places, values, bias = shared.value
        weights = np.zeros(PLACES)
        weights[places] = values
        place, owner = features(batch.column("text"))
        total = np.bincount(owner, weights[place], batch.num_rows) + bias
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()),
                                           pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])

    return map_texts(docs.select("doc_id", "text"), work, "doc_id long, score double")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that never saw the labels of one document in five."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").where(~held_out()).selectExpr("doc_id", "toxic AS label").dropna()
    # The sample is bounded, so it may be broadcast to the texts.
    chosen = bounded_sample(labels.dropDuplicates(["doc_id"]), SAMPLE_ROWS)
    model = fit(docs.join(F.broadcast(chosen), "doc_id"))
    return score(docs, model).selectExpr(
        "doc_id", "crc32(string(doc_id)) % 5 = 0 AS held_out", "score", "IF(score >= 0.5, 1, 0) AS predicted")
