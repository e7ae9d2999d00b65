"""Language identification by words first, and by character n-grams for unseen words.

The model holds, per language, log frequencies of frequent words and of character
n-grams.  A known word is scored by its own frequencies.  An unseen word is scored
by the longest n-grams of it that the model knows: five characters, then four, down
to single ones.  A text's scores are the sums over all its words.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandkit.llm.tables import held_out, map_texts, read
from demandkit.llm.words import WordMemory, split_words, word_hashes

LONGEST_GRAM = 5
# Bounds of the model: labelled documents it learns from, and words and n-grams it keeps.
SAMPLE_ROWS, KEPT_WORDS, KEPT_GRAMS = 20_000, 50_000, 50_000
NO_LANGUAGE = "und"
LETTERS = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Languages in alphabetical order, and per word or n-gram its log frequency in each."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]
    memory: WordMemory | None = field(default=None, repr=False)

    def score_word(self, word: str) -> np.ndarray | None:
        """Log frequencies of a lower-case word, or None if nothing in it is known."""
        if (own := self.words.get(word)) is not None:
            return own
        padded = f"^{word}$"
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            known = [self.grams[g] for k in range(len(padded) - n + 1) if (g := padded[k:k + n]) in self.grams]
            if known:
                return sum(known) / len(known)
        return None

    def describe(self, words: list[bytes]) -> np.ndarray:
        """Per raw word the summed scores of its runs of letters, and whether it has a letter."""
        out = np.zeros((len(words), len(self.languages) + 1))
        for k, word in enumerate(words):
            for part in LETTERS.findall(word.decode("utf-8", "replace").lower()):
                out[k, -1] = 1
                if (own := self.score_word(part)) is not None:
                    out[k, :-1] += own
        return out

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the likelihood."""
        if self.memory is None:
            self.memory = WordMemory(self.describe)
        words = split_words(column)
        rows, which = self.memory(words, word_hashes(words))
        owner, n = words.owner(), len(column)
        totals = np.stack([np.bincount(owner, rows[which, k], n) for k in range(rows.shape[1])], 1)
        letters, totals = totals[:, -1] > 0, totals[:, :-1]
        if not self.languages:
            return [NO_LANGUAGE] * n, np.zeros(n)
        best = totals.argmax(1)
        share = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
        names = [self.languages[b] if ok else NO_LANGUAGE for b, ok in zip(best.tolist(), letters.tolist())]
        return names, np.where(letters, share, 0.0)


def even_sample(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` documents at most, the same number of each ``lang`` where there are enough.

    They are taken by a hash of ``doc_id``, so that a rerun takes the same ones.
    """
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return docs
    each = max(1, rows // len(counts))
    steps = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, each * 1_000_000 // max(n, each))))
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < steps[F.col("lang")])


def _log_frequencies(counts: DataFrame, kept: int, languages: list[str]) -> dict[str, np.ndarray]:
    """Log frequencies in each language of the items of ``lang``, ``item``, ``n`` that are frequent in any.

    Each language names as many, ``kept`` in all.
    """
    if not languages:
        return {}
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "item"))
    top = counts.select("item", place.alias("place")).where(F.col("place") <= kept // len(languages)).select("item").distinct()
    number, table = {lang: k for k, lang in enumerate(languages)}, {}
    for r in counts.join(top, "item", "left_semi").collect():
        table.setdefault(r["item"], np.full(len(languages), 0.5))[number[r["lang"]]] += r["n"]
    total = sum(table.values())
    return {item: np.log(own / total) for item, own in table.items()}


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most about ``sample_rows`` documents; nulls teach nothing.

    Without any labelled text the model knows no language, and answers ``und``.
    """
    sample = even_sample(docs.where("text IS NOT NULL AND lang IS NOT NULL"), sample_rows)
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("item"))
             .groupBy("lang", "item").agg(F.count("*").alias("n")).persist())
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    padded = F.concat(F.lit("^"), "item", F.lit("$"))
    grams = words.select("lang", "n", F.explode(F.flatten(F.array(*(
        F.when(F.length(padded) >= size, F.transform(F.sequence(F.lit(1), F.length(padded) - (size - 1)),
                                                     lambda k, size=size: F.substring(padded, k, F.lit(size))))
        .otherwise(F.array().cast("array<string>")) for size in range(1, LONGEST_GRAM + 1))))).alias("item"))
    grams = grams.groupBy("lang", "item").agg(F.sum("n").alias("n")).persist()
    model = LanguageModel(languages, _log_frequencies(words.where("n > 1"), KEPT_WORDS, languages),
                          _log_frequencies(grams, KEPT_GRAMS, languages))
    words.unpersist()
    grams.unpersist()
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document.

    A text that is null or has no letter gets ``und`` and 0.  Equal scores go to the
    first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, score = shared.value.predict(batch.column("text"))
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()),
                                           pa.array(score)], ["doc_id", "lang_pred", "score"])

    return map_texts(docs.select("doc_id", "text"), work, "doc_id long, lang_pred string, score double")


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model that never saw one document in five."""
    docs = read(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
