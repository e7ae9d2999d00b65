"""The chained stages on a small corpus made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from demandkit.llm import byte_bpe, decontamination, language_id, quality_rules
from demandkit.llm.quality_rules import STOP_WORDS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    """Words of nobody's language between stop words."""
    rng = random.Random(seed)
    stops = STOP_WORDS["en"].split()
    return " ".join(rng.choice(stops) if k % 3 == 0 else "".join(rng.choices("bcdfglmnprst", k=5)) for k in range(n))


@pytest.fixture()
def tables(spark, tmp_path):
    def write(texts: dict[int | None, str | None], items: list[str]) -> str:
        rows = [(k, t, "en", "web", len(t or "")) for k, t in texts]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)
    return write


def test_clean_text_survives_beside_leaks(spark, tables):
    # The item is shorter than the strings that are cut as repeats.
    item, passage, copied = prose(1, 14), prose(2, 60), prose(3, 100)
    texts = [(1, f"{prose(4, 60)} {item} {passage}"),             # leaks, and comes before the clean copy of its passage
             (2, f"{prose(5, 60)} {passage} {prose(6, 60)}"),
             (3, f"{copied} {item}"), (4, copied),                # near copies, of which the first leaks
             (5, prose(7, 90)), (5, f"{prose(8, 90)} {item}"),    # one id for a clean and a leaking text
             (None, f"{prose(9, 90)} {item}"), (None, prose(10, 90)), (6, "too short"), (7, None)]
    folder = tables(texts, [item, "short", None])
    result = corpus_pipeline.run(spark, folder)
    ranks = byte_bpe.default_ranks()
    kept = sorted((str(r.doc_id), bytes(r.decoded).decode()) for r in byte_bpe.decode(result, ranks).collect())
    assert kept == sorted((str(k), t) for k, t in (texts[1], texts[3], texts[4], texts[7]))
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.n_tokens for r in result.collect())


def test_an_empty_corpus_gives_no_tokens(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [])).count() == 0


def test_short_items_count_only_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Who was Ada?"), (2, "the sea")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "He asked: «who was  ada?»"), (2, "Who was Ada?s"), (3, "xwho was ada?"), (4, "the sea")],
                                 "doc_id long, text string")
    assert [(r.doc_id, r.item_id, r.n_edits) for r in decontamination.find_items(docs, items).collect()] == [(1, 1, 0)]


def test_stop_words_are_asked_for_only_in_known_languages(spark):
    text = " ".join(random.Random(1).choices("talo puu meri kala lintu metsä järvi kivi tuli vesi".split(), k=400))
    rows = [(1, text[:500], "fi"), (2, text[500:1000], "en"), (3, text[1000:1500], None)]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                 tuple(r for r in quality_rules.RULES if r.name == "stop_words"))
    assert {r.doc_id: r.kept for r in judged.collect()} == {1: True, 2: False, 3: False}


def test_rare_and_oddly_named_languages_are_learnt_and_none_needed(spark):
    rng = random.Random(2)
    words = {"en": "the of and house tree", "item": "le les une maison arbre", "x.y": "der und das haus baum"}
    rows = [(k, " ".join(rng.choices(words[lang].split(), k=20)), lang)
            for k, lang in enumerate(["en"] * 900 + ["item"] * 20 + ["x.y"] * 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(table, sample_rows=60)
    odd = spark.createDataFrame([(1, "the tree houses"), (2, "les maisons"), (3, "das haus"), (4, "12")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify(odd, model).collect()} == {1: "en", 2: "item", 3: "x.y", 4: "und"}
    for none in (table.limit(0), table.withColumn("lang", table.lang.substr(100, 1)).where("lang = 'q'")):
        assert {r.lang_pred for r in language_id.identify(odd, language_id.fit(none)).collect()} == {"und"}
