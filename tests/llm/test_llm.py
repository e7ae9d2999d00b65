"""The text operators against plain versions of themselves, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from demandkit.llm import (byte_bpe, decontamination, jaccard_join, language_id, licenses, quality_rules, substring_dedup,
                           suffix_dedup, tables, token_files, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random prose with copies, near copies, shared passages, nulls, empty and long texts."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abdeorst", k=rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = prose(60), prose(120)
    near = [re.sub(r"\b\w+$", f"end{k}", base) for k in range(6)]
    shared = [f"{prose(30)}\n{passage} {prose(25)}" for _ in range(5)]
    odd = [None, "", "  \n", "one", "a b c", "a b c", "x" * 400, "é" * 130, "\x00" * 120, "word " * 90]
    return [base, base, *near, *shared, *odd, prose(5000), *(prose(80) for _ in range(10))]


@pytest.fixture(scope="module")
def docs(spark):
    # The further columns have names that operators use for their own.
    rows = [(k, text, "x", k) for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words long").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def no_items(spark, tmp_path_factory):
    """Folder with a benchmark table without rows."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_substring_dedup_equals_counting_all_windows(docs, empty):
    texts = {k: WORD.findall(t or "") for k, t in enumerate(made_up_texts())}
    windows = lambda w: [tuple(w[k:k + 35]) for k in range(len(w) - 34)]
    seen = Counter(x for w in texts.values() for x in windows(w))
    want = {}
    for doc_id, w in texts.items():
        gone = {k + j for k, x in enumerate(windows(w)) if seen[x] > 1 for j in range(35)}
        want[doc_id] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone).encode())
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == want
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_suffix_dedup_equals_remembering_all_strings(docs, empty):
    seen, want = set(), {}
    for doc_id, text in enumerate(made_up_texts()):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if (x := data[k:k + 100]) in seen:
                gone |= set(range(k, k + 100))
            seen.add(x)
        want[doc_id] = (len(data), len(gone), sum(k - 1 not in gone for k in gone),
                        bytes(x for k, x in enumerate(data) if k not in gone))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got == want
    assert suffix_dedup.remove_repeats(empty).count() == 0


def grouped_by_all_pairs(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    """Each text's number of four-word n-grams and the first text that links of 85 % lead to."""
    sets = {}
    for doc_id, text in enumerate(texts):
        w = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    return {k: (len(sets[k]), root[k]) for k in sets}


def test_jaccard_join_equals_comparing_all_pairs(docs, empty):
    like = jaccard_join.Likeness(words=4, percent=85)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs, like).collect()}
    assert got == grouped_by_all_pairs(made_up_texts())
    assert jaccard_join.near_duplicates(empty, like).count() == 0


def test_large_regions_are_parted_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_TEXTS", 12)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 4)
    rng = random.Random(11)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    # Made up: families of near copies, some as far apart as the threshold, that share passages with the next family.
    texts, passages = [], [prose(30) for _ in range(9)]
    for k in range(8):
        base = passages[k] + prose(100) + passages[k + 1]
        for _ in range(25):
            copy = list(base)
            for at in rng.sample(range(len(copy)), rng.randint(0, 5)):
                copy[at] = f"new{rng.randrange(3)}"
            texts.append(" ".join(copy))
    # A family in which all are linked with each other.
    base = " ".join(prose(150))
    texts += [f"{base} end{k}" for k in range(40)]
    want = grouped_by_all_pairs(texts)
    rounds = []
    parted = jaccard_join.parted_regions
    monkeypatch.setattr(jaccard_join, "parted_regions", lambda *a: rounds.append(parted(*a)) or rounds[-1])
    like = jaccard_join.Likeness(words=4, percent=85)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(rows, like).collect()}
    assert got == want
    assert rounds[0][1].count() > 0


@pytest.mark.parametrize("few", [4096, 0])
def test_rows_are_chosen_by_bits_instead_of_broadcast_keys(spark, monkeypatch, few):
    monkeypatch.setattr(tables, "FEW_BITMAPS", few)
    sent = []
    monkeypatch.setattr(tables.F, "broadcast", lambda df: sent.append(df.count()) or df.hint("broadcast"))
    keys = [file * 2**40 + row for file in range(3) for row in range(0, 40_000, 7)]
    rows = spark.createDataFrame([(k, f"text {k}") for k in keys], f"{tables.ROW} long, text string")
    wanted = {k for k in keys if k % 3 == 0}
    ids = tables.written(spark.createDataFrame([(k,) for k in wanted], f"{tables.ROW} long"), "ids")
    got = tables.only_rows(rows, ids).collect()
    assert sorted(r.text for r in got) == sorted(f"text {k}" for k in wanted)
    assert sum(sent) <= 9


def test_near_duplicates_without_broadcasting_keys_or_labels(docs, monkeypatch):
    sent = []
    monkeypatch.setattr(tables, "FEW_ROWS", 3)
    monkeypatch.setattr(tables.F, "broadcast", lambda df: sent.append(0 if {"_file", "_bits"} & {*df.columns} else df.count()) or df.hint("broadcast"))
    like = jaccard_join.Likeness(words=4, percent=85)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs, like).collect()}
    assert got == grouped_by_all_pairs(made_up_texts())
    assert max(sent) <= 3, "a table with a row for each text"


def test_near_duplicates_keep_one_row_of_each_also_without_ids(spark, no_items):
    rng = random.Random(5)
    a, b, c, d = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(100)) for _ in range(4))
    # Made up: copies under one id, near copies with and without an id, two texts of one id, and texts without an id.
    rows = [(1, a), (1, a), (2, b), (None, b + " end"), (1, c), (None, d), (None, None), (None, c + " end"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in jaccard_join.keep_one_of_each(spark, docs, no_items).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (1, c), (None, d), (None, None), (None, "")], key=str)


def test_repeats_are_found_in_rows_without_or_with_equal_ids(spark, no_items):
    rng = random.Random(6)
    passage, *other = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(6))
    # Made up: a passage in other surroundings each time, in rows without an id and under one id.
    texts = [(None, f"{other[0]} {passage} x"), (3, f"{passage} {other[1]}"), (3, f"y {other[2]} {passage}"),
             (4, f"{other[3]} {passage} {other[4]}"), (5, other[4]), (5, other[4])]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    words = sorted(bytes(r.kept).decode() for r in substring_dedup.remove_repeats(docs).collect())
    assert words == sorted([f"{other[0]} x", other[1], f"y {other[2]}", other[3], "", ""])
    left = [r.text for r in suffix_dedup.cut_repeats(spark, docs, no_items).collect()]
    # The bytes next to a passage can be alike by chance and go with it.
    assert [sum(t.count(p[9:-9]) for t in left) for p in (passage, *other[:5])] == [1] * 6


def test_quality_measures(docs):
    got = {r.doc_id: r for r in quality_rules.judge(docs.select("doc_id", "text")).collect()}
    for doc_id, text in enumerate(made_up_texts()):
        w = WORD.findall(text or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for j in range(3)}
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert row.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))


def test_stop_words_count_with_capitals_and_punctuation(spark):
    docs = spark.createDataFrame([(1, "«De Las, casas (una. \"THE\" they, l'au the-end ...")], "doc_id long, text string")
    assert quality_rules.judge(docs).first().n_stop_words == 4


def test_byte_bpe_equals_the_library_and_decodes(docs):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.default_ranks()
    import base64
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    texts = made_up_texts()
    for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_token_files_give_single_documents_back(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        content = f.read()
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path, content)
    library, texts = Tokenizer.from_str(content), made_up_texts()
    rows = token_files.read_token_files(spark, path, [0, 9, 13]).collect()
    assert sorted(r.doc_id for r in rows) == [0, 9, 13]
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(r.ids, "<u4").tolist() == want
    assert len(token_files.files_with(spark, path, np.array([9]))) == 1
    assert token_files.read_token_files(spark, path, [-5]).count() == 0


def test_token_files_hold_every_document_in_order(spark, docs, tmp_path, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_files, "FILE_TEXT_BYTES", 4000)
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, start = {}, 0
    for doc_id, text in enumerate(made_up_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        want[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    got = token_files.token_files_round_trip(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in got} == want


def test_token_files_of_rows_without_ids_and_of_no_rows(spark, empty, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        content = f.read()
    rows = spark.createDataFrame([(None, "no id"), (0, "zero"), (0, "again")], "doc_id long, text string")
    token_files.write_token_files(rows, str(tmp_path / "odd"), content)
    assert token_files.read_token_files(spark, str(tmp_path / "odd")).count() == 3
    assert [r.doc_id for r in token_files.read_token_files(spark, str(tmp_path / "odd"), [0]).collect()] == [0, 0]
    token_files.write_token_files(empty, str(tmp_path / "none"), content)
    assert token_files.read_token_files(spark, str(tmp_path / "none"), [0]).count() == 0


def test_items_are_found_despite_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from a very quiet hill"
    rows = [(1, "before " + item.upper() + " after"), (2, item.replace("lazy", "lary").replace("hill", "hil")),
            (3, "nothing of the kind is in here"), (4, None), (5, "")]
    found = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.n_edits) for r in found.collect()) == [(1, 7, 0), (2, 7, 2)]


def test_every_copy_of_a_licence_is_found(spark):
    notice = "Released under the MIT License."
    rows = [(1, f"some text\n{notice}\nmore text {notice}"), (2, "the license of this work is under review"), (3, None)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "mit_notice")] * 2


def test_licences_next_to_their_own_words_and_with_words_missing_are_found(spark):
    mit = licenses.TEMPLATES["mit"]
    # Made up: a word left out of one of two copies, of words that the other copy makes frequent.
    texts = ["This tool is released under the MIT License. See the License for details.",
             f"{mit} Some words between. {mit.replace('merge, ', '')}",
             f"{mit.replace('free of charge, ', '').replace('Software.', 'Program.')} the Software of the charge"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "mit_notice"), (1, "mit"), (1, "mit"), (2, "mit")]


def test_every_template_is_found_as_itself(spark):
    rows = [(k, f"Some words. {text} More words.") for k, text in enumerate(licenses.TEMPLATES.values())]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(k, name) for k, name in enumerate(licenses.TEMPLATES)} <= {(r.doc_id, r.license) for r in found}
    assert all(r.coverage >= licenses.COVERAGE for r in found)


def test_allowed_edits_never_hide_a_licence():
    rng = random.Random(8)
    for _ in range(300):
        template = [rng.randrange(30) for _ in range(rng.randint(10, 60))]
        copy, spare = list(template), len(template) // 10
        for _ in range(rng.randint(0, spare)):
            copy[rng.randrange(len(copy))] = 99
        around = [[rng.choice(template) for _ in range(20)] for _ in range(2)]
        text = np.array(around[0] + copy + around[1], np.uint64)
        found = licenses.passages(text, np.array(template, np.uint64), 0.9)
        assert any(low < 20 + len(copy) and high >= 20 for _, low, high in found)


def test_reserved_rights_and_further_templates_are_found(spark):
    docs = spark.createDataFrame([(1, "Some prose.\nAll rights reserved."), (2, "Use it as you like, says Ann.")],
                                 "doc_id long, text string")
    further = spark.createDataFrame([("free_use", "Use it as you like"), ("none", None)], "license string, text string")
    found = licenses.find_licenses(docs, further=further).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "all_rights_reserved"), (2, "free_use")]


def test_language_and_toxicity_learn_from_small_tables(spark):
    rng = random.Random(3)
    words = {"en": "the of and house tree".split(), "fr": "le les une maison arbre".split()}
    rows = [(k, " ".join(rng.choices(words[lang], k=20)), lang) for k in range(60) for lang in [("en", "fr")[k % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(table)
    odd = spark.createDataFrame([(1, "the tree houses"), (2, "les maisons"), (3, "12 !"), (4, None)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify(odd, model).collect()} == {1: "en", 2: "fr", 3: "und", 4: "und"}
    labelled = table.selectExpr("doc_id", "text", "IF(lang = 'fr', 1, 0) AS label")
    scores = {r.doc_id: r.score for r in toxicity.score(odd, toxicity.fit(labelled)).collect()}
    assert scores[2] > 0.5 > scores[1] and 0 <= scores[4] <= 1
