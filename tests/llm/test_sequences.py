"""Fill-in-the-middle, packing and whitening against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from demandkit.llm import fill_in_middle, packing, whitening

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choice(["a", "été ", " 日本", "\n\n", "word ", "🙂", "\xa0x "]) for _ in range(n))
    return [None, "", " ", "\t\n ", "one", " one ", "a <P> b", "ends in <", *(prose(rng.randint(1, 400)) for _ in range(80)),
            prose(60000)] + ["same text twice"] * 2


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The further columns have names that the operators use for their own.
    rows = [(k, text, "x", k) for k, text in enumerate(texts)] + [(None, "no id", "x", 0), (3, "an id again", "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, output string, n long").repartition(3)


def test_middles_move_as_drawn_and_texts_come_back(docs, texts):
    got = fill_in_middle.fill_in_middle(docs)
    rows = got.withColumn("back", fill_in_middle.restored(got.output, got.form)).collect()
    assert len(rows) == len(texts) + 2
    forms = set()
    for r in rows:
        if r.doc_id is None or r.back == "an id again":
            continue
        text = texts[r.doc_id] or ""
        units = UNIT.findall(text)
        digest = hashlib.sha256(f"42:{r.doc_id}".encode()).hexdigest()
        draw = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        low, high = sorted(d % (len(units) + 1) for d in draw[:2])
        prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
        assert (r.n, r.back) == (len(units), text)
        plain = not text or "<P>" in text or draw[2] % 100 >= 50
        if plain:
            assert (r.form, r.output, r.prefix_chars, r.middle_chars) == ("plain", text, None, None)
        else:
            form, out = (("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if draw[3] % 100 < 80
                         else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}"))
            assert (r.form, r.output, r.prefix_chars, r.middle_chars) == (form, out, len(prefix), len(middle))
        forms.add(r.form)
    assert forms == {"plain", "spm", "psm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_skip_list_equals_running_sums():
    widths = np.random.default_rng(1).integers(1, 9, 5000)
    for n in (1, 15, 16, 17, 256, 257, 5000):
        ranks = np.arange(n + 1)
        assert fill_in_middle.SkipList(widths[:n]).code_points_before(ranks).tolist() == [0, *np.cumsum(widths[:n])]


def test_best_fit_takes_the_tightest_open_sequence():
    rng = np.random.default_rng(2)
    for size in (10, 64, 100):
        lengths = rng.integers(1, size + 1, 300)
        sequence, offset = packing.best_fit_decreasing(lengths, size)
        room = []
        for k in np.argsort(-lengths, kind="stable"):
            fits = [r for r in room if r >= lengths[k]]
            if fits:
                room.remove(min(fits))
            assert size - offset[k] == (min(fits) if fits else size)
            room.append((min(fits) if fits else size) - lengths[k])


def test_every_id_is_packed_once(spark, docs, texts):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        content = f.read()
    library = Tokenizer.from_str(content)
    want = {k: library.encode(text or "", add_special_tokens=False).ids + [1] for k, text in enumerate(texts)}
    for size in (2048, 100):
        got: dict[int, list] = {k: [] for k in want}
        unused = used = 0
        for r in packing.pack_documents(docs.where("doc_id IS NOT NULL AND NOT text <=> 'an id again'"), content, size).collect():
            ids, end = np.frombuffer(r.ids, "<u4").tolist(), 0
            for p in r.pieces:
                assert p.offset == end and p.doc_tokens == len(want[p.doc_id])
                end += p.length
                got[p.doc_id].append((p.start, ids[p.offset:end]))
            assert end == len(ids) <= size
            used += len(ids)
            unused += 0 if len(ids) & (len(ids) - 1) == 0 else size - len(ids)
        assert {k: [x for _, part in sorted(parts) for x in part] for k, parts in got.items()} == want
        assert unused <= used / 100
    assert packing.pack_documents(docs.limit(0), content).count() == 0


def test_eigenvectors_are_refined_beyond_single_precision_also_in_clusters():
    rng = np.random.default_rng(3)
    base = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    for values in (np.linspace(1, 50, 40), np.repeat([3.0, 3.0 + 1e-9, 8.0, 20.0], 10), np.r_[np.zeros(30), np.ones(10)]):
        matrix = (base * values) @ base.T
        found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
        assert np.abs(found - np.sort(values)[::-1]).max() < 1e-12
        assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-13
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12


def embeddings(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").write.parquet(f"{folder}/embeddings.parquet")
    return {(r.vec_id, r.component): r for r in whitening.whitened_embeddings(spark, str(folder)).collect()}


def test_whitened_components_have_unit_variance_over_distinct_vectors(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(200, 6)) @ np.diag([9, 5, 3, 2, 1, 1]) + 4000).astype(np.float32)
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(k, v.tolist(), "") for k, v in enumerate(np.concatenate([vectors, vectors[:50], vectors[:1]]))]
    got = embeddings(spark, tmp_path, rows + [(1000 + k, v, "") for k, v in enumerate(odd)])
    assert set(got) == {(k, c) for k in range(251) for c in (1, 2, 3, 4)}
    x = np.floor(vectors.astype(float) * 256)
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / 200)
    want = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    have = np.array([[got[k, c].whitened for c in (1, 2, 3, 4)] for k in range(200)])
    assert np.abs(np.abs(have) - np.abs(want)).max() < 1e-8
    exact = [sum((200 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0))) for row in x]
    assert [got[k, 1].deviation for k in range(200)] == exact
    one = got[0, 1]
    assert one.n == 200 and one.identity_error < 1e-9 and abs(one.explained - values[-1] / values.sum()) < 1e-12


def test_whitening_of_tables_without_variance_or_rows(spark, tmp_path):
    assert embeddings(spark, tmp_path / "none", []) == {}
    assert embeddings(spark, tmp_path / "one", [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]) == {}
    line = embeddings(spark, tmp_path / "line", [(k, [float(k), 2.0 * k], "") for k in range(5)])
    assert {c for _, c in line} == {1}
