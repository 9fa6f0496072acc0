"""Spelling variants, MinHash groups and whitening against brute force on small rows."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from candela.llm import minhash, spelling, whitening


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "NODE_WORDS", 40)
    rng = random.Random(1)
    words = {"".join(rng.choices("aetsé", k=rng.randint(4, 7))): rng.randint(1, 60) for _ in range(500)} | {"x" * 5000: 9, "x" * 4999 + "y": 3}
    rows = [(w, n - 1, "extra") for w, n in words.items()] + [(w, 1, None) for w in words] + [(None, 5, "null word")]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, form string")).collect()
    known = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in known if _one_edit(w, o)] for w in known}
    best = {w: min(others, key=lambda o: (-known[o], o)) for w, others in near.items() if others}
    forms = {w: b for w, b in best.items() if known[b] >= 2 * known[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == {
        w: (forms.get(w), root(w), n, len(near[w]), known.get(forms.get(w))) for w, n in known.items()
    }
    assert len(found) == len(known) and any(root(w) != forms.get(w, w) for w in known)


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def _shingles(text, width):
    words = (text or "").split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("block", [512, 8])
def test_minhash_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        words = rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(20, 120))
        for _ in range(rng.randint(1, 12)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts += [None, "", " \t", "short", "short", "SHORT text", "short text", "w " * 30_000, "w " * 30_000 + "v"]
    docs = pd.DataFrame({"doc_id": rng.sample(range(10_000), len(texts)), "text": texts, "n": 1, "node": "x"})
    found = minhash.similar_text_groups(spark.createDataFrame(docs), shingle=4).toPandas().set_index("doc_id")
    sets = {i: _shingles(t.lower() if t else t, 4) for i, t in zip(docs.doc_id, docs.text)}
    group = {i: i for i in sets}
    for _ in sets:  # as many rounds as the longest chain could need
        before = dict(group)
        for a, b in combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    assert found.component_id.to_dict() == group
    assert found.n_shingles.to_dict() == {i: len(s) for i, s in sets.items()}
    assert (found.kept == (found.component_id == found.index)).all() and 0 < found.kept.sum() < len(found)


def test_minhash_of_no_documents_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert minhash.similar_text_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (1, "other words")]
    found = minhash.similar_text_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 1), (1, 1), (1, 1), (1, 1)]


def test_minhash_keeps_less_on_disk_than_its_texts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(minhash, "new_work_dir", lambda _, name: f"{tmp_path}/{name}")
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(200)]
    docs = [(i, " ".join(rng.choices(words, k=2000))) for i in range(50)]
    assert minhash.similar_text_groups(spark.createDataFrame(docs, "doc_id long, text string")).where("kept").count() == 50
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(len(text) for _, text in docs)


def test_bayesian_bounds_keep_likely_pairs():
    """The chance that a pair right at the threshold falls below the bound stays near the chosen one."""
    bounds = minhash.least_matches(0.8, miss=1e-3)
    drawn = np.random.default_rng(0).random((200_000, minhash.HASHES)) < 0.8
    for batch, least in enumerate(bounds, start=1):
        assert (drawn[:, : batch * minhash.BATCH].sum(axis=1) < least).mean() < 3e-3
    assert bounds[-1] > 0.6 * minhash.HASHES


@pytest.mark.parametrize("values", [[1, 2, 3], [5, 5, 5, 1], [0, 0, 0], [1e-9, 1, 1e6, 1e6 + 1], list(range(40))])
def test_eigen_components_rebuild_the_matrix(values):
    n = len(values)
    turn = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    found, axes = whitening.eigen_components((matrix + matrix.T) / 2)
    scale = max(max(values), 1)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-12 * scale)
    assert np.allclose(axes.T @ axes, np.eye(n), atol=1e-12)
    assert np.allclose(axes * found @ axes.T, matrix, atol=1e-12 * scale)


def test_whitening_equals_plain_algebra_and_leaves_out_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6)) * [1, 2, 3, 4, 5, 6]
    good = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0] * 5 + [None], 1), (903, [float("nan")] * 6, 1), (904, [float("inf")] * 6, 1), (905, [1.0], 1)]
    repeated = [(500, vectors[0].tolist(), 2), (0, vectors[0].tolist(), 2)]
    rows = spark.createDataFrame(good + odd + repeated, "vec_id long, embedding array<double>, n int")
    found = whitening.whiten(rows, components=3).toPandas()
    assert len(found) == 3 * 302 and set(found.vec_id) == {*range(300), 500} and set(found.n) == {300}
    x = np.floor(vectors * 256).astype(int)
    total = x.sum(axis=0)
    values, axes = np.linalg.eigh((x - total / 300).T @ (x - total / 300) / 300)
    expected = (x - total / 300) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    own = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()[:300]
    assert np.allclose(np.abs(own), np.abs(expected), atol=1e-9)
    assert np.allclose(np.abs((own * expected).mean(axis=0)), 1)
    first = found[found.vec_id == 7].iloc[0]
    assert first.deviation == ((300 * x[7] - total) ** 2).sum() and first.identity_error < 1e-9
    assert np.isclose(first.explained, values[-1] / values.sum())


def test_whitening_without_variance_gives_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
