"""The latent space against NumPy's decomposition, and the search for reworded passages."""

import random

import numpy as np

from demandcast.llm import latent, leaks

# Made-up words.
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ru", "ste", "vo", "ne") for b in ("ba", "di", "fe", "go", "tu", "ri", "sa")
         for c in ("l", "n", "r", "s", "t", "nd", "rk", "x", "m", "p", "ck", "sh")]


def test_decomposition_against_numpy(spark):
    rng = np.random.default_rng(5)
    matrix = (rng.random((80, 5000)) < 0.01) * rng.random((80, 5000)).astype(np.float32)
    matrix[3] = 0
    rows = [([int(i) for i in np.flatnonzero(r)], [float(x) for x in r[r != 0]]) for r in matrix]
    table = spark.createDataFrame(rows, "words array<int>, weights array<float>").repartition(5)
    columns, vectors, values = latent.decompose(table, rank=100)
    matrix = matrix[:, columns]
    expected = np.linalg.svd(matrix, compute_uv=False)[:79]
    assert np.allclose(values, expected, rtol=1e-2) and np.allclose(vectors.T @ vectors, np.eye(79), atol=1e-3)
    assert np.allclose(matrix @ vectors @ vectors.T, matrix, atol=1e-2)
    assert [len(x) for x in latent.decompose(table.limit(0))] == [0, 0, 0]


def reworded(words: list[str], rng: random.Random) -> list[str]:
    """Three parts in another order, every seventh word replaced."""
    third = -(-len(words) // 3)
    parts = [words[third:2 * third], words[:third], words[2 * third:]] if rng.random() < 0.5 else [words[third:], words[:third]]
    return [w if rng.random() > 1 / 7 else rng.choice(WORDS) for part in parts for w in part]


def test_reworded_passages_are_found(spark):
    rng = random.Random(6)
    items = [rng.choices(WORDS, k=rng.randint(15, 59)) for _ in range(1000)]
    docs = [(i, " ".join([*rng.choices(WORDS, k=50), *reworded(item, rng), *rng.choices(WORDS, k=50)])) for i, item in enumerate(items)]
    docs += [(1000 + i, " ".join(rng.choices(WORDS, k=150))) for i in range(1000)]
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).collect()}
    right = sum((i, i) in found for i in range(1000))
    assert right >= 900 and len(found) - right <= 10
