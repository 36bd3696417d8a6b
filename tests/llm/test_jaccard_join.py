"""The similarity join against comparing all pairs. All texts are made up."""

import random
import re

import pytest

from demandcast.llm import jaccard_join


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain(texts):
    sets = [shingles(t) for t in texts]
    near = [[j for j, b in enumerate(sets) if i == j or (a and 100 * len(a & b) >= 80 * len(a | b))] for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in near[i]) for i in range(len(texts))]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = [a + b for a in "stone lamp river garden window letter".split() for b in "abcdefghijk"]
    common = rng.choices(words, k=40)  # a passage that many documents hold
    out = [None, "", " \n", "one", "ONE", "one two", "a b c d e", "a b c d f", "A b\tc d\ne", "x " * 3000]
    for _ in range(6):
        base = rng.choices(words, k=120)
        for _ in range(10):  # chains of copies: each further from the first
            base = [rng.choice(words) if rng.random() < 0.02 else w for w in base]
            out.append(" ".join(base))
        out.append(" ".join(common + base[:50]))
    return out + out[12:15]


@pytest.mark.parametrize("part", [jaccard_join.PART_SHINGLES, 300])
def test_components_against_all_pairs(spark, texts, part):
    docs = spark.createDataFrame([(i, t, 0, "clash") for i, t in enumerate(texts)], "doc_id long, text string, node int, cells string")
    got = jaccard_join.join_similar(docs, part_shingles=part)
    assert sorted(map(tuple, got.collect())) == plain(texts)


def test_odd_ids(spark, texts):
    big = (1 << 53) + 1
    rows = [(None, texts[20]), (big, texts[20]), (big, texts[20]), (3, texts[40]), (3, texts[60])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = jaccard_join.join_similar(docs).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(None, big), (big, big), (3, 3)} and len(got) == 5
    assert jaccard_join.join_similar(docs.limit(0)).count() == 0
