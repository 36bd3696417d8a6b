"""Phrase mining against counts of every run of words. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from demandcast.llm import phrases

LOW = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, least, most):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOW)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        within = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and c[p[i:j]] <= a}
        ranked = []
        for p, a in found.items():
            score, k = min((1000 * a * totals[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            if p not in within:
                ranked.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["new", "york", "City", "of", "the", "Ärger", "\x00", "日本", "a\\b", "und"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "\t", ", ", "\n", " . "]) for _ in range(rng.randint(0, 200)))
             for _ in range(60)]
    fixed = "in the city of new york"
    return ([(rng.choice(["en", "de", None, "und"]), t) for t in texts] + [("en", fixed)] * 9
            + [("en", None), (None, ""), ("fr", " \n "), ("en", "the the the the the the the")])


@pytest.mark.parametrize("at_once", [1 << 20, 11])
def test_phrases_against_all_runs(spark, rows, monkeypatch, at_once):
    monkeypatch.setattr(phrases, "_WORDS_AT_ONCE", at_once)  # long texts are read in stretches
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int")
    for least, most in ((5, 2000), (3, 7)):
        got = phrases.find_phrases(docs, least=least, most=most, pair_bits=16)
        assert sorted(map(tuple, got.collect())) == plain(rows, least, most)
    assert phrases.find_phrases(docs.limit(0)).count() == 0


def test_full_buckets_lose_nothing(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    crowded = phrases.find_phrases(docs, least=5, pair_bits=3)  # all pairs share eight buckets
    assert sorted(map(tuple, crowded.collect())) == plain(rows, 5, 2000)
