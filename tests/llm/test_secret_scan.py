"""The secret scan against Python's own matching. All texts and credentials are made up."""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from demandcast.llm import secret_scan

PATTERNS = {
    "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20), "hex": (r"([0-9a-f]+)", 24),
}


def plain(text):
    spans = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, least)) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def scan(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text").cast("long"))
    found = secret_scan.scan(docs)
    return secret_scan.secret_digests(docs, found).collect(), secret_scan.mask_secrets(docs, found).collect()


def test_base_spans_against_plain_matching(spark):
    rng = random.Random(1)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", ":", "=", " ", "  ", "\"", "'", "AKIA", "Z9" * 9, "ab12" * 7, "é", "日本",
             "\n", "abc", "x1Y" * 8, "/", ".", "\U0001f511"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 60))), f"owner{i % 5}") for i in range(300)] + [(300, None, None)]
    for row, (_, text, _) in zip(sorted(scan(spark, rows)[0]), rows):
        spans = plain(text)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith("mixed")] == spans
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s.startswith(k) for s in spans) for k in PATTERNS)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "token=abcdef1", "a")] * 2 + [(None, "token=abcdef2", "a"), (None, "nothing", "a"), (2, "secret: abcdef3", "a"), (2, "-", "a")]
    digests, masked = scan(spark, rows)
    assert sorted((r.doc_id or 0, r.n_assign) for r in digests) == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 0), (2, 1)]
    assert sorted(r.text for r in masked) == ["-", "[secret]", "[secret]", "[secret]", "[secret]", "nothing"]


def test_addresses_and_paths_stay(spark):
    kept = ["see https://news.example.org/2024/Culture/harbour-lamps-restored now", "news.example.org/2024/Culture/harbour-lamps-restored",
            "/usr/local/lib/Python3/site-packages/harbour"]
    _, masked = scan(spark, [(i, t, "a") for i, t in enumerate([*kept, "Ab3" * 10])])
    assert [r.text for r in sorted(masked)] == [*kept, "[secret]"]


def test_long_texts_take_time_in_proportion(spark):
    start = time.time()
    texts = ["a" * 1_000_000, "aB" * 500_000, "aB1-" * 250_000, "token=abcdef1 Ab3Ab3Ab3Ab3Ab3Ab3Ab3 " * 30_000, "a." * 500_000, "/a" * 500_000]
    digests, _ = scan(spark, [(i, t, "a") for i, t in enumerate(texts)])
    assert sorted(digests)[3].n_assign == 30_000
    assert time.time() - start < 60
