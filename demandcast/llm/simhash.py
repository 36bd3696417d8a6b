"""Near-duplicate detection by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in few bits are linked, and linked documents form a component.

Links are found by meeting in the middle: two values ``d`` bits apart both lie
within ``d / 2`` bits of some common value, so if each emits all values that near,
they meet on a shared key. All values near a whole fingerprint would be thousands.
But of two fingerprints that differ in at most ``r`` bits, one half differs in at
most ``r / 2``, so each half emits the values near it, a few dozen, and those that
meet are verified on all bits. Where too many meet on one half for that, as in a
large family of near copies, the fingerprints emit the values near all of their 64
bits after all: whoever meets there is close enough without comparing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.batches import bound_batches, keyed_text, map_keyed
from demandcast.llm.components import connect

_SHINGLES_AT_ONCE = 1 << 16
#: Fingerprints on one half-key that are still compared with each other.
MOST_COMPARED = 1024


def fingerprint(text: str, shingle_words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text, as an unsigned integer.

    Shingles count as often as they occur. A text shorter than one shingle is one
    shingle itself; a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()  # of bytes: only ASCII letters and spaces
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, n, _SHINGLES_AT_ONCE):
        stop = min(n, start + _SHINGLES_AT_ONCE)
        runs = zip(*[words[start + i:stop + i] for i in range(shingle_words)]) if len(words) >= shingle_words else [words]
        hashes = np.fromiter((digest(b" ".join(run), seed) for run in runs), dtype=np.uint64, count=stop - start)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` of every row; the fingerprint's 64 bits stand in a long."""
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words, seed) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": bits.view(np.int64)})
    return map_keyed(keyed_text(docs, id_col, text_col), "doc_id", run, "fingerprint long")


def _ball(bits: int, radius: int) -> list[int]:
    """All masks of up to ``radius`` set bits, as signed 64-bit values."""
    masks = [sum(1 << b for b in chosen) for k in range(radius + 1) for chosen in combinations(range(bits), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _near(value: Column, bits: int, radius: int) -> Column:
    masks = F.split(F.lit(",".join(map(str, _ball(bits, radius)))), ",").cast("array<long>")
    return F.transform(masks, lambda m: m.bitwiseXOR(value))


def _link_group(bits: np.ndarray, nodes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that join all members at most ``most`` bits apart, directly or in steps;
    fewer than there are members."""
    links, rest = [], np.arange(len(bits))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(bits[rest] ^ bits[at]) <= most
            links += [(nodes[at], nodes[i]) for i in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def _linker(most_bits: int, most_compared: int | None):
    """Turns rows sorted by key into links; with ``most_compared`` unset, all on one
    key are known to be close. Rows on a key with too many members come out alone."""
    def table(links, crowded=None) -> pd.DataFrame:
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        out = pd.DataFrame({"a": a, "b": b, "crowded": pd.array([None] * len(a), dtype="Int64")})
        if crowded is not None:
            out = pd.DataFrame({"a": crowded["node"], "b": crowded["node"],
                                "crowded": crowded["fingerprint"].astype("Int64")})
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, full = None, None  # the last key's rows so far; the key known to have too many

        def settle(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            keys, nodes = rows["key"].to_numpy(), rows["node"].to_numpy()
            bits = rows["fingerprint"].to_numpy().view(np.uint64)
            start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            stop = np.append(start[1:], len(keys))
            links = []
            for low, high in zip(start[stop - start > 1], stop[stop - start > 1]):
                if most_compared is None:
                    links += [(nodes[low], n) for n in nodes[low + 1:high]]
                elif high - low <= most_compared:
                    links += _link_group(bits[low:high], nodes[low:high], most_bits)
                else:
                    yield table([], rows.iloc[low:high])
            if links:
                yield table(links)

        for batch in batches:
            if full is not None:
                same = batch["key"] == full
                if same.any():
                    yield table([], batch[same])
                    batch = batch[~same]
                full = full if same.all() else None
            rows = batch if held is None else pd.concat([held, batch])
            if not len(rows):
                continue
            last = rows["key"].to_numpy() == rows["key"].iloc[-1]
            yield from settle(rows[~last]) if not last.all() else ()
            held = rows[last]
            if most_compared is not None and len(held) > most_compared:
                yield table([], held)
                full, held = held["key"].iloc[0], None
        if held is not None:
            yield from settle(held)
    return run


def link(nodes: DataFrame, most_bits: int = 4, most_compared: int = MOST_COMPARED) -> DataFrame:
    """Links ``a, b`` between ``node``s whose distinct ``fingerprint``s differ in at most
    ``most_bits`` bits, an even number: enough of them to join all that are close, not
    every pair."""
    if most_bits % 2:
        raise ValueError("most_bits must be even, so that both sides can meet half way")
    spark = nodes.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "a long, b long, crowded long"

    def meet(keyed: DataFrame, compared: int | None) -> DataFrame:
        return (keyed.repartition(parts, "key").sortWithinPartitions("key", "node")
                .mapInPandas(_linker(most_bits, compared), schema))

    half = (most_bits // 2 + 1) // 2
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    keys = F.concat(_near(low, 32, half), F.transform(_near(high, 32, half), lambda k: k + F.lit(1 << 32)))
    met = meet(nodes.select(F.explode(keys).alias("key"), "node", "fingerprint"), most_compared).checkpoint()
    links, crowded = met.filter("crowded is null"), met.filter("crowded is not null")
    if not crowded.isEmpty():
        members = crowded.groupBy("crowded").agg(F.min("a").alias("node"))
        near = _near(F.col("crowded"), 64, most_bits // 2)
        links = links.unionByName(meet(members.select(
            F.explode(near).alias("key"), "node", F.col("crowded").alias("fingerprint")), None))
    return links.select("a", "b")


def group_near_copies(docs: DataFrame, shingle_words: int = 4, most_bits: int = 4, seed: int = 42,
                      id_col: str = "doc_id", text_col: str = "text", most_compared: int = MOST_COMPARED) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest id that can be reached over links of at most
    ``most_bits`` (an even number) differing bits. Ids are longs. Null and empty texts
    have fingerprint zero and are linked like others; repeated rows fall in one
    component; other columns are ignored.

    Equal fingerprints are merged first, so exact copies cost one row whatever their
    number. Fingerprints are computed once and written to the checkpoint folder.
    """
    own = fingerprints(docs, shingle_words, seed, id_col, text_col).checkpoint()
    nodes = own.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    joined = nodes.join(connect(link(nodes, most_bits, most_compared)), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return own.join(joined, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
