"""Documents that share most of their word shingles, found exactly.

The Jaccard distance of two shingle sets (one less their similarity) is a metric, but
unrelated texts all lie at distance one, where no pivot can tell them apart. Regions are
therefore formed around pivots that a document provably has in reach: of two sets that
are similar enough, each has a common shingle among its few rarest, and all documents
with that shingle among their rarest join the region of the smallest of them.

Within a region, documents are joined by their distances. Each comparison of a pivot with
all others yields windows: by the triangle inequality, only documents whose distances to
the pivot differ by little can be close to each other. What has been reached over links is
not compared again. A large region is split, and every two of its parts meet in one task.

In a large corpus most texts share some shingle by chance. Documents therefore meet as
small bitmaps first, whose differences are never more than those of the sets, and only
those that may have a partner come with all their shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.batches import bound_batches, keyed_text, map_keyed
from demandcast.llm.bucket_counts import bucket_of, count_buckets, keep_likely
from demandcast.llm.byte_windows import mix
from demandcast.llm.components import connect

#: Shingles are counted in ``2 ** RARITY_BITS`` buckets to tell rare ones from common ones.
RARITY_BITS = 24
#: Shingles that one part of a region may hold, each document counting for some more.
PART_SHINGLES, _EACH = 1 << 22, 1 << 10
_FACTOR = 0x9E3779B97F4A7C15


def shingle_sets(texts: pd.Series, words: int) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted 64-bit hashes. Letters A-Z are
    lower-cased; a text with fewer words is one shingle, one without words has none."""
    split = [t.encode().lower().split() for t in texts]  # of bytes: only ASCII letters and spaces
    codes, distinct = pd.factorize(np.array([w for own in split for w in own] + [b""], dtype=object))
    flat = np.array([xxhash.xxh64_intdigest(w) for w in distinct], dtype=np.uint64)[codes[:-1]]
    factors = np.array([pow(_FACTOR, i + 1, 1 << 64) for i in range(words)], dtype=np.uint64)
    n = max(0, len(flat) - words + 1)
    rolled = mix(sum((flat[i:i + n] * f for i, f in enumerate(factors)), np.zeros(n, dtype=np.uint64)))
    sets, start = [], 0
    for own in split:
        stop = start + len(own)
        if len(own) >= words:
            sets.append(np.unique(rolled[start:stop - words + 1]))
        else:
            whole = (flat[start:stop] * factors[:len(own)]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(own))
            sets.append(mix(whole)[:len(own)])
        start = stop
    return sets


def _digest(shingles: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)


def _overlaps(place: np.ndarray, starts: np.ndarray, sizes: np.ndarray, of: int, others: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How many shingles the set ``of`` shares with each of ``others``. ``place`` numbers
    the region's shingles, set after set; ``seen`` is scratch space, all false."""
    own = place[starts[of]:starts[of] + sizes[of]]
    seen[own] = True
    stops = np.cumsum(sizes[others])
    at = np.arange(stops[-1]) + np.repeat(starts[others] - stops + sizes[others], sizes[others])
    shared = np.add.reduceat(seen[place[at]], stops - sizes[others], dtype=np.int64)
    seen[own] = False
    return shared


def link_region(sets: list[np.ndarray], percent: int, pivots: int = 8) -> list[tuple[int, int]]:
    """Links that join, directly or in steps, all sets whose common shingles make up
    ``percent`` of all their shingles; fewer than there are sets, none of them empty."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, place = np.unique(np.concatenate(sets), return_inverse=True)
    seen = np.zeros(len(distinct), dtype=bool)
    reach = 1 - percent / 100 + 1e-9
    known = np.zeros((0, len(sets)))  # distances to the pivots
    links, rest = [], np.arange(len(sets))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            everyone = len(known) < pivots
            near = np.arange(len(sets)) if everyone else rest[
                (np.abs(known[:, rest] - known[:, [at]]) <= reach).all(axis=0)
                & (100 * np.minimum(sizes[rest], sizes[at]) >= percent * np.maximum(sizes[rest], sizes[at]))]
            if not len(near):
                continue
            shared = _overlaps(place, starts, sizes, at, near, seen)
            union = sizes[near] + sizes[at] - shared
            if everyone:
                known = np.vstack([known, 1 - shared / union])
            linked = np.intersect1d(near[100 * shared >= percent * union], rest, assume_unique=True)
            links += [(at, i) for i in linked]
            reached += list(linked)
            rest = np.setdiff1d(rest, linked, assume_unique=True)
    return links


def _bitmap(shingles: np.ndarray) -> bytes:
    """For each bucket of shingles whether the set has an odd number there. There are about
    as many buckets as shingles, and half of them are the two halves' XOR."""
    bits = max(64, 1 << int(len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def may_have_partner(bitmaps: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets differ from another one in few enough places, by their bitmaps."""
    found = np.zeros(len(sizes), dtype=bool)
    lengths = np.array([len(b) for b in bitmaps])
    for length in np.unique(lengths):
        at = np.flatnonzero((lengths == length) | (lengths == 2 * length))  # others are too small or large
        rows = [np.frombuffer(bitmaps[i], dtype=np.uint64).reshape(-1, length // 8) for i in at]
        table = np.array([np.bitwise_xor.reduce(r, axis=0) for r in rows])
        for i in np.flatnonzero(lengths[at] == length):
            apart = np.bitwise_count(table ^ table[i]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * apart <= (100 - percent) * (sizes[at] + sizes[at[i]])
            near[i] = False
            found[at[near]] = True
            found[at[i]] |= near.any()
    return found


def _by_cell(settle: Callable[[pd.DataFrame], pd.DataFrame]):
    """Calls ``settle`` with each cell's rows, which come sorted by cell."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, cell = [], None
        for batch in batches:
            for now, rows in batch.groupby(["pivot", "low", "high"], sort=False):
                if now != cell and held:
                    yield settle(pd.concat(held).drop_duplicates("node"))
                    held = []
                cell = now
                held.append(rows)
        if held:
            yield settle(pd.concat(held).drop_duplicates("node"))
    return run


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                 part_shingles: int = PART_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked if the shingles of ``words`` words that they have in common
    are ``percent`` of those that either has, or more; ``component_id`` is the smallest id
    that can be reached over links. Ids are longs. Null and blank texts have no shingles
    and are linked with nothing. Repeated rows fall in one component; a row without an id
    gets its component from its text alone. Other columns are ignored.

    Equal sets are merged before anything else. Shingles are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = keyed_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))

    def all_shingles(batch: pd.DataFrame) -> Iterator[np.ndarray]:
        yield np.concatenate([np.zeros(0, dtype=np.uint64), *shingle_sets(batch["text"], words)])
    # One byte for each bucket: eight steps for every doubling of the count.
    rarity = spark.sparkContext.broadcast(count_buckets(
        texts.select("text"), all_shingles, RARITY_BITS, (1 << 16) - 1, lambda n: (8 * np.log2(n + 1.0)).astype(np.uint8)))

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = set()  # copies need no keys of their own
        for batch in batches:
            keys, digests, sizes, bitmaps = [], [], [], []
            for shingles in shingle_sets(batch["text"], words):
                digest, n = _digest(shingles), len(shingles)
                by_rarity = [] if digest in known else np.argsort(rarity.value[bucket_of(shingles, RARITY_BITS)], kind="stable")
                keys.append(shingles.view(np.int64)[by_rarity[:n - -(-percent * n // 100) + 1]] if len(by_rarity) else [])
                digests.append(digest)
                sizes.append(n)
                bitmaps.append(None if digest in known else _bitmap(shingles))
                known.add(digest)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "node": digests, "n_shingles": sizes, "keys": keys, "bitmap": bitmaps})
    own = map_keyed(texts, "doc_id", rarest, "node long, n_shingles long, keys array<long>, bitmap binary").checkpoint()
    # A document has a shingle once, so even one that all have is a small part of the rows.
    sharing = Window.partitionBy("key")
    members = (own.select(F.explode("keys").alias("key"), "node", "n_shingles")
               .withColumns({"pivot": F.min("node").over(sharing), "last": F.max("node").over(sharing)})
               .filter("pivot < last").select("pivot", "node", "n_shingles").distinct().checkpoint())
    first = (own.filter("n_shingles > 0").groupBy("node")
             .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.max("bitmap").alias("bitmap")).checkpoint())
    # A region's parts: every two of them form a cell, and so does a part that is alone.
    parts = members.groupBy("pivot").agg(F.ceil(F.sum(F.col("n_shingles") + _EACH) / part_shingles).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    met = (members.select("pivot", "node").join(parts, "pivot").select("pivot", "node", part.alias("part"), others.alias("other"))
           .select("pivot", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node")
           .join(first.select("node", "n_shingles", "bitmap"), "node"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cell, cell_type = ["pivot", "low", "high"], "pivot long, low int, high int"

    def in_cells(rows: DataFrame) -> DataFrame:
        return rows.repartition(n, *cell).sortWithinPartitions(*cell, "node")

    def sieve(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[[*cell, "node"]][may_have_partner(list(rows["bitmap"]), rows["n_shingles"].to_numpy(), percent)]
    placed = (in_cells(met).mapInPandas(_by_cell(sieve), f"{cell_type}, node long")
              .groupBy("node").agg(F.collect_list(F.struct(*cell)).alias("cells")))
    wanted = first.select("node", "doc_id").join(placed, "node").filter("doc_id is not null").checkpoint()

    def with_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets(batch["text"], words)
            same = [_digest(s) == node for s, node in zip(sets, batch["node"])]  # ids may repeat with other texts
            yield batch.assign(shingles=[s.tobytes() for s in sets])[["node", "cells", "shingles"]][same]

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = rows["node"].to_numpy()
        links = link_region([np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]], percent) if len(rows) > 1 else []
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pd.DataFrame({"a": nodes[a], "b": nodes[b]})
    filled = (keep_likely(texts, "doc_id", wanted).join(wanted, "doc_id").select("node", "cells", "text")
              .mapInPandas(with_shingles, f"node long, cells array<struct<{cell_type}>>, shingles binary")
              .select(F.explode("cells").alias("cell"), "node", "shingles").select("cell.*", "node", "shingles"))
    links = in_cells(filled).mapInPandas(_by_cell(link), "a long, b long")
    # Components are named after a set; each gets the smallest id of its documents.
    named = first.join(connect(links), "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = named.join(smallest, "component").select("node", "component_id").checkpoint()
    return own.select("doc_id", "node", "n_shingles").join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
