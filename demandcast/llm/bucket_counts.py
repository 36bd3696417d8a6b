"""How often hashed items occur in a corpus, in a table of fixed size.

Items that share a bucket are counted together, so a count is never too low: what is rare
by its bucket is rare indeed. The table's size doesn't follow the corpus, so it can go to
every task; the larger the corpus, the less it tells items apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from demandcast.llm.byte_windows import mix

#: Buckets that travel as one row.
_SLICE = 1 << 16


def bucket_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def count_buckets(docs: DataFrame, hashes: Callable[[pd.DataFrame], Iterator[np.ndarray]], bits: int, most: int,
                  pack: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The counts of ``2 ** bits`` buckets, none above ``most``, after ``pack`` has turned
    each run of them into bytes of a fixed length.

    ``hashes`` gives the items of a batch of rows as arrays of 64-bit hashes. Each task
    counts into a table of its own; the tables are added up slice by slice.
    """
    kind = np.min_scalar_type(most)
    slices = max(1, (1 << bits) // _SLICE)
    width = (1 << bits) // slices

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(1 << bits, dtype=kind)
        for batch in batches:
            for items in hashes(batch):
                at, n = np.unique(bucket_of(items, bits), return_counts=True)
                table[at] = np.minimum(table[at] + n, most)
        for number, part in enumerate(table.reshape(slices, width)):
            if part.any():
                yield pd.DataFrame({"slice": [number], "counts": [zlib.compress(part.tobytes(), 1)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch["slice"], batch["counts"]):
                part = np.frombuffer(zlib.decompress(counts), dtype=kind).astype(np.int64)
                sums[number] = np.minimum(sums.get(number, 0) + part, most).astype(kind)
        for number, part in sums.items():
            yield pd.DataFrame({"slice": [number], "counts": [pack(part).tobytes()]})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "slice int, counts binary"
    rows = docs.mapInPandas(count, schema).repartition(parts, "slice").mapInPandas(add, schema).collect()
    empty = pack(np.zeros(width, dtype=kind))
    packed = np.tile(empty, (slices, 1))
    for row in rows:
        packed[row["slice"]] = np.frombuffer(row["counts"], dtype=empty.dtype)
    return packed.ravel()


def keep_likely(rows: DataFrame, id_col: str, wanted: DataFrame, bits: int = 24) -> DataFrame:
    """``rows`` without most of those whose id is not in ``wanted``, ahead of a join that
    would otherwise shuffle them all. Ids are longs; rows without one go too."""
    def bucket(ids: np.ndarray) -> np.ndarray:
        return bucket_of(mix(ids.astype(np.int64).view(np.uint64)), bits)

    marks = rows.sparkSession.sparkContext.broadcast(count_buckets(
        wanted.select(id_col).dropna(), lambda batch: iter([mix(batch[id_col].to_numpy().view(np.uint64))]), bits, 1, np.packbits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(id_col).is_valid())
            at = bucket(batch.column(id_col).to_numpy(zero_copy_only=False))
            yield batch.filter(pa.array(marks.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1))
    return rows.mapInArrow(run, rows.schema)
