"""Removing passages that an earlier document already holds, byte for byte.

Every string of ``length`` bytes that also starts in a document with a smaller id
goes, as a suffix array of the whole corpus would show it. Only the first ``length``
bytes of a suffix matter for that, so suffixes are never sorted further. They are
told apart in passes by ever longer digits, the most significant first, and drop out
as soon as nobody else shares theirs:

1. The digit of a suffix is the least hash among the ``DIGIT``-byte strings within its
   window. Neighbouring suffixes mostly have the same one, so a whole run of them
   travels as one row, with one hash of all the bytes that the run covers. Runs equal
   in all their bytes are settled here: only the first document keeps them.
2. Of the runs left, those that share their digit with another document are split into
   single windows, which are compared in full. Equal groups are the repeated windows.

Each pass deals its runs out by digit, so equal windows always meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.batches import bound_batches, keyed_text
from demandcast.llm.byte_windows import WindowHasher, sliding_min

#: Bytes in a digit of the first pass.
DIGIT = 24
#: Bytes hashed at once within a task.
_SEGMENT = 1 << 20
_RUNS = ("part int, docs array<long>, blocks array<int>, digits array<int>, runs array<long>, "
         "starts array<smallint>, sizes array<tinyint>")
#: Starts travel as places within blocks of this many bits. An entry of ``blocks`` has the
#: number of the block and, in as many low bits, one less than the number of runs in it.
_BLOCK_BITS = 15
_WINDOWS = "part int, docs array<long>, starts array<int>, sizes array<tinyint>, windows array<long>"
#: A span's ``place`` has its start in the upper 32 bits and its stop in the lower ones.
_SPANS = "doc_id long, place long, digit long"


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Ids and UTF-8 bytes of a batch."""
    column = batch.column("text")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    for doc, low, high in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
        yield doc, data[low:high]


def _segments(batch: pa.RecordBatch, length: int) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Groups of ``(doc_id, offset, bytes)`` of about a megabyte. Longer texts are cut so
    that every window lies whole in one piece."""
    group, size = [], 0
    for doc, data in _texts(batch):
        for at in range(0, max(0, len(data) - length + 1), _SEGMENT):
            piece = data[at:at + _SEGMENT + length - 1]
            group.append((doc, at, piece))
            size += len(piece)
            if size >= _SEGMENT:
                yield group
                group, size = [], 0
    if group:
        yield group


def _runs_of(group: list[tuple[int, int, np.ndarray]], length: int, hasher: WindowHasher):
    """Runs of neighbouring windows with the same digit: doc, start, number of windows,
    digit, and the hash of all bytes of the run."""
    data = np.concatenate([p for _, _, p in group])
    sizes = np.array([len(p) for _, _, p in group])
    begins = np.cumsum(sizes) - sizes
    width = length - DIGIT + 1
    prefix = hasher.prefix(data)
    least = sliding_min(hasher.hashes(prefix, slice(0, len(data) - DIGIT + 1), slice(DIGIT, len(data) + 1)), width)
    change = np.concatenate(([True], least[1:] != least[:-1]))
    change[begins[1:][begins[1:] < len(change)]] = True
    # In periodic text a digit can last for long; such a run is cut, so that sizes stay small.
    most = min(width, 127)
    first = np.flatnonzero(change)
    at = np.arange(len(change)) - np.repeat(first, np.diff(np.append(first, len(change))))
    first = np.flatnonzero(at % most == 0)
    stop = np.append(first[1:], len(change))
    piece = np.searchsorted(begins, first, side="right") - 1
    stop = np.minimum(stop, (begins + sizes)[piece] - length + 1)  # windows end within their piece
    real = stop > first
    first, stop, piece = first[real], stop[real], piece[real]
    docs = np.array([d for d, _, _ in group], dtype=np.int64)
    offsets = np.array([o for _, o, _ in group], dtype=np.int64)
    return (docs[piece], first - begins[piece] + offsets[piece], stop - first, least[first],
            hasher.hashes(prefix, first, stop - 1 + length))


def _after_first(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which rows have a key that also belongs to a smaller document."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    least = docs[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    out = np.empty(len(keys), dtype=bool)
    out[order] = docs > least
    return out


def _lists(values: np.ndarray, cuts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))


def _by_block(part: np.ndarray, docs: np.ndarray, start: np.ndarray, parts: np.ndarray):
    """Documents and blocks within each part, for rows sorted by part, document and start."""
    block = start >> _BLOCK_BITS
    new = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (docs[1:] != docs[:-1])
                                         | (block[1:] != block[:-1]))))
    counts = np.diff(np.append(new, len(docs)))
    cuts = np.append(np.searchsorted(part[new], parts), len(new))
    return _lists(docs[new], cuts, pa.int64()), _lists(block[new] << _BLOCK_BITS | counts - 1, cuts, pa.int32())


def _spans(docs, start, stop, digit) -> pa.RecordBatch:
    """Spans as rows, touching ones of a document with no digit left merged."""
    order = np.lexsort((start, docs, digit))
    docs, start, stop, digit = docs[order], start[order], stop[order], digit[order]
    joined = (docs[1:] == docs[:-1]) & (digit[1:] == -1) & (digit[:-1] == -1) & (start[1:] <= stop[:-1])
    new = np.flatnonzero(np.concatenate(([True], ~joined)))
    place = start[new].astype(np.int64) << 32 | np.maximum.reduceat(stop, new)
    return pa.RecordBatch.from_arrays([pa.array(docs[new]), pa.array(place, pa.int64()), pa.array(digit[new], pa.int64())],
                                      ["doc_id", "place", "digit"])


def _listed_spans(spans: list[dict] | None) -> Iterator[tuple[int, int, int]]:
    """Start, stop and digit of each span of a document."""
    for s in spans or ():
        yield s["place"] >> 32, s["place"] & 0xFFFFFFFF, s["digit"]


def _emit_runs(parts: int, length: int):
    """First pass, before the shuffle. Runs that an earlier document of the same batch
    has are settled at once, so a passage that is everywhere leaves few rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WindowHasher(2 * _SEGMENT + length)
        for batch in batches:
            found = [_runs_of(g, length, hasher) for g in _segments(batch, length)]
            if not found:
                continue
            docs, start, size, digit, whole = [np.concatenate(x) for x in zip(*found)]
            settled = _after_first(whole, docs)
            # A settled run needs no comparing: it goes anywhere, marked by a negative size.
            part = np.where(settled, docs % parts, (digit % np.uint64(parts)).astype(np.int64))
            size = np.where(settled, -size, size)
            # Nor are its hashes read again; zeros take less room in the shuffle.
            whole[settled] = 0
            digit[settled] = 0
            order = np.lexsort((start, docs, part))
            docs, start, size, part = docs[order], start[order], size[order], part[order]
            rest = (digit[order] // np.uint64(parts)).astype(np.uint32).view(np.int32)
            own = np.unique(part)
            cuts = np.append(np.searchsorted(part, own), len(part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int32()), *_by_block(part, docs, start, own), _lists(rest, cuts, pa.int32()),
                 _lists(whole[order].view(np.int64), cuts, pa.int64()), _lists(start & (1 << _BLOCK_BITS) - 1, cuts, pa.int16()),
                 _lists(size, cuts, pa.int8())],
                ["part", "docs", "blocks", "digits", "runs", "starts", "sizes"])
    return run


def _gather(batches: Iterator[pa.RecordBatch], names: list[str]) -> dict[str, np.ndarray] | None:
    """All lists of a task's rows, one after the other."""
    kept = list(batches)
    if not sum(b.num_rows for b in kept):
        return None
    return {n: np.concatenate([b.column(n).flatten().to_numpy(zero_copy_only=False) for b in kept]) for n in names}


def _compare_runs(parts: int, length: int):
    """First pass, after the shuffle: settle equal runs, and pass on those that only
    share their digit with another document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _gather(batches, ["docs", "blocks", "digits", "runs", "starts", "sizes"])
        if rows is None:
            return
        block, counts = rows["blocks"] >> _BLOCK_BITS, (rows["blocks"] & (1 << _BLOCK_BITS) - 1) + 1
        docs = np.repeat(rows["docs"], counts)
        start = (np.repeat(block, counts) << _BLOCK_BITS) + rows["starts"]
        size, digit = rows["sizes"].astype(np.int32), rows["digits"]
        settled = size < 0
        open_ = np.flatnonzero(~settled)
        settled[open_] = _after_first(rows["runs"][open_], docs[open_])
        size = np.abs(size)
        open_ = np.flatnonzero(~settled)
        later = _after_first(digit[open_], docs[open_])
        shared = open_[np.isin(digit[open_], digit[open_[later]])]
        done = np.flatnonzero(settled)
        both = np.concatenate((done, shared))
        key = np.concatenate((np.full(len(done), -1), digit[shared].view(np.uint32).astype(np.int64)))
        if len(both):
            yield _spans(docs[both], start[both], start[both] + size[both] + length - 1, key)
    return run


def _emit_windows(parts: int, length: int):
    """Second pass, before the shuffle: the hashes of all windows in the runs left. They
    are dealt out by the runs' digits, so a run stays together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WindowHasher(2 * _SEGMENT + length)
        for batch in batches:
            out = []
            for (doc, data), spans in zip(_texts(batch), batch.column("spans").to_pylist()):
                for start, stop, digit in _listed_spans(spans):
                    if digit >= 0:
                        prefix = hasher.prefix(data[start:stop])
                        hashes = hasher.hashes(prefix, slice(0, len(prefix) - length), slice(length, len(prefix)))
                        out.append((digit % parts, doc, start, hashes))
            if not out:
                continue
            out.sort(key=lambda x: x[:3])
            part = np.array([x[0] for x in out])
            own = np.unique(part)
            cuts = np.append(np.searchsorted(part, own), len(part))
            sizes = np.array([len(x[3]) for x in out])
            ends = np.concatenate(([0], np.cumsum(sizes)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int32()), _lists(np.array([x[1] for x in out]), cuts, pa.int64()),
                 _lists(np.array([x[2] for x in out]), cuts, pa.int32()), _lists(sizes, cuts, pa.int8()),
                 _lists(np.concatenate([x[3] for x in out]).view(np.int64), ends[cuts], pa.int64())],
                ["part", "docs", "starts", "sizes", "windows"])
    return run


def _compare_windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _gather(batches, ["docs", "starts", "sizes", "windows"])
        if rows is None:
            return
        sizes = rows["sizes"].astype(np.int64)
        docs = np.repeat(rows["docs"], sizes)
        start = np.repeat(rows["starts"] - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(docs))
        again = _after_first(rows["windows"], docs)
        docs, start = docs[again], start[again]
        if len(docs):
            yield _spans(docs, start, start + length, np.full(len(docs), -1))
    return run


def _cut(length: int):
    """Take the spans out of the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for (doc, data), spans in zip(_texts(batch), batch.column("spans").to_pylist()):
                kept, at, removed, n = [], 0, 0, 0
                reached = -1
                for low, high in sorted((a, b) for a, b, digit in _listed_spans(spans) if digit < 0):
                    n += low > reached
                    if high > at:
                        kept.append(data[at:low])
                        removed += high - max(at, low)
                        at = high
                    reached = max(reached, high)
                kept.append(data[at:])
                rest = b"".join(x.tobytes() for x in kept)
                rows.append((doc, len(data), removed, n, hashlib.sha256(rest).hexdigest(), rest))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x)) for x in zip(*rows)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every document.

    ``kept`` holds the bytes outside all strings of ``length`` bytes (more than ``DIGIT``)
    that also start in a document with a smaller id, judged on the texts as given;
    ``n_spans`` counts the removed stretches. Ids must be unique longs; a row without one stays
    whole and takes nothing from others. Null, empty and short
    texts lose nothing; a string repeated only within its own document stays; of equal
    texts the first stays. Other columns are ignored.

    Texts are shuffled once, by id; all passes read that same exchange.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    every = keyed_text(docs, id_col, text_col)
    texts = every.filter("doc_id is not null").repartition(parts, "doc_id")
    whole = F.encode("text", "UTF-8")
    nameless = every.filter("doc_id is null").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2(whole, 256).alias("kept_sha256"), whole.alias("kept"))

    def listed(spans: DataFrame) -> DataFrame:
        return spans.groupBy("doc_id").agg(F.collect_list(F.struct("place", "digit")).alias("spans"))

    runs = texts.mapInArrow(_emit_runs(parts, length), _RUNS).repartitionById(parts, F.col("part"))
    spans = listed(runs.mapInArrow(_compare_runs(parts, length), _SPANS))
    # A left join, as below: an inner one would filter the texts before their exchange,
    # which Spark then could not read twice.
    windows = (texts.join(spans.hint("shuffle_hash"), "doc_id", "left")
               .mapInArrow(_emit_windows(parts, length), _WINDOWS)
               .repartitionById(parts, F.col("part")))
    more = listed(windows.mapInArrow(_compare_windows(length), _SPANS)).withColumnRenamed("spans", "more")
    none = F.array().cast("array<struct<place:bigint,digit:bigint>>")
    return (texts.join(spans.hint("shuffle_hash"), "doc_id", "left").join(more.hint("shuffle_hash"), "doc_id", "left")
            .select("doc_id", "text", F.concat(F.coalesce("spans", none), F.coalesce("more", none)).alias("spans"))
            .mapInArrow(_cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                        "kept binary").unionByName(nameless))
