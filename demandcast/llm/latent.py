"""A latent space of weighted word counts, and a search in it for reworded passages.

The space comes from a randomised singular value decomposition. Its input has a row for each
passage, and every pass over the rows is a Spark job that sums partial products by word. Only
matrices of words by directions reach the driver, never the passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most directions of the space.
RANK = 256
#: Directions drawn beyond those kept, which sharpens the last ones.
_SPARE = 16
#: Words are dealt out in blocks of so many while products are summed.
_BLOCK = 1 << 12
#: Numbers that a task holds at once while it projects stretches.
_CELLS = 1 << 21


def _bags(rows: np.ndarray, values: np.ndarray, cuts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The weighted sum of ``vectors[rows]`` between every two neighbouring ``cuts``."""
    out = np.zeros((len(cuts) - 1, vectors.shape[1]), dtype=np.float32)
    for n, (low, high) in enumerate(zip(cuts, cuts[1:])):
        out[n] = values[low:high] @ vectors[rows[low:high]]
    return out


def _product(passages: DataFrame, columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The matrix of ``passages`` transposed, times itself, times ``basis``, which has a row for
    each of ``columns``."""
    size, rank = basis.shape
    blocks = -(-size // _BLOCK)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, values = [batch.column(c).flatten().to_numpy() for c in ("words", "weights")]
            if not len(words):
                continue
            words = np.searchsorted(columns, words)
            cuts = np.concatenate(([0], np.cumsum([len(x) for x in batch.column("words")])))
            image = _bags(words, values, cuts, basis)
            order = np.argsort(words, kind="stable")
            owner = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))[order]
            own, first = np.unique(words[order], return_index=True)
            sums = _bags(owner, values[order], np.append(first, len(words)), image)
            for block in np.unique(own // _BLOCK):
                inside = own // _BLOCK == block
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "words": [own[inside].astype(np.int32).tobytes()],
                                                  "sums": [sums[inside].tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                at = np.frombuffer(row["words"], dtype=np.int32) % _BLOCK
                whole = total.setdefault(row["block"], np.zeros((_BLOCK, rank), dtype=np.float32))
                whole[at] += np.frombuffer(row["sums"], dtype=np.float32).reshape(-1, rank)
        for block, whole in total.items():
            used = np.flatnonzero(whole.any(axis=1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "words": [(used + block * _BLOCK).astype(np.int32).tobytes()],
                                              "sums": [whole[used].tobytes()]})
    kinds = "block int, words binary, sums binary"
    summed = passages.mapInArrow(multiply, kinds).repartitionById(blocks, F.col("block")).mapInArrow(add, kinds)
    out = np.zeros((size, rank), dtype=np.float32)
    for row in summed.toLocalIterator():
        out[np.frombuffer(row["words"], dtype=np.int32)] = np.frombuffer(row["sums"], dtype=np.float32).reshape(-1, rank)
    return out


def decompose(passages: DataFrame, rank: int = RANK, seed: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The columns in use, their leading right singular vectors, and the singular values.

    ``passages`` has a matrix's rows as ``words`` (array<int>, each column once) and
    ``weights`` (array<float>). Directions without any weight are left out, so there may be
    fewer than ``rank``. The number of different columns must suit the driver.
    """
    columns = np.sort(passages.select(F.explode("words").alias("word")).distinct().toPandas()["word"].to_numpy(dtype=np.int32))
    if not len(columns):
        return columns, np.zeros((0, 0), dtype=np.float32), np.zeros(0)
    start = np.random.default_rng(seed).standard_normal((len(columns), min(len(columns), rank + _SPARE)), dtype=np.float32)
    basis = np.linalg.qr(_product(passages, columns, start))[0]
    basis = np.linalg.qr(_product(passages, columns, basis))[0]
    image = basis.T @ _product(passages, columns, basis)
    squares, turn = np.linalg.eigh((image + image.T) / 2)
    best = np.argsort(-squares)[:rank]
    best = best[squares[best] > 1e-5 * squares.max()]
    return columns, (basis @ turn[:, best]).astype(np.float32), np.sqrt(squares[best])


class LatentSearch:
    """Looks for stretches of text that point the same way as a passage, whatever their order."""

    def __init__(self, passages: list[np.ndarray], weights: np.ndarray, columns: np.ndarray, vectors: np.ndarray,
                 cosine: float, familiar: float):
        """``passages`` as the words' columns, all of them in ``columns``, for which ``vectors``
        has a row each; ``weights`` covers every word. ``familiar`` is the least share of a
        stretch's squared weight on words of any passage."""
        self.weights, self.cosine, self.familiar = weights, cosine, familiar
        # Words of no passage share the last row, which is zero.
        self.row = np.full(len(weights), len(columns), dtype=np.int32)
        self.row[columns] = np.arange(len(columns))
        self.vectors = np.vstack([vectors * weights[columns, None], np.zeros((1, vectors.shape[1]), dtype=np.float32)])
        self.classes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        lengths = np.array([1 << max(2, (len(p) - 1).bit_length()) for p in passages], dtype=np.int64)
        for length in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == length)
            images = np.stack([self.vectors[self.row[passages[i]]].sum(axis=0) for i in own])
            self.classes[length] = own, images / np.maximum(np.linalg.norm(images, axis=1, keepdims=True), 1e-9)

    def search(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(text, passage, begin, end)`` for several texts in one run of ``words``; text ``n``
        begins at ``first[n]``. Stretches are about as long as the passage and overlap."""
        rows, squares = self.row[words], self.weights[words].astype(np.float64) ** 2
        known = np.concatenate(([0], np.cumsum(np.where(rows < len(self.vectors) - 1, squares, 0))))
        every = np.concatenate(([0], np.cumsum(squares)))
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        place = np.arange(len(words)) - first[text]
        for length, (own, images) in self.classes.items():
            begin = np.flatnonzero(place % (length // 4) == 0)
            end = np.minimum(begin + length, first[text[begin] + 1])
            likely = known[end] - known[begin] >= self.familiar * (every[end] - every[begin])
            begin, end = begin[likely], end[likely]
            at_once = max(1, _CELLS // max(min(length, 64) * self.vectors.shape[1], len(own)))
            for low in range(0, len(begin), at_once):
                some, stop = begin[low:low + at_once], end[low:low + at_once]
                bags = np.zeros((len(some), self.vectors.shape[1]), dtype=np.float32)
                for offset in range(0, length, 64):
                    at = some[:, None] + np.arange(offset, min(length, offset + 64))
                    there = np.where(at < stop[:, None], rows[np.minimum(at, len(rows) - 1)], len(self.vectors) - 1)
                    bags += self.vectors[there].sum(axis=1)
                close = bags @ images.T >= self.cosine * np.maximum(np.linalg.norm(bags, axis=1, keepdims=True), 1e-9)
                for n, passage in zip(*np.nonzero(close)):
                    yield int(text[some[n]]), int(own[passage]), int(some[n]), int(stop[n])
