"""Sampled segmentations of texts into SentencePiece pieces, and exact decoding.

All ways to cut a word into pieces form a lattice. Forward filtering sums the
weights of the paths up to every place in it; backward sampling then walks from
the end and draws each piece in proportion to the paths that lead through it. A
draw depends only on the row's key, the word's place and the step, so the same row
gets the same pieces in any order, partitioning or rerun.

A piece never continues beyond a space, so a text's lattice falls apart into those
of its words, and the filter runs once for every distinct word of a batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from demandcast.llm.batches import bound_batches, keyed_text
from demandcast.llm.byte_windows import WindowHasher, mix

_WORD = re.compile(r" *[^ ]+| +")
#: Characters of text segmented at once within a task.
_CHARS_AT_ONCE = 2 << 20


class PieceLattice:
    """The vocabulary of a SentencePiece model with byte fallback, as byte strings.

    A byte-pair vocabulary ranks its pieces by frequency but gives no probabilities;
    by Zipf's law the piece of rank ``r`` weighs ``1 / (r + 2)``, raised to ``alpha``:
    a high ``alpha`` prefers long, frequent pieces, and 0 makes all paths alike.
    """

    def __init__(self, model: bytes, alpha: float = 1.0):
        from sentencepiece import SentencePieceProcessor
        vocabulary = SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.pieces: list[bytes] = [b""] * size
        self.byte_ids = np.full(256, -1, dtype=np.int32)
        by_length: dict[int, list[tuple[int, int, float]]] = {}
        for i in range(size):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.pieces[i] = bytes([int(piece[3:5], 16)])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                self.pieces[i] = piece.replace("▁", " ").encode()
        if (self.byte_ids < 0).any():
            raise ValueError("the model has no byte pieces, so not every text can be written in it")
        self._hasher = WindowHasher(1 << 16)
        self._tables = {}
        weights = -alpha * np.log(np.arange(size) + 2.0)
        self._byte_weight = float(weights.min()) - alpha
        for i, piece in enumerate(self.pieces):
            if len(piece) and self.byte_ids[piece[0]] != i and not re.search(rb"[^ ] ", piece):
                by_length.setdefault(len(piece), []).append((self._hash(piece), i, weights[i]))
        for length, entries in by_length.items():
            entries.sort()
            hashes = np.array([e[0] for e in entries], dtype=np.uint64)
            maybe = np.zeros(1 << 18, dtype=bool)  # rules out most strings without a search
            maybe[hashes >> np.uint64(46)] = True
            self._tables[length] = (maybe, hashes,
                                    np.array([e[1] for e in entries], dtype=np.int32),
                                    np.array([e[2] for e in entries]))

    def _hash(self, data: bytes) -> int:
        prefix = self._hasher.prefix(np.frombuffer(data, dtype=np.uint8))
        return int(self._hasher.hashes(prefix, slice(0, 1), slice(len(data), len(data) + 1))[0])

    def _edges(self, words: list[bytes]):
        """Every piece that fits somewhere in the words: the nodes (places between
        bytes) it leads from and to, its id and its weight. Word ``w`` has its first
        node at ``first[w]``."""
        lengths = np.array([len(w) for w in words])
        first = np.concatenate(([0], np.cumsum(lengths + 1)))
        data = np.frombuffer(b"\xff".join(words) + b"\xff", dtype=np.uint8)  # no text holds this byte
        left = np.repeat(first[1:] - 1, lengths + 1) - np.arange(len(data))
        self._hasher = self._hasher if len(data) <= self._hasher.longest else WindowHasher(2 * len(data))
        prefix = self._hasher.prefix(data)
        at = np.flatnonzero(left > 0)
        lead = (data & 0xC0) != 0x80
        width = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
        known = np.zeros(len(data), dtype=bool)
        found = []
        for length in sorted(self._tables):
            at = at[left[at] >= length]
            if not len(at):
                break
            here = at[lead[at]]
            maybe, hashes, ids, weights = self._tables[length]
            mine = self._hasher.hashes(prefix, here, here + length)
            hit = maybe[mine >> np.uint64(46)]
            here, mine = here[hit], mine[hit]
            spot = np.minimum(np.searchsorted(hashes, mine), len(hashes) - 1)
            hit = hashes[spot] == mine
            here, spot = here[hit], spot[hit]
            known[here[width[here] == length]] = True
            found.append((here, here + length, ids[spot], weights[spot]))
        starts = np.flatnonzero(lead & (left > 0))
        unknown = starts[~known[starts]]
        for k in range(4):
            here = unknown[width[unknown] > k] + k
            found.append((here, here + 1, self.byte_ids[data[here]], np.full(len(here), self._byte_weight)))
        return first, left, [np.concatenate(x) for x in zip(*found)]

    def sample(self, words: list[bytes], which: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a segmentation for every occurrence ``which[i]`` of a distinct word,
        from ``seeds[i]``. Returns all piece ids in order and their number for each
        occurrence."""
        first, left, (source, target, ids, weights) = self._edges(words)
        depth = np.arange(len(left)) - np.repeat(first[:-1], np.diff(first))
        order = np.lexsort((target, depth[target]))
        source, target, ids, weights = source[order], target[order], ids[order], weights[order]
        total = np.full(len(left), -np.inf)
        total[first[:-1]] = 0.0
        cuts = np.searchsorted(depth[target], np.arange(1, int(depth.max()) + 2))
        for low, high in zip(cuts[:-1], cuts[1:]):
            if low == high:
                continue
            paths = total[source[low:high]] + weights[low:high]
            nodes = target[low:high]
            new = np.flatnonzero(np.concatenate(([True], nodes[1:] != nodes[:-1])))
            best = np.maximum.reduceat(paths, new)
            size = np.diff(np.append(new, len(nodes)))
            total[nodes[new]] = best + np.log(np.add.reduceat(np.exp(paths - np.repeat(best, size)), new))
        share = np.exp(total[source] + weights - total[target])
        order = np.argsort(target, kind="stable")
        source, target, ids, share = source[order], target[order], ids[order], share[order]
        begin = np.searchsorted(target, np.arange(len(left) + 1))
        summed = np.concatenate(([0.0], np.cumsum(share)))
        upto = summed[1:] - summed[begin[target]]  # shares of a node's pieces so far; the last is 1
        scale = target + np.minimum(upto, 1.0)

        active = np.argsort(which, kind="stable")  # equal words together: their nodes are then at hand
        node = first[which[active] + 1] - 1
        steps = []
        while len(active):
            draw = mix(seeds[active] + np.uint64((len(steps) + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
            unit = (draw >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
            edge = np.searchsorted(scale, node + unit, side="right")
            edge = np.clip(edge, begin[node], begin[node + 1] - 1)
            steps.append((active, ids[edge]))
            node = source[edge]
            more = depth[node] > 0
            active, node = active[more], node[more]
        counts = np.zeros(len(which), dtype=np.int64)
        for some, _ in steps:
            counts[some] += 1
        ends = np.cumsum(counts)
        out = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.int32)
        for step, (some, pieces) in enumerate(steps):
            out[ends[some] - 1 - step] = pieces
        return out, counts

    def encode(self, texts: list[str], keys: list[str], seed: int) -> list[np.ndarray]:
        """A sampled segmentation of each text. As in SentencePiece, a space is put
        before the text, which decoding takes away again."""
        words, sizes = [], []
        for text in texts:
            own = _WORD.findall(" " + text)
            words += own
            sizes.append(len(own))
        which, distinct = pd.factorize(np.array(words, dtype=object))
        places = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rows = pd.util.hash_array(np.array(keys, dtype=object), categorize=False) ^ np.uint64(seed)
        seeds = mix(np.repeat(mix(rows), sizes) + places.astype(np.uint64))
        pieces, counts = self.sample([w.encode() for w in distinct], which, seeds)
        ends = np.concatenate(([0], np.cumsum(counts)))[np.cumsum(sizes)]
        return np.split(pieces, ends[:-1])

    def decode(self, pieces) -> str:
        """The text that the pieces came from, character for character."""
        return b"".join(map(self.pieces.__getitem__, pieces)).decode()[1:]


def sample_pieces(docs: DataFrame, model: bytes, seed: int = 0, alpha: float = 1.0, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, pieces, n_pieces, lossless``: a reproducible sampled segmentation of
    every row's whole text.

    ``model`` is the content of a SentencePiece model file with byte fallback; it
    travels with the tasks. ``lossless`` tells that decoding gave back the text, and
    holds for every row. Null and empty texts give the one space that SentencePiece
    puts first. Rows with the same key and text get the same pieces. Other columns
    are ignored, and nothing is shuffled.
    """
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(model, alpha)
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id")
            keys = [str(k) for k in ids.to_pylist()]
            at = 0
            while at < len(texts):
                stop, chars = at, 0
                while stop < len(texts) and (stop == at or chars + len(texts[stop]) <= _CHARS_AT_ONCE):
                    chars += len(texts[stop])
                    stop += 1
                cut = lattice.encode(texts[at:stop], keys[at:stop], seed)
                counts = np.array([len(c) for c in cut], dtype=np.int64)
                offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
                same = [lattice.decode(c.tolist()) == t for c, t in zip(cut, texts[at:stop])]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, stop - at), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(cut))),
                     pa.array(counts), pa.array(same)], ["doc_id", "pieces", "n_pieces", "lossless"])
                at = stop

    text = keyed_text(docs, id_col, text_col)
    kind = text.schema["doc_id"].dataType.simpleString()
    return text.mapInArrow(run, f"doc_id {kind}, pieces array<int>, n_pieces long, lossless boolean")
