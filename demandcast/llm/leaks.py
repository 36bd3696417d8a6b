"""Finding benchmark passages in a corpus, also where words were changed.

A passage counts as found where most of its words appear in order and close together, and
so do most of its rarest words, which tell an answer from mere boilerplate. The rarest words
of all passages therefore serve as an index: every document is looked up word by word, and
wherever enough rare words of one passage meet, the text there is read. What the index leaves
out can't meet the definition, however many passages there are and however short they are.

Reworded passages, with parts in another order or many words replaced, are looked for in a
latent space of the passages (see ``latent``). Stretches close to a passage there count if
they keep some of its order and most of its rarest words, which stand for the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.batches import bound_batches, keyed_text
from demandcast.llm.byte_windows import WindowHasher
from demandcast.llm.latent import LatentSearch, decompose

#: Words are counted in so many buckets.
BUCKETS = 1 << 16
#: Words more frequent than this carry little weight.
COMMON = 1e-3
#: Benchmark passages that are searched for in one pass over the corpus.
AT_ONCE = 5_000
#: What a reworded passage needs: closeness in the latent space, the share of a stretch's
#: weight on words of any passage, of the item's words in order, and of its rarest third.
COSINE, FAMILIAR, IN_ORDER, ANSWER = 0.6, 0.3, 0.35, 0.6
_BYTES_AT_ONCE = 1 << 21
#: Found rare words that are sorted together; more are split by document.
_HITS_AT_ONCE = 1 << 22
_SPACE = 32
#: ASCII letters in lower case and digits; everything else in ASCII parts words.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() and not 65 <= c <= 90 else c + 32 if 65 <= c <= 90 else _SPACE
              for c in range(256))


class _Words:
    """The words of several texts in one run: hash and bucket of each, and where texts begin."""

    def __init__(self, texts: list[bytes], hasher: WindowHasher):
        self.data = b" ".join(texts).translate(_FOLD)
        data = np.frombuffer(self.data, dtype=np.uint8)
        inside = np.concatenate(([False], data != _SPACE, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        if len(data) > hasher.longest:
            hasher = WindowHasher(len(data))
        self.hashes = hasher.hashes(hasher.prefix(data), self.starts, self.ends)
        self.buckets = (self.hashes % np.uint64(BUCKETS)).astype(np.int64)
        sizes = np.array([len(t) + 1 for t in texts])
        self.first = np.append(np.searchsorted(self.starts, np.cumsum(sizes) - sizes), len(self.starts))

    def between(self, low: int, high: int) -> list[bytes]:
        return self.data[self.starts[low]:self.ends[high - 1]].split() if high > low else []


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts in groups of about two megabytes."""
    ids, texts, size = [], [], 0
    for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
        ids.append(doc)
        texts.append(text.as_buffer().to_pybytes())
        size += len(texts[-1])
        if size >= _BYTES_AT_ONCE:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def word_weights(texts: DataFrame) -> np.ndarray:
    """The inverse frequency of each bucket's words in the whole corpus, damped: near zero
    for words much more frequent than ``COMMON``, above it logarithmic."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WindowHasher(2 * _BYTES_AT_ONCE), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, group in _groups(batch):
                total += np.bincount(_Words(group, hasher).buckets, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counts = np.zeros(BUCKETS)
    summed = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[summed["bucket"]] = summed["n"]
    return np.log1p(COMMON * max(1.0, counts.sum()) / np.maximum(counts, 0.5)).astype(np.float32)


def passage_rows(items: DataFrame, weights: np.ndarray) -> DataFrame:
    """``words, weights`` for each row of ``text``: its buckets and their weighted counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WindowHasher(_BYTES_AT_ONCE)
        for batch in batches:
            rows = [np.unique(_Words([text.encode()], hasher).buckets, return_counts=True) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b.astype(np.int32) for b, _ in rows], pa.list_(pa.int32())),
                 pa.array([(n * weights[b]).astype(np.float32) for b, n in rows], pa.list_(pa.float32()))], ["words", "weights"])
    return items.select("text").mapInArrow(run, "words array<int>, weights array<float>")


def common_words(item: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence, one bit for each word of the item."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for word in text:
        if match := row & places.get(word, 0):
            row = (row + match | row - match) & full
    return len(item) - row.bit_count()


class _Searcher:
    """Looks for a set of benchmark items in texts."""

    def __init__(self, items: pd.DataFrame, weights: np.ndarray, overlap: float, space: list[np.ndarray]):
        self.overlap, self.hasher = overlap, WindowHasher(2 * _BYTES_AT_ONCE)
        self.ids, self.words, self.rare = [], [], []
        hashes, owners, places, buckets, self.answer = [], [], [], [], []
        for item_id, text in zip(items["item_id"], items["text"]):
            found = _Words([text.encode()], self.hasher)
            if not (length := len(found.hashes)):
                continue
            words = found.between(0, length)
            by_weight = np.argsort(-weights[found.buckets], kind="stable")
            rarest = by_weight[:max(1, length // 4)]
            hashes.append(found.hashes[rarest])
            owners.append(np.full(len(rarest), len(self.ids)))
            places.append(rarest)
            self.ids.append(item_id)
            self.words.append(words)
            self.rare.append([words[i] for i in rarest])
            self.answer.append({words[i] for i in by_weight[:max(4, length // 3)]})
            buckets.append(found.buckets)
        joined = [np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (hashes, owners, places)]
        order = np.argsort(joined[0], kind="stable")
        self.hashes, self.owner, self.place = [x[order] for x in joined]
        self.hashes = self.hashes.astype(np.uint64)
        self.known = np.zeros(BUCKETS, dtype=bool)
        self.known[(self.hashes % np.uint64(BUCKETS)).astype(np.int64)] = True
        self.length = np.array([len(x) for x in self.words], dtype=np.int64)
        #: Rare words that must be there.
        self.need = np.array([max(1, ceil(overlap * len(x) - 1e-9)) for x in self.rare], dtype=np.int64)
        #: Stretches that begin within so many words of each other are read at once.
        self.step = np.maximum(1, self.length // 8)
        self.latent = LatentSearch(buckets, weights, *space, COSINE, FAMILIAR)

    def search(self, ids: list, texts: list[bytes]) -> Iterator[tuple]:
        """``(doc_id, item_id, share of the item's words found in order)``."""
        words = _Words(texts, self.hasher)
        at = np.flatnonzero(self.known[words.buckets])
        low = np.searchsorted(self.hashes, words.hashes[at])
        times = np.searchsorted(self.hashes, words.hashes[at], side="right") - low
        if (hits := int(times.sum())) > _HITS_AT_ONCE and len(texts) > 1:
            half = len(texts) // 2
            yield from self.search(ids[:half], texts[:half])
            yield from self.search(ids[half:], texts[half:])
            return
        entry = np.arange(hits) + np.repeat(low - np.cumsum(times) + times, times)
        at, item = np.repeat(at, times), self.owner[entry]
        order = np.argsort(item, kind="stable")
        at, item, place = at[order], item[order], self.place[entry][order]
        doc = np.searchsorted(words.first, at, side="right") - 1
        # Keep rare words that stand with enough others of the same item.
        first = np.arange(hits)
        last = first + self.need[item] - 1
        first, last = first[last < hits], last[last < hits]
        together = ((item[first] == item[last]) & (doc[first] == doc[last])
                    & (at[last] - at[first] < 2 * self.length[item[first]] + self.step[item[first]]))
        edges = np.bincount(first[together], minlength=hits + 1) - np.bincount(last[together] + 1, minlength=hits + 1)
        kept = np.flatnonzero(np.cumsum(edges)[:hits])
        at, item, place, doc = at[kept], item[kept], place[kept], doc[kept]
        # A copy may hold as many new words as old ones, on either side of a rare word.
        starts = np.unique(np.stack([doc, item, (at - 2 * place) // self.step[item]], axis=1), axis=0)
        done: dict[tuple[int, int], float] = {}
        for doc, item, start in starts.tolist():
            if done.get((doc, item)) == 1:
                continue
            length, step = len(self.words[item]), int(self.step[item])
            begin = start * step
            own = words.between(max(int(words.first[doc]), begin),
                                min(int(words.first[doc + 1]), begin + step + 2 * length))
            there = set(own)
            if sum(w in there for w in self.rare[item]) / len(self.rare[item]) < self.overlap:
                continue
            share = common_words(self.words[item], own) / length
            if share >= self.overlap:
                done[doc, item] = max(share, done.get((doc, item), 0))
        for doc, item, begin, end in self.latent.search(words.buckets, words.first):
            if (doc, item) in done:
                continue
            around = int(self.length[item]) // 4
            own = words.between(max(int(words.first[doc]), begin - around), min(int(words.first[doc + 1]), end + around))
            if len(self.answer[item].intersection(own)) < ANSWER * len(self.answer[item]):
                continue
            share = common_words(self.words[item], own) / len(self.words[item])
            if share >= IN_ORDER:
                done[doc, item] = share
        for (doc, item), share in done.items():
            yield ids[doc], self.ids[item], share


def find_leaks(docs: DataFrame, benchmark: DataFrame, overlap: float = 0.7, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, overlap`` for every document and benchmark item found in it.

    ``overlap`` is the share of the item's words that the document has in order, ``overlap``
    or more, within a stretch of about twice the item's length. As many of the item's
    rarest words must be there. Items may have any length. A reworded item counts with a
    smaller share, from ``IN_ORDER`` on. Documents without a leak have no row. Null and empty
    texts and items hold nothing; repeated rows give one row; other columns are ignored; an
    empty benchmark gives an empty result.

    The benchmark is a query set: it is searched for in blocks of ``AT_ONCE`` items, each
    in one pass over the corpus without a shuffle of texts.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = keyed_text(docs, id_col, text_col)
    items = (benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
             .filter("text is not null").distinct())
    kinds = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}"
    weights = word_weights(texts)
    *space, _ = decompose(passage_rows(items, weights))
    blocks = -(-items.count() // AT_ONCE) or 1
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()

        def run(batches: Iterator[pa.RecordBatch], rows=rows) -> Iterator[pa.RecordBatch]:
            searcher = _Searcher(rows, weights, overlap, space)
            for batch in batches:
                for ids, group in _groups(batch):
                    if hits := list(searcher.search(ids, group)):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, t) for x, t in zip(zip(*hits), (batch.schema.field("doc_id").type, None, None))],
                            ["doc_id", "item_id", "overlap"])
        part = texts.mapInArrow(run, kinds + ", overlap double")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))
