"""Phrases whose words keep together more than chance would have it.

Counts are kept as two sorted streams, by a phrase's beginning and by its end. Every way
to cut a phrase in two is merge-joined with both: the first tells how often its left part
occurs, the second how often its right part does. The same streams show which phrases
only ever occur within a longer one.

A phrase is frequent only if all its word pairs are. Pairs are therefore counted first, in
a table of fixed size; then one stretch of words goes out from each place in the text, as
long as its pairs may be frequent, and the counts of all phrases are sums over the
stretches that begin with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.batches import bound_batches
from demandcast.llm.bucket_counts import bucket_of, count_buckets
from demandcast.llm.byte_windows import mix

#: Characters that end a piece of text; no phrase goes across them.
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
_STOP = b"."
_TO_STOP = bytes.maketrans(SEPARATORS, _STOP * len(SEPARATORS))
_WORDS_AT_ONCE = 1 << 20
#: Word pairs are counted in ``2 ** PAIR_BITS`` buckets, of which each task gets one bit.
PAIR_BITS = 26


class _Stretch:
    """Successive words of one language. Stops stand between pieces; phrases are counted
    at the first ``starts`` words."""

    def __init__(self, lang: str, words: list[bytes], starts: int):
        self.words, self.starts = words, starts
        self.codes, self.distinct = pd.factorize(np.array([*words, _STOP], dtype=object))
        self.is_word = self.codes != self.codes[-1]
        own = lang.encode() + b" "
        hashes = np.array([xxhash.xxh64_intdigest(own + w) for w in self.distinct], dtype=np.uint64)[self.codes]
        self.is_pair = self.is_word[:-1] & self.is_word[1:]
        self.pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def _stretches(batch: pd.DataFrame, longest: int) -> Iterator[tuple[str, _Stretch]]:
    for lang, texts in batch.groupby("lang")["text"]:
        rest = _STOP.join(t.encode() for t in texts).lower().translate(_TO_STOP).replace(_STOP, b" . ")
        while rest:
            words = rest.split(None, _WORDS_AT_ONCE)
            rest = words.pop() if len(words) > _WORDS_AT_ONCE else b""
            starts = len(words)
            if rest:  # the last words are seen again, with what follows them
                starts -= longest - 1
                rest = b" ".join([*words[starts:], rest])
            yield lang, _Stretch(lang, words, starts)


def _count_stretch(text: _Stretch, frequent: np.ndarray, longest: int) -> Iterator[tuple[str, int]]:
    """Each distinct run of words with its count, where a run goes on, up to ``longest``
    words, as long as its pairs may be frequent."""
    goes_on = text.is_pair & frequent
    at = np.flatnonzero(text.is_word[:text.starts])
    run = text.codes[at].astype(np.int64)
    yield "", len(at)
    for length in range(1, longest + 1):
        more = goes_on[at + length - 1] if length < longest else np.zeros(len(at), dtype=bool)
        _, first, counts = np.unique(run[~more], return_index=True, return_counts=True)
        for i, n in zip(at[~more][first], counts):
            yield b" ".join(text.words[i:i + length]).decode(), n
        at = at[more]
        if not len(at):
            break
        run, _ = pd.factorize(run[more] * len(text.distinct) + text.codes[at + length])
        run = run.astype(np.int64)


def _beginning(words: Column, n: Column) -> Column:
    return F.array_join(F.slice(words, 1, n), " ")


def count_phrases(docs: DataFrame, least: int, longest: int = 5, lang_col: str = "lang", text_col: str = "text",
                  pair_bits: int = PAIR_BITS) -> DataFrame:
    """``lang, phrase, n`` of all phrases of up to ``longest`` words that occur ``least``
    times or more. The empty phrase stands for all words of its language."""
    bound_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def pairs(batch: pd.DataFrame) -> Iterator[np.ndarray]:
        for _, text in _stretches(batch, 2):
            yield text.pairs[:text.starts][text.is_pair[:text.starts]]
    frequent = docs.sparkSession.sparkContext.broadcast(
        count_buckets(texts, pairs, pair_bits, least, lambda counts: np.packbits(counts >= least)))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in _stretches(batch, longest):
                bucket = bucket_of(text.pairs, pair_bits)
                likely = frequent.value[bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8) & 1 == 1
                found = pd.DataFrame(_count_stretch(text, likely, longest), columns=["phrase", "n"])
                yield found.assign(lang=lang)[["lang", "phrase", "n"]]
    words = F.split("phrase", " ", -1)
    beginnings = F.transform(F.sequence(F.lit(1), F.size(words)), lambda i: _beginning(words, i))
    return (texts.mapInPandas(runs, "lang string, phrase string, n long")
            .select("lang", F.explode(beginnings).alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("phrase") == "")))


def _first(df: DataFrame, groups: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return df.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= most)


def find_phrases(docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000, lang_col: str = "lang",
                 text_col: str = "text", pair_bits: int = PAIR_BITS) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``longest`` words within one piece of text and occurs ``a`` times,
    ``least`` or more. Its score is ``floor(1000 * a * n / (l * r))``, with ``n`` words in
    the language and ``l`` and ``r`` occurrences of the parts before and after a cut; the
    cut with the lowest score counts, the first of them on ties. Phrases that occur only
    within a longer one are left out. Equal scores are ordered by ``a``, then phrase.

    Letters A-Z are lower-cased. Null texts are empty, a null language is ``und``,
    repeated rows count each time, and an empty table has no phrases.
    """
    counts = count_phrases(docs, least, longest, lang_col, text_col, pair_bits).checkpoint()
    words = F.split("phrase", " ", -1)
    cut = F.col("cut")
    cuts = (counts.filter(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"),
                                                    F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", (cut == F.size("words") - 1).alias("is_last"), _beginning(F.col("words"), cut).alias("left"),
                    F.array_join(F.slice("words", cut + 1, F.size("words")), " ").alias("right")))
    by_beginning = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")).hint("merge")
    by_end = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")).hint("merge")
    totals = counts.filter("phrase = ''").select("lang", F.col("n"))
    cuts = cuts.join(by_beginning, ["lang", "left"]).join(by_end, ["lang", "right"]).checkpoint()
    within = (cuts.filter("is_last and l = a").select("lang", F.col("left").alias("phrase"))
              .unionByName(cuts.filter("cut = 1 and r = a").select("lang", F.col("right").alias("phrase"))).distinct())
    # Decimals of 38 digits hold the products of any counts below 10^12 exactly.
    exact = {c: F.col(c).cast("decimal(20,0)") for c in ("a", "l", "r", "n")}
    score = F.call_function("div", F.lit(1000).cast("decimal(5,0)") * exact["a"] * exact["n"], exact["l"] * exact["r"])
    best = (cuts.join(totals, "lang").withColumn("score", score)
            .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
            .join(within, ["lang", "phrase"], "left_anti")
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))
    # One language may have most phrases: they are cut down in many groups, then in one.
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = _first(best.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(groups))), ["lang", "group"], most)
    return _first(few.drop("rank", "group"), ["lang"], most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
