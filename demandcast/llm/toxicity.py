"""Toxicity scores from a weighted finite-state grammar of clauses.

A word alone says little: "you are an idiot", "not an idiot" and "he called him an
idiot" differ in the clause around it. Small transducers follow, word by word, whether
a clause has named a target, is under a negation or reports someone's speech. Composed,
they are one automaton that labels every insult or threat with the clause it stands in.
A document's score weighs its matched clauses.

Insults are not listed here but learned from labelled documents, as words and beginnings
of words that occur far more often in toxic ones; so are the weights of the clauses. The
small closed classes (who is meant, negations, verbs of speech, threats) are listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.batches import bound_batches, map_keyed

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, BREAK = range(7)
#: English, German, French and Spanish words of each closed class.
CLASSES = {
    TARGET: """you your yours yourself he him she they them du dich dir euch ihr sie tu toi te vous
        il elle ils tú usted ustedes ellos""",
    NEGATION: "not no never none isn't aren't wasn't don't nicht kein keine nie niemals ne pas jamais aucun nunca jamás ni",
    REPORT: """said says say called calls wrote writes quoted claimed sagte sagt nannte schrieb zitierte dit disait
        appelle écrit dijo dice llamó escribió""",
    THREAT: "kill murder hurt stab strangle umbringen töten tuer frapper matar golpear",
}
_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.,;:!?\n]")
#: Words after a negation that it still covers.
_SCOPE = 3
#: What a matched clause can be.
CLAUSES = ("plain", "targeted", "negated", "reported", "threat")


def _target(state: int, word: int) -> int:
    return {TARGET: 1, BREAK: 0}.get(word, state)


def _negation(state: int, word: int) -> int:
    return {NEGATION: _SCOPE, BREAK: 0}.get(word, max(0, state - 1))


def _report(state: int, word: int) -> int:
    return {REPORT: 1, BREAK: 0}.get(word, state)


def compose() -> list[list[tuple[int, int]]]:
    """The product of the transducers: for every state and word class the next state and
    the clause matched there (-1: none). State 0 begins a clause."""
    states, table = [(0, 0, 0)], []
    for target, negation, report in states:  # grows while it runs
        row = []
        for word in range(7):
            after = _target(target, word), _negation(negation, word), _report(report, word)
            if after not in states:
                states.append(after)
            label = -1
            if word in (INSULT, THREAT):
                label = 3 if report else 2 if negation else 4 if word == THREAT else 1 if target else 0
            row.append((states.index(after), label))
        table.append(row)
    return table


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings of four letters and more."""
    return [word + "$", *[word[:n] for n in range(4, min(len(word), 10) + 1)]]


class ClauseGrammar:
    """Counts the matched clauses of a text. ``insults`` has the weight of each learned
    feature."""

    def __init__(self, insults: dict[str, float]):
        self.insults, self.table = insults, compose()
        self.known = {w: (c, 0.0) for c, words in CLASSES.items() for w in words.split()}
        self.known |= {c: (BREAK, 0.0) for c in ".,;:!?\n"}

    def _class(self, word: str) -> tuple[int, float]:
        if len(self.known) > 500_000:  # forget rare words of earlier texts
            self.__init__(self.insults)
        weight = max((self.insults.get(f, 0.0) for f in word_features(word)), default=0.0)
        self.known[word] = found = (INSULT, weight) if weight else (OTHER, 0.0)
        return found

    def features(self, text: str) -> list[float]:
        """The total weight of each kind of clause, damped, and how dense clauses are."""
        known, words = self.known, _TOKEN.findall(text.lower())
        classes = [known.get(w) or self._class(w) for w in words]
        totals = [0.0] * len(CLAUSES)
        if any(c in (INSULT, THREAT) for c, _ in classes):
            state = 0
            for c, weight in classes:
                state, label = self.table[state][c]
                if label >= 0:
                    totals[label] += weight if c == INSULT else 1.0
        return [log(1 + t) for t in totals] + [10 * sum(totals) / (len(words) + 50)]


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def learn_insults(sample: DataFrame, odds: float = 50.0, evidence: float = 30.0) -> dict[str, float]:
    """Features whose odds of being in a toxic document are ``odds`` times the usual, and
    for which chance is ruled out: a log-likelihood ratio above ``evidence``, or above half
    of what a feature of all toxic documents and no other would have, if that is less.

    ``sample``: ``text, toxic``. Equal texts count once. Counting is distributed; what
    comes back are the features that pass, at most some thousands for a bounded sample.
    """
    texts = sample.groupBy("text").agg(F.max("toxic").alias("toxic"))
    texts = texts.checkpoint()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals: dict[str, list[int]] = {}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found = {f for w in set(_TOKEN.findall(text.lower())) for f in word_features(w)}
                for f in found:
                    totals.setdefault(f, [0, 0])[toxic] += 1
            yield pd.DataFrame([(f, a, b) for f, (a, b) in totals.items()], columns=["feature", "clean", "toxic"])

    n = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    clean, toxic = n.get(0, 0), n.get(1, 0)
    if not clean or not toxic:
        return {}
    counted = (texts.mapInPandas(count, "feature string, clean long, toxic long").groupBy("feature")
               .agg(F.sum("clean").alias("a"), F.sum("toxic").alias("b")))
    both = F.col("a") + F.col("b")

    def surprise(seen: Column, share: float) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (both * share))).otherwise(0.0)
    total = clean + toxic
    evidence = min(evidence, toxic * log(total / toxic))
    chosen = (counted.withColumn("weight", F.log((F.col("b") + 0.5) / (toxic + 1) / ((F.col("a") + 0.5) / (clean + 1))))
              .filter((F.col("weight") > log(odds)) & (
                  2 * (surprise(F.col("a"), clean / total) + surprise(F.col("b"), toxic / total)) > evidence)))
    return {r["feature"]: r["weight"] for r in chosen.select("feature", "weight").collect()}


def fit_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Ridge logistic regression by Newton's method; the last weight is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    w[-1] = log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (labels - p) - penalty * w)
        w = w + change
        if np.abs(change).max() < 1e-8:
            break
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Learns from at most ``most_labelled`` labelled documents, chosen by a hash of the id.
    Documents whose ``crc32(doc_id)`` leaves 2 when divided by 4 are held out: their labels are
    never read. Scores depend on the text alone and lie between 0 and 1. Null and empty texts
    get the score of a text without clauses; labels that are null or have no document
    don't count; without labels of both kinds every score is 0. Repeated rows are scored alike,
    and other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chosen = (labels.filter(F.col("toxic").isin(0, 1) & ~_held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id")).limit(most_labelled))
    sample = texts.join(chosen, "doc_id").select("text", "toxic").checkpoint()
    insults = learn_insults(sample)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar = ClauseGrammar(insults)
        for batch in batches:
            yield pd.DataFrame({"f": [grammar.features(t) for t in batch["text"]], "toxic": batch["toxic"]})

    weights = None
    if sample.agg(F.count_distinct("toxic")).first()[0] == 2:
        fitted = sample.mapInPandas(measure, "f array<double>, toxic int").toPandas()  # a few numbers per sampled row
        weights = fit_weights(np.stack(fitted["f"]), fitted["toxic"].to_numpy())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar = ClauseGrammar(insults)
        for batch in batches:
            if weights is None:
                scores = np.zeros(len(batch))
            else:
                x = np.array([grammar.features(t) for t in batch["text"]]).reshape(len(batch), -1)
                scores = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})
    return (map_keyed(texts, "doc_id", score, "score double")
            .select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
