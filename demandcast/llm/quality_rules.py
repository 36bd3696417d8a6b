"""Quality rules for documents, judged together with the host they come from.

A document that breaks a basic rule goes. The softer rules alone would also hit
good documents of unusual form, so they count only where the host as a whole keeps
breaking them. A host's failure rate is drawn towards that of all hosts, by as much
as a beta prior fitted to the hosts says, so a host with few documents is not
condemned for one of them.

All of it is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]"
#: The soft rules: what makes a document fail each.
SOFT_RULES = {
    "symbols": lambda: F.col("n_symbols") > 0.1 * F.col("n_words"),
    "word_length": lambda: (F.col("word_chars") < 3 * F.col("n_words")) | (F.col("word_chars") > 12 * F.col("n_words")),
    "dup_lines": lambda: F.col("n_dup_lines") > 0.3 * F.col("n_lines"),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, computing an array or other costly value only once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that the text holds twice or more."""
    n = F.size(words)
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))),
                                         lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
                     ).otherwise(F.array().cast("array<bigint>"))

    def covered(found: Column) -> Column:
        # A window covers the words up to the next repeated window, three at most.
        reach = F.transform(found, lambda at, i: F.when(i + 1 < F.size(found), F.least(F.lit(3), F.get(found, i + 1) - at))
                            .otherwise(F.lit(3)))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x)

    def places(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, i: (
            F.coalesce(F.get(ordered, i - 1)["h"] == w["h"], F.lit(False))
            | F.coalesce(F.get(ordered, i + 1)["h"] == w["h"], F.lit(False))))
        return _let(F.sort_array(F.transform(same, lambda w: w["at"])), covered)

    def counted(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            _let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))), places))
    return _let(windows, counted)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the figures that the rules use: ``n_words, word_chars, n_symbols, n_lines,
    n_dup_lines, n_repeat_words, base_failed``. Null texts have no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, WHITE + "+", -1), lambda x: x != "")
    figures = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                             _repeated_words(w).alias("n_repeat_words")))
    line_figures = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                                  (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup")))
    return (docs.withColumns({"_words": figures, "_lines": line_figures,
                              "word_chars": F.length(F.regexp_replace(text, WHITE + "+", "")).cast("long"),
                              "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")})
            .withColumns({"n_words": F.col("_words.n_words"), "n_repeat_words": F.col("_words.n_repeat_words"),
                          "n_lines": F.col("_lines.n_lines"), "n_dup_lines": F.col("_lines.n_dup")})
            .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .drop("_words", "_lines"))


def host_rates(measured: DataFrame) -> DataFrame:
    """``host`` and, for every soft rule, the host's shrunken failure rate.

    The prior of a rule is the beta distribution with the mean and the spread of the
    hosts' own rates (method of moments). Documents are counted before any shuffle,
    so a host with most of the documents costs no more than others.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("n"), *[
        F.sum(F.col(f"fails_{r}").cast("long")).alias(r) for r in SOFT_RULES])
    moments = hosts.agg(*[f for r in SOFT_RULES for f in (
        (F.sum(r) / F.sum("n")).alias(f"mean_{r}"), F.var_pop(F.col(r) / F.col("n")).alias(f"var_{r}"))])
    shrunk = hosts.crossJoin(F.broadcast(moments))  # one row
    for rule in SOFT_RULES:
        mean, var = F.col(f"mean_{rule}"), F.col(f"var_{rule}")
        # Hosts that are all alike tell of a very narrow prior, not of an endless one.
        strength = F.greatest(F.lit(1.0), mean * (1 - mean) / F.greatest(var, F.lit(1e-6)) - 1)
        shrunk = shrunk.withColumn(f"rate_{rule}", (F.col(rule) + strength * mean) / (F.col("n") + strength))
    return shrunk.select("host", *[f"rate_{r}" for r in SOFT_RULES])


def judge(docs: DataFrame, most: float = 0.3, text_col: str = "text", host_col: str = "source",
          carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``carry``, the figures of ``measure`` and ``kept``.

    ``kept`` is false for a document that breaks a basic rule, or a soft rule that
    its host breaks in more than the share ``most`` of its documents. Documents
    without a host form one group. Repeated rows are judged alike; other columns are
    not carried, so their names can't clash. An empty table gives an empty result.
    """
    measured = measure(docs.select(*[F.col(c) for c in carry], F.coalesce(F.col(host_col), F.lit("")).alias("host"),
                                   F.col(text_col).alias("_text")), "_text").drop("_text")
    measured = measured.withColumns({f"fails_{r}": rule() for r, rule in SOFT_RULES.items()}).checkpoint()
    distrusted = F.lit(False)
    for rule in SOFT_RULES:
        distrusted |= F.col(f"fails_{rule}") & (F.col(f"rate_{rule}") > most)
    # Stored, so that Spark knows the rates' size and can split a host with most documents.
    return (measured.join(host_rates(measured).checkpoint(), "host", "left")
            .withColumn("kept", ~F.col("base_failed") & ~distrusted)
            .select(*carry, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))
