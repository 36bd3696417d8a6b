"""Secrets in texts, told apart from examples by who else has them.

Patterns find what looks like a credential. Whether it is one shows only across the
corpus: a sample key from a manual turns up with many owners, while a live key stays
with its own. Every candidate's digest is therefore counted over distinct
repositories and owners. Long mixed strings, too common to report on their pattern
alone, are reported where only one owner has them.

All of it is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed: the pattern, and
#: the group and number of characters that a match needs.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    # Web addresses and absolute paths match without the group: their words aren't secrets.
    "mixed": (r"""(?:://|(?<![A-Za-z0-9.-])[A-Za-z0-9-]++\.[A-Za-z0-9.-]++/|(?<![A-Za-z0-9+/=.])/[\w.-]++/)[^\s"'<>]*+"""
              r"""|([A-Za-z0-9+/_-]{20,})""", 1, 20),
}
_LONG = "[A-Za-z0-9+/_-]{20}"
BASE_KINDS = ("assign", "access", "hex")


def text_key(text: Column) -> Column:
    """Tells rows apart that have the same id, or none."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _matches(text: Column, rank: int, kind: str) -> Column:
    """All leftmost matches of a kind, each with the length of the text since the last."""
    pattern, group, _ = KINDS[kind]
    found = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("length"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    matches = F.transform(F.filter(found, lambda m: m["length"].isNotNull()), lambda m, i: F.struct(
        F.lit(rank).alias("rank"), i.alias("number"), m["gap"].alias("gap"), m["length"].alias("length"), m["value"].alias("value")))
    # Most texts have no string that is long enough, which a plain pattern tells sooner.
    return F.when(text.rlike(_LONG if kind == "mixed" else pattern), matches)


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str | None = None,
                    owner_col: str = "source") -> DataFrame:
    """``doc_id, text_key, repository, owner, start, end, rank, digest``: every candidate,
    with the SHA-256 of its value. Repeated rows count once. Mixed strings that touch
    another candidate are left out."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    matches = F.filter(F.array(*[_matches(text, rank, kind) for rank, kind in enumerate(KINDS)]), lambda m: m.isNotNull())
    rows = (docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"),
                        F.col(repository_col or id_col).cast("string").alias("repository"),
                        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"), F.flatten(matches).alias("matches"))
            .filter(F.size("matches") > 0)
            .select("doc_id", "text_key", "repository", "owner", F.explode("matches").alias("m")).select("*", "m.*").drop("m").distinct())
    row = ["doc_id", "text_key", "repository", "owner"]
    so_far = Window.partitionBy(*row, "rank").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int")
    least = F.element_at(F.array(*[F.lit(n) for _, _, n in KINDS.values()]), F.col("rank") + 1)
    value, is_base = F.col("value"), F.col("rank") < len(BASE_KINDS)
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).filter(
        (F.length(value) >= least) & (is_base | value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")))
    by_place = Window.partitionBy(*row).orderBy("start", "rank")
    backwards = Window.partitionBy(*row).orderBy(F.desc("start"), F.desc("rank"))
    touched = ((F.max(F.when(is_base, F.col("end"))).over(by_place) > F.col("start"))
               | (F.min(F.when(is_base, F.col("start"))).over(backwards) < F.col("end")))
    return (placed.withColumn("touched", F.coalesce(touched, F.lit(False))).filter(is_base | ~F.col("touched"))
            .select(*row, "start", "end", "rank", F.sha2("value", 256).alias("digest")))


def ownership(candidates: DataFrame) -> DataFrame:
    """``digest, n_repositories, n_owners`` of every candidate value. Occurrences are
    merged before each shuffle, so a value that is everywhere stays cheap."""
    return (candidates.groupBy("digest", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("digest", "owner").agg(F.count("*").alias("n"))
            .groupBy("digest").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners")))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str | None = None,
         owner_col: str = "source", example_owners: int = 3) -> DataFrame:
    """``doc_id, text_key, spans`` of every row with a finding; a span is ``start, end, kind,
    n_repositories, n_owners, live, live_until``, the last being where earlier live ones end.

    Places are code points, the end exclusive. ``live`` is false for a value that
    ``example_owners`` or more distinct owners have: a copied example. Mixed strings
    are listed only with a single owner. Null texts hold nothing, and rows without an owner
    share one. Equal rows give one result; rows with the same id, or none, but other texts
    are told apart by ``text_key``.
    """
    candidates = find_candidates(docs, id_col, text_col, repository_col, owner_col).checkpoint()
    kinds = F.array(*[F.lit(k) for k in KINDS])
    judged = (candidates.join(ownership(candidates), "digest")
              .filter((F.col("rank") < len(BASE_KINDS)) | (F.col("n_owners") == 1)))
    # A text that two owners have has its spans once; one is live only if it is with both.
    spans = judged.groupBy("doc_id", "text_key", "start", "rank", "end").agg(
        F.max("n_repositories").alias("n_repositories"), F.max("n_owners").alias("n_owners")).withColumn(
        "live", F.col("n_owners") < example_owners)
    earlier = Window.partitionBy("doc_id", "text_key").orderBy("start", "rank", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("live_until", F.coalesce(F.max(F.when(F.col("live"), F.col("end"))).over(earlier), F.lit(0)))
    span = F.struct("start", "rank", "end", "n_repositories", "n_owners", "live", "live_until")
    return (spans.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(span)).alias("spans"))
            .select("doc_id", "text_key", F.transform("spans", lambda s: F.struct(
                s["start"].alias("start"), s["end"].alias("end"), kinds[s["rank"]].alias("kind"),
                s["n_repositories"].alias("n_repositories"), s["n_owners"].alias("n_owners"),
                s["live"].alias("live"), s["live_until"].alias("live_until"))).alias("spans")))


def _with_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs``, which have their ``_key``, with their ``_spans``, null without a finding."""
    found = found.select(F.col("doc_id").alias("_found_id"), F.col("text_key").alias("_found_key"), F.col("spans").alias("_spans"))
    return docs.join(found, F.col("_found_id").eqNullSafe(F.col("doc_id")) & (F.col("_found_key") == F.col("_key")), "left")


def secret_digests(docs: DataFrame, found: DataFrame) -> DataFrame:
    """One row per document with the number of spans of each kind and their places."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def n(condition) -> Column:
        return F.size(F.filter("spans", condition)).cast("long")

    def n_of(kind: str) -> Column:
        return n(lambda s: s["kind"] == kind)
    empty = F.array().cast(found.schema["spans"].dataType)
    return (_with_spans(docs.select("doc_id", text_key(F.col("text")).alias("_key")), found).withColumn("spans", F.coalesce("_spans", empty))
            .select("doc_id", *[n_of(k).alias(f"n_{k}") for k in BASE_KINDS],
                    F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "mixed")), 256).alias("base_sha256"),
                    listed(F.col("spans")).alias("spans"), n(lambda s: s["live"]).alias("n_live"),
                    n(lambda s: ~s["live"]).alias("n_examples")))


def mask_secrets(docs: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every live secret in ``text`` replaced by ``mark``; copied examples
    and all other text stay, and ``n_chars`` follows the text."""
    # Characters in an array are found at once; places in a text are counted from its start.
    def cut(text: Column, spans: Column) -> Column:
        def pieces(chars: Column) -> Column:
            def between(start: Column, end: Column) -> Column:
                return F.array_join(F.slice(chars, start + 1, end - start), "")
            last = F.greatest(F.element_at(spans, -1)["live_until"], F.element_at(spans, -1)["end"])
            return F.concat(F.array_join(F.transform(spans, lambda s: F.when(  # overlapping ones are cut as one
                s["start"] >= s["live_until"], F.concat(between(s["live_until"], s["start"]), F.lit(mark))).otherwise("")), ""),
                between(last, F.size(chars)))
        return F.transform(F.array(F.split(text, "")), pieces)[0]
    live = F.filter("_spans", lambda s: s["live"])
    masked = _with_spans(docs.withColumn("_key", text_key(F.col("text"))), found).withColumn("_live", F.when(F.size(live) > 0, live)).withColumn(
        "text", F.when(F.col("_live").isNull(), F.col("text")).otherwise(cut(F.col("text"), F.col("_live"))))
    return masked.withColumn("n_chars", F.when(F.col("_live").isNull(), F.col("n_chars")).otherwise(
        F.length("text").cast("long"))).select(*docs.columns)
