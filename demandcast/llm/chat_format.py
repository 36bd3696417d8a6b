"""Conversations as training text, with the stretches that a model learns from.

Everything is relational: a conversation's turns are collected as structs, sorted,
joined where neighbours have the same role, and concatenated.

The format: ``<|role|>`` and a newline open a turn, ``<|end|>`` and a newline close
it, and ``<|next|>`` stands between merged turns of one role. Inside texts and roles
a backslash becomes two and ``<|`` becomes ``<\\|`` (in roles ``|>`` becomes ``|\\>`` too), so no text can be taken for
a mark and ``unescape`` gives back every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END, NEXT = "<|end|>\n", "<|next|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learned_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_spans``, one row per conversation.

    ``loss_spans`` lists start and length, in code points of ``formatted``, of each
    text of the learned role. Null texts and roles count as empty. Turns with the
    same number are ordered by role and text; repeated rows are turns of their own.
    An empty table gives an empty result, and other columns are ignored.

    One shuffle by conversation; the window and the aggregation share it.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = (turns.select(F.col(id_col).alias("conv_id"), F.col(order_col).alias("turn"),
                         F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .withColumn("merged", F.coalesce(F.lag("role").over(order) == F.col("role"), F.lit(False)))
            .withColumn("goes_on", F.coalesce(F.lead("role").over(order) == F.col("role"), F.lit(False)))
            .withColumn("opening", F.when(F.col("merged"), F.lit(NEXT))
                        .otherwise(F.concat(F.lit("<|"), _escape_role(F.col("role")), F.lit("|>\n"))))
            .withColumn("body", escape(F.col("text")))
            .withColumn("closing", F.when(F.col("goes_on"), F.lit("")).otherwise(F.lit(END)))
            .withColumn("piece", F.concat("opening", "body", "closing"))
            .withColumn("stop", F.sum(F.length("piece").cast("long"))
                        .over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    start = F.col("stop") - F.length("closing") - F.length("body")
    turn = F.struct("stop", "piece", (F.col("role") == learned_role).alias("learned"),
                    start.alias("start"), F.length("body").cast("long").alias("length"))
    sorted_turns = F.sort_array(F.collect_list(turn))
    return (rows.groupBy("conv_id").agg(sorted_turns.alias("turns"))
            .select("conv_id", F.array_join(F.col("turns.piece"), "").alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t["learned"]),
                                lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
                    .alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, merged ones apart again, as
    ``array<struct<role, text>>``."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda b: b != "")

    def parts(block: Column) -> Column:
        role = F.regexp_extract(block, r"(?s)^<\|(.*?)\|>\n", 1)
        body = F.substring(block, F.length(role) + F.lit(6), F.length(block))
        return F.transform(F.split(body, r"<\|next\|>"),
                           lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))
    return F.flatten(F.transform(blocks, parts))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return unescape(F.array_join(F.transform(loss_spans, lambda s: F.substring(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))), ""))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from the output."""
    turns = formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "learned", read_learned(F.col("formatted"), F.col("loss_spans")))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"),
                        F.sha2("learned", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
