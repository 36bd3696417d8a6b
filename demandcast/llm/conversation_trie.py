"""The prefix tree of a set of conversations: which openings they share, and what
computing every shared opening only once would save.

A node is a distinct sequence of first turns; its members are the conversations that
start with it. One ``ROLLUP`` over columns of turn ids counts all prefixes together.
Conversations longer than the columns go on in further blocks of them, keyed by the
node that their previous block has reached.

A node is named by its depth and its smallest member. A conversation is the smallest
member of the last nodes on its path, from some depth on: those are its own. Every node
is somebody's own, so what a node's subtree adds up to is the sum of its members' own
nodes, less those of its smallest member that lie above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns in one block of columns.
BLOCK = 8
NODE = ["depth", "key_a", "key_b"]
_TURNS = [f"turn_{i}" for i in range(1, BLOCK + 1)]


def _mark(turn: Column, place: Column, key: str) -> Column:
    """A turn's share of the key of every node below it. Shares are joined by XOR, so a
    running window makes the keys; both keys together have 128 bits."""
    return F.xxhash64(F.lit(key), place.cast("long"), turn["id"])


def _xor(values: list[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseXOR(b), values)


def _numbered(turns: DataFrame, id_col: str, order_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv_id, place, turn, key_a, key_b``: every turn with the node that it leads to."""
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    words = F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda w: w != "")).cast("long")
    turn = F.struct(F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("id"),
                    words.alias("words"))
    order = Window.partitionBy("conv_id").orderBy("order", "role", "text")
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (turns.select(F.col(id_col).alias("conv_id"), F.col(order_col).alias("order"), role.alias("role"),
                         text.alias("text"), turn.alias("turn"))
            .filter("conv_id is not null")
            .withColumn("place", F.row_number().over(order))
            .drop("order", "role", "text")
            .withColumns({k: F.bit_xor(_mark(F.col("turn"), F.col("place"), k)).over(so_far) for k in ("key_a", "key_b")}))


def _blocks(numbered: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and block: the node before it, and its turns in
    columns. A conversation without turns has one empty block."""
    block = F.floor((F.col("place") - 1) / BLOCK).cast("int")
    first = (F.col("place") - 1) % BLOCK == 0
    before = [F.max(F.when(first, F.col(k).bitwiseXOR(_mark(F.col("turn"), F.col("place"), k)))).alias(k)
              for k in ("key_a", "key_b")]
    columns = [F.max(F.when((F.col("place") - 1) % BLOCK == i, F.col("turn"))).alias(c) for i, c in enumerate(_TURNS)]
    filled = numbered.groupBy("conv_id", block.alias("block")).agg(*before, *columns)
    return conversations.join(filled, "conv_id", "left").fillna({"block": 0, "key_a": 0, "key_b": 0})


def _roll_up(blocks: DataFrame, figures: str) -> DataFrame:
    """``figures`` (SQL aggregates) of every node, with ``depth, key_a, key_b``, the last
    turn and the parent's keys."""
    rolled = blocks.sparkSession.sql(
        f"SELECT block, key_a AS from_a, key_b AS from_b, {', '.join(_TURNS)}, "
        f"{BLOCK} - bit_count(grouping_id()) AS level, {figures} "
        f"FROM {{blocks}} GROUP BY block, key_a, key_b, ROLLUP({', '.join(_TURNS)})", blocks=blocks)
    # The level 0 of a later block is the last level of the one before it.
    turn = F.get(F.array(*_TURNS), F.col("level").cast("int") - 1)
    reached = F.when(F.col("level") == 0, F.col("block") == 0).otherwise(turn.isNotNull())
    place = F.col("block").cast("long") * BLOCK

    def key(name: str, source: str, levels: Column) -> Column:
        return _xor([F.col(source), *[F.when(levels >= i, _mark(F.col(c), place + i, name)).otherwise(F.lit(0))
                                      for i, c in enumerate(_TURNS, 1)]]).alias(name)
    level = F.col("level")
    drop = {"block", "from_a", "from_b", "level", *_TURNS}
    return rolled.filter(reached).select(
        (place + level).alias("depth"), key("key_a", "from_a", level), key("key_b", "from_b", level),
        key("key_a", "from_a", level - 1).alias("parent_a"), key("key_b", "from_b", level - 1).alias("parent_b"),
        F.coalesce(turn["words"], F.lit(0)).alias("words"), *[c for c in rolled.columns if c not in drop])


def _digest_lists(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's chunks, which come in order, joined by commas. A list of any
    length passes through piece by piece."""
    at, digest = None, None
    for batch in chunks:
        done = []
        for row in batch.itertuples(index=False):
            node = (row.depth, row.key_a, row.key_b)
            if node != at:
                if at is not None:
                    done.append((*at, digest.hexdigest()))
                at, digest = node, hashlib.sha256(row.ids.encode())
            else:
                digest.update(b"," + row.ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if at is not None:
        yield pd.DataFrame([(*at, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def _ends(numbered: DataFrame, conversations: DataFrame) -> DataFrame:
    """For every node at which conversations end, the digest of their ids in order."""
    last = numbered.groupBy("conv_id").agg(F.max(F.struct("place", "key_a", "key_b")).alias("last"))
    ends = (conversations.join(last, "conv_id", "left")
            .select("conv_id", F.col("last.place").cast("long").alias("depth"), "last.key_a", "last.key_b")
            .fillna(0, NODE))
    # Many thousand equal conversations become a few chunks before they meet in one task.
    chunks = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / F.lit(4096)).alias("chunk"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (chunks.repartition(parts, *NODE).sortWithinPartitions(*NODE, "chunk")
            .mapInPandas(_digest_lists, "depth long, key_a long, key_b long, ends_sha256 string"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
               order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each node: ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` and
    ``ends_sha256`` (the SHA-256 of the ids, in order, of the members that end there).

    ``saved_tokens`` adds up, over the node and all below it, the words of the last turn
    for every member after the first. Turns are ordered by ``order_col`` (null first),
    then role and text; repeated rows are turns of their own; null roles and texts count
    as empty; rows without a conversation id are left out. ``conversations`` may list ids
    besides those in ``turns``, which then have no turns and belong to the root alone. No
    conversations give no nodes.
    """
    numbered = _numbered(turns, id_col, order_col, role_col, text_col).checkpoint()
    known = numbered.select("conv_id")
    if conversations is not None:
        known = known.unionByName(conversations.select(F.col(id_col).cast("long").alias("conv_id")).filter("conv_id is not null"))
    known = known.distinct()
    blocks = _blocks(numbered, known).checkpoint()
    nodes = _roll_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs").checkpoint()
    children = (nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"),
                                                  F.col("parent_b").alias("key_b"))
                .agg(F.count("*").alias("n_children")).checkpoint())
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"),
                           F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = (nodes.join(children, NODE, "left").fillna(0, ["n_children"])
           .withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
           .withColumn("own_below", F.sum("saved").over(below)).checkpoint())
    totals = own.groupBy("conv_id").agg(F.sum("saved").alias("own_saved"),
                                        F.count_if(F.col("n_children") == 0).alias("own_leaves"))
    sums = _roll_up(blocks.join(totals, "conv_id", "left").fillna(0, ["own_saved", "own_leaves"]),
                    "sum(own_saved) AS all_saved, sum(own_leaves) AS n_leaves").select(*NODE, "all_saved", "n_leaves")
    nothing = hashlib.sha256(b"").hexdigest()
    return (own.join(parents, ["depth", "parent_a", "parent_b"], "left")
            .join(sums, NODE).join(totals.select("conv_id", "own_saved"), "conv_id")
            .join(_ends(numbered, known), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("n_children").cast("long").alias("n_children"), "n_leaves",
                    (F.col("all_saved") - F.col("own_saved") + F.col("own_below")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
