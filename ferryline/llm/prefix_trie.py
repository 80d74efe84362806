"""The trie of conversation prefixes, with totals of every subtree.

Conversations that begin with the same turns share a path from the root.  The trie shows
what a prompt cache saves: a shared turn has to be read once instead of once for each
conversation.

Nodes are found without walking down the trie.  A prefix has a 128-bit fingerprint, the
exclusive or of a hash of each of its turns and places, so all prefixes of a conversation
come from running values.  Totals of subtrees come from parallel tree contraction: each round
rakes the leaves, adding them to their parents, and compresses chains of nodes with one
child, of which every other one is taken out.  So a trie as deep as its longest conversation
shrinks in a number of rounds that grows with the logarithm of that length.  Then
the nodes taken out of chains are put back, last ones first, with the totals that their
subtrees have by then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferryline.llm.rows import stored, written
from ferryline.operators.joins import join_small
from ferryline.operators.scan import Scan, ordered_scan

SPACED_WORDS = r"[^\x20\x09-\x0D]+"
STRETCH = 4096  # turns of a conversation that one task takes in order
IDS_AT_ONCE = 65_536  # conversation ids that are joined to one text
MANY_CHILDREN = 10_000
KEY = ["key_a", "key_b"]
TOTALS = ["n_leaves", "saved_tokens"]


def prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: its depth, its fingerprint, and that of the prefix before."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), text, role).alias("b"),
        F.regexp_count(text, F.lit(SPACED_WORDS)).cast("long").alias("words"), F.lit(1).cast("long").alias("one"))
    placed = ordered_scan(hashed, ["conv_id"], ["turn", "a", "b"], [Scan("sum", "one", "depth")])
    placed = placed.select("conv_id", "depth", "words", F.xxhash64("depth", "a", "b").alias("a"), F.xxhash64("b", "depth", "a").alias("b"),
                           F.floor((F.col("depth") - 1) / STRETCH).alias("stretch"))
    # Running values within stretches of a conversation, then over the stretches before.
    within = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = placed.groupBy("conv_id", "stretch").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    carried = whole.select("conv_id", "stretch", F.bit_xor("a").over(before).alias("from_a"), F.bit_xor("b").over(before).alias("from_b")).where("stretch > 0")
    running = placed.select("*", F.bit_xor("a").over(within).alias("in_a"), F.bit_xor("b").over(within).alias("in_b"))
    running = running.join(carried, ["conv_id", "stretch"], "left")
    key = [F.col(f"in_{s}").bitwiseXOR(F.coalesce(F.col(f"from_{s}"), F.lit(0).cast("long"))) for s in "ab"]
    return running.select("conv_id", "depth", "words", key[0].alias("key_a"), key[1].alias("key_b"),
                          key[0].bitwiseXOR(F.col("a")).alias("parent_a"), key[1].bitwiseXOR(F.col("b")).alias("parent_b"))


def with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent``, ``parent_conv_id`` and ``n_children``.

    The few nodes with very many children are looked up apart, so that these children are
    not gathered in one task.
    """
    sizes = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b")).agg(F.count("*").alias("n_children"))
    sized = stored(nodes.join(sizes, KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))
    parents = sized.where("n_children > 0").select(
        F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("node").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    on = ["parent_a", "parent_b"]
    children = join_small(sized, parents.where(F.col("siblings") > MANY_CHILDREN).drop("siblings"), on, "left")
    others = children.where("parent IS NULL").drop("parent", "parent_conv_id").join(
        parents.where(F.col("siblings") <= MANY_CHILDREN).drop("siblings"), on, "left")
    return stored(children.where("parent IS NOT NULL").unionByName(others).drop(*on, *KEY))


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """The sums of ``values`` over every node's subtree, itself included, by tree contraction.

    ``nodes`` has ``node``, ``parent`` (null for a root) and ``depth``.  Every join has one
    row per node on both sides, and children are summed before they are shuffled, so neither a
    node with very many children nor a long chain gathers in one task.  Rounds are cut off by
    written tables: a checkpoint hands on what the optimizer inferred, which doubles each round.
    """
    left = nodes.select("node", "parent", "depth", *values)
    summed, taken_out, bit = [], [], 0

    def plus(a: str, b: str) -> list[Column]:
        return [(F.col(f"{a}.{v}") + F.coalesce(F.col(f"{b}.{v}"), F.lit(0))).alias(v) for v in values]

    while not left.isEmpty():
        # Rake: leaves have their totals; their parents get them.
        kept = left.select(F.col("parent").alias("node")).where("node IS NOT NULL").distinct()
        leaves = left.join(kept, "node", "left_anti")
        summed.append(leaves.select("node", *values))
        grown = leaves.groupBy(F.col("parent").alias("node")).agg(*[F.sum(v).alias(v) for v in values])
        inner = left.join(kept, "node", "left_semi")
        left = written(inner.alias("n").join(grown.alias("g"), "node", "left").select("node", "parent", "depth", *plus("n", "g")))

        # Compress: take a node with one child out if it is its parent's only child.
        only = left.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n"), F.min("node").alias("child")).where("n = 1")
        single = left.join(only.select("node", "child"), "node")
        odd = F.shiftright("depth", bit).bitwiseAND(F.lit(1)) == 1
        upper = single.where(~odd).select(F.col("node").alias("above"), F.col("child").alias("node"))
        out = written(single.where(odd).join(upper, "node").select("node", "above", "child", *values))
        taken_out.append(out)
        rest = left.join(out.select("node"), "node", "left_anti")
        rest = rest.alias("n").join(out.select(F.col("above").alias("node"), *values).alias("o"), "node", "left").select("node", "parent", "depth", *plus("n", "o"))
        rest = rest.join(out.select(F.col("child").alias("node"), "above"), "node", "left")
        left = written(rest.select("node", F.coalesce("above", "parent").alias("parent"), "depth", *values))
        deepest = left.agg(F.max("depth")).first()[0] or 0
        bit = bit + 1 if deepest >> (bit + 1) else 0

    totals = nodes.limit(0).select("node", *values)
    for leaves, out in zip(reversed(summed), reversed(taken_out), strict=True):
        # What was taken out in a round hangs above nodes that were left after it.
        back = out.alias("o").join(totals.select(F.col("node").alias("child"), *values).alias("t"), "child").select("node", *plus("o", "t"))
        totals = written(totals.unionByName(back).unionByName(leaves))
    return totals


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids of the conversations that end there, in order and comma-joined.

    Ids are joined to texts in bounded ranges, and the texts of a node hashed one after another.
    """
    ids = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for node, text in zip(batch["node"].tolist(), batch["ids"], strict=True):
                if node == current:
                    state.update(b"," + text.encode())
                    continue
                if current is not None:
                    done.append((current, state.hexdigest()))
                current, state = node, hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if current is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["node", "ends_sha256"])

    return ids.repartition("node").sortWithinPartitions("node", "range").mapInPandas(digest, "node long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different prefix of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, null first, those with equal numbers by a hash of their content.  A null
    role or text counts as empty.  ``conversations`` may name more ``conv_id``s, which have no
    turns.  Rows without a ``conv_id`` belong to no conversation and are left out; other
    columns are ignored.  Without conversations there is no row, else the root has depth 0.

    A node is named by its smallest member, ``conv_id``, and its ``depth``.  ``saved_tokens`` sums over its subtree the
    words of each node's last turn times the number of members beyond the first.
    """
    rows = stored(prefixes(turns))
    members = rows.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    if conversations is not None:
        named = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
        members = named.join(members, "conv_id", "full").select("conv_id", F.coalesce("depth", F.lit(0).cast("long")).alias("depth"))
    members = stored(members)
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    root = root.select("conv_id", zero.alias("depth"), "n_convs", zero.alias("words"), *[zero.alias(c) for c in (*KEY, "parent_a", "parent_b")])
    nodes = rows.groupBy("depth", *KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
                                            F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"))
    root = root.withColumn("parent_a", F.lit(None).cast("long"))  # the root has no parent
    nodes = stored(nodes.unionByName(root).withColumn("node", F.monotonically_increasing_id()))

    ends = members.join(rows.select("conv_id", "depth", *KEY), ["conv_id", "depth"], "left").select(
        "conv_id", *[F.coalesce(k, zero).alias(k) for k in KEY])
    ends = _nodes_of(ends, nodes.select("node", *KEY, "n_convs"))
    family = with_parents(nodes)
    weighed = family.select("node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_totals(weighed, TOTALS)
    found = family.join(totals, "node").join(end_digests(ends), "node", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *TOTALS,
                        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def _nodes_of(ends: DataFrame, nodes: DataFrame) -> DataFrame:
    """The node where each conversation ends; nodes with very many members are looked up apart."""
    found = join_small(ends, nodes.where(F.col("n_convs") > MANY_CHILDREN).drop("n_convs"), KEY, "left")
    others = found.where("node IS NULL").drop("node").join(nodes.where(F.col("n_convs") <= MANY_CHILDREN).drop("n_convs"), KEY)
    return found.where("node IS NOT NULL").unionByName(others).select("node", "conv_id")
