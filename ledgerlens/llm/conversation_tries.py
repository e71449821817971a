"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

A node is a distinct sequence of first turns; its members are the conversations
that start with it.  Turns that several conversations have at one depth get a
dictionary id.  From its first turn without one, a conversation is alone: those
nodes follow from its number of turns and enter no tree.

The shared beginnings are range partitioned by their ids and cut into shards of a
bounded size.  Each shard puts its sequences into a ternary search tree, medians
first so that it is balanced, and goes through the nodes once from the last to the
first to sum up members, leaves and savings.  Only nodes on the path of a shard's
first or last sequence can lie in other shards too; these few are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.scans import running_totals
from ledgerlens.session import new_run_dir

SHARD_IDS = 1 << 18
WORD = r"[^\x20\x09-\x0D]+"
TAIL_BLOCK = 1024
ID_BLOCK = 1 << 14
NODE, SHARED_NODE, MEMBER = 0, 1, 2
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends"]
PARTS = "kind int, conv_id long, depth long, parent_conv_id long, key binary, parent_key binary, words long, turns long, " + ", ".join(f"{c} long" for c in COUNTS)
PART_NAMES = [field.split()[0] for field in PARTS.split(", ")]


class Sequence(NamedTuple):
    """The shared beginning of one conversation: its turns' ids and words, and its number of turns in all."""

    ids: list[int]
    words: list[int]
    conv_id: int
    turns: int


class TernaryTree:
    """Ternary search tree over turn ids.  Node 0 is the root, and a node's parent has a smaller number."""

    def __init__(self) -> None:
        self.turn, self.words, self.parent = [-1], [0], [-1]
        self.low, self.equal, self.high = [-1], [-1], [-1]

    def insert(self, ids: list[int], words: list[int]) -> int:
        """The node of the sequence, which is added if it is new."""
        at = 0
        for turn, n in zip(ids, words, strict=True):
            links, owner = self.equal, at
            while (node := links[owner]) >= 0 and self.turn[node] != turn:
                links, owner = self.low if turn < self.turn[node] else self.high, node
            if node < 0:
                node = links[owner] = len(self.turn)
                for column, value in ((self.turn, turn), (self.words, n), (self.parent, at), (self.low, -1), (self.equal, -1), (self.high, -1)):
                    column.append(value)
            at = node
        return at


def medians_first(count: int) -> Iterator[int]:
    """0 to ``count`` - 1, the middle of every range before its halves."""
    ranges = [(0, count)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            yield (middle := (low + high) // 2)
            ranges += [(low, middle), (middle + 1, high)]


def prefix_keys(ids: list[int]) -> list[bytes]:
    """A key of each prefix, the empty one first; equal in every shard."""
    keys = [b""]
    for turn in ids:
        keys.append(hashlib.md5(keys[-1] + turn.to_bytes(8, "little", signed=True)).digest())
    return keys


def shard_parts(rows: list[Sequence]) -> pa.RecordBatch:
    """Nodes of one shard and where its conversations leave them, for sorted ``rows``."""
    begins = [i for i, row in enumerate(rows) if not i or row.ids != rows[i - 1].ids]
    tree, at = TernaryTree(), [0] * len(rows)
    for k in medians_first(len(begins)):
        end = begins[k + 1] if k + 1 < len(begins) else len(rows)
        at[begins[k] : end] = [tree.insert(rows[begins[k]].ids, rows[begins[k]].words)] * (end - begins[k])

    keys: dict[int, bytes] = {}
    for i in (0, len(rows) - 1):
        path, node = [], at[i]
        while node >= 0:
            path.append(node)
            node = tree.parent[node]
        keys.update(zip(reversed(path), prefix_keys(rows[i].ids), strict=True))

    size = len(tree.turn)
    depth, least = [0] * size, [2**63 - 1] * size
    convs, children, leaves, saved, ends = ([0] * size for _ in COUNTS)
    for node in range(1, size):
        depth[node] = depth[tree.parent[node]] + 1
    for node, row in zip(at, rows, strict=True):
        convs[node] += 1
        least[node] = min(least[node], row.conv_id)
        alone = row.turns > len(row.ids)  # the rest of the conversation is a branch of its own
        children[node] += alone
        leaves[node] += alone
        ends[node] += not alone
    for node in range(size - 1, 0, -1):
        parent = tree.parent[node]
        convs[parent] += convs[node]
        least[parent] = min(least[parent], least[node])
        if node not in keys:
            leaves[node] = leaves[node] or 1
            saved[node] += (convs[node] - 1) * tree.words[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]

    def place(node: int) -> tuple[int | None, bytes | None]:
        return (None, keys[node]) if node in keys else (least[node], None)

    out = []
    for node in range(size):
        above = place(tree.parent[node]) if node else (None, None)
        kind = SHARED_NODE if node in keys else NODE
        counts = (convs[node], children[node], leaves[node], saved[node], ends[node])
        out.append((kind, least[node], depth[node], above[0], keys.get(node), above[1], tree.words[node], None, *counts))
    for node, row in zip(at, rows, strict=True):
        conv, key = place(node)
        out.append((MEMBER, row.conv_id, len(row.ids), conv, None, key, None, row.turns, *[None] * len(COUNTS)))
    return _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32() if name == "kind" else pa.binary() if name.endswith("key") else pa.int64() for name in PART_NAMES]
    columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], PART_NAMES)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted sequences of a partition into shards."""
    rows, held = [], 0
    for batch in batches:
        for row in map(Sequence, *(batch.column(name).to_pylist() for name in Sequence._fields)):
            rows.append(row)
            held += len(row.ids) + 1
            if held >= SHARD_IDS:
                yield shard_parts(rows)
                rows, held = [], 0
    if rows:
        yield shard_parts(rows)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes that several shards share, deepest first.

    There are at most two paths per shard, which one task holds."""
    nodes: dict[bytes, dict] = {}
    for batch in batches:
        nodes |= {row["key"]: row for row in batch.to_pylist()}
    for node in nodes.values():
        node["n_leaves"] = node["n_leaves"] or int(not node["n_children"])
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if (above := nodes.get(node["parent_key"])) is not None:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
            node["parent_conv_id"] = above["conv_id"]
    yield _batch([tuple(node.get(name) for name in PART_NAMES) for node in nodes.values()])


class ConversationTrie(NamedTuple):
    """``nodes``: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` and the counts.
    ``ends``: ``conv_id`` of each conversation, with ``node_conv_id`` and ``depth`` of its last node."""

    nodes: DataFrame
    ends: DataFrame


def _sequences(turns: DataFrame, conversations: DataFrame | None, folder: str) -> DataFrame:
    """The shared beginning of every conversation (see ``Sequence``)."""
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    narrow = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    running_totals(narrow, ["conv_id"], ["turn", "digest"], {"depth": F.lit(1).cast("long")}).drop("turn").write.parquet(f"{folder}/turns")
    numbered = spark.read.parquet(f"{folder}/turns")
    shared = numbered.groupBy("depth", "digest").agg(F.count("*").alias("n")).where("n > 1")
    shared.select("depth", "digest", F.monotonically_increasing_id().alias("id")).write.parquet(f"{folder}/dictionary")
    rows = numbered.join(spark.read.parquet(f"{folder}/dictionary"), ["depth", "digest"], "left").select("conv_id", "depth", "id", "words")
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(named.distinct(), allowMissingColumns=True)
    turn = F.when(F.col("id").isNotNull(), F.struct("depth", "id", "words"))
    known = rows.groupBy("conv_id").agg(
        F.collect_list(turn).alias("known"), F.min(F.when(F.col("id").isNull(), F.col("depth"))).alias("alone"), F.coalesce(F.max("depth"), F.lit(0)).alias("turns")
    )
    first = F.sort_array(F.filter("known", lambda t: F.col("alone").isNull() | (t["depth"] < F.col("alone"))))
    return known.withColumn("first", first).select(F.col("first.id").alias("ids"), F.col("first.words").alias("words"), "conv_id", "turns")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> ConversationTrie:
    """Trie over the ``turns`` (conv_id, turn, role, text) of all conversations.

    Turns are ordered by ``turn``, null first; equal ones by a hash of role and
    text, which may be null and then count as empty.  Repeated rows are turns of
    their own.  ``conversations`` (conv_id) may name some that have no turns;
    these end at the root.  Rows without a ``conv_id`` are left out, no
    conversation gives no node, and other columns are ignored.

    ``n_convs`` counts members, ``n_ends`` those that end at the node,
    ``n_children`` child nodes and ``n_leaves`` the childless nodes below, the
    node included.  ``saved_tokens`` are the words that need no second
    encoding below: for each node, those of its last turn for all members but one.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "conversation_trie")
    ordered = _sequences(turns, conversations, folder).repartitionByRange("ids", "conv_id").sortWithinPartitions("ids", "conv_id")
    ordered.mapInArrow(_shards, PARTS).write.partitionBy("kind").parquet(f"{folder}/shards")
    parts = spark.read.schema(PARTS).parquet(f"{folder}/shards")

    several = parts.where(F.col("kind") == SHARED_NODE).groupBy("key").agg(
        *[F.first(c).alias(c) for c in ("depth", "parent_key", "words")], F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in COUNTS]
    )
    several.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_merged, PARTS).write.parquet(f"{folder}/merged")
    merged = spark.read.schema(PARTS).parquet(f"{folder}/merged")
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))

    def placed(part: DataFrame) -> DataFrame:
        """Name the nodes that were still known by key only."""
        return part.join(above, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))

    members = placed(parts.where(F.col("kind") == MEMBER))
    names = ["conv_id", "depth", "parent_conv_id", *COUNTS]
    # Turns after the shared ones, in two steps so that no long conversation makes a long array.
    block = F.explode(F.sequence(F.floor(F.col("depth") / TAIL_BLOCK), F.floor((F.col("turns") - 1) / TAIL_BLOCK)))
    within = F.explode(F.sequence(F.greatest(F.col("depth"), F.col("block") * TAIL_BLOCK), F.least(F.col("turns"), (F.col("block") + 1) * TAIL_BLOCK) - 1))
    one, last = F.lit(1).cast("long"), (F.col("before") == F.col("turns") - 1).cast("long")
    alone = members.where("turns > depth").withColumn("block", block).withColumn("before", within).select(
        "conv_id",
        (F.col("before") + 1).alias("depth"),
        F.when(F.col("before") == F.col("depth"), F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        one.alias("n_convs"),
        (1 - last).alias("n_children"),
        one.alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        last.alias("n_ends"),
    )
    nodes = placed(parts.where(F.col("kind") == NODE)).select(names).unionByName(merged.select(names)).unionByName(alone)
    own = F.col("turns") > F.col("depth")
    ends = members.select("conv_id", F.when(own, F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("node_conv_id"), F.col("turns").alias("depth"))
    return ConversationTrie(nodes, ends)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, fed block by block."""
    node, state = None, hashlib.sha256()
    result = lambda: pa.RecordBatch.from_pylist([{"conv_id": node[0], "depth": node[1], "ends_sha256": state.hexdigest()}])
    for batch in batches:
        for row in batch.to_pylist():
            if node != (now := (row["node_conv_id"], row["depth"])):
                if node:
                    yield result()
                node, state = now, hashlib.sha256()
            else:
                state.update(b",")
            state.update(row["ids"].encode())
    if node:
        yield result()


def with_end_digests(trie: ConversationTrie) -> DataFrame:
    """The nodes with ``ends_sha256``: the SHA-256 of the ids of the conversations
    that end there, ascending and joined by commas.

    A node's ids are joined in blocks, so that a node at which very many
    conversations end is hashed in a stream of few rows."""
    single = trie.nodes.where("n_convs = 1 or n_ends = 0")
    ids = F.when(F.col("n_ends") > 0, F.col("conv_id").cast("string")).otherwise(F.lit(""))
    joined = (
        trie.ends.groupBy("node_conv_id", "depth", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
        .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select("node_conv_id", "depth", "block", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    )
    streamed = joined.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "block")
    digests = streamed.mapInArrow(_hashed, "conv_id long, depth long, ends_sha256 string")
    several = trie.nodes.where("n_convs > 1 and n_ends > 0").join(digests, ["conv_id", "depth"])
    return single.withColumn("ends_sha256", F.sha2(ids, 256)).unionByName(several)
