"""The tree of shared conversation openings, from sorted conversations and range minima.

Conversations that begin with the same turns share work: a model that keeps
its state after a prefix reads that prefix once. Every distinct prefix is a
node of the tree; this module finds all nodes with their members and what
sharing them saves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.tables import store
from wakeline.session import ship_package

#: A turn in a sequence: 16 bytes that name its role and text, then the length of its text in 8.
TURN_BYTES = 24
#: Bytes of sequences that one task sorts out at a time.
BLOCK_BYTES = 8 << 20

_PARTS = (
    "node binary, parent binary, depth long, n_convs long, conv_id long, n_leaves long, saved_tokens long"
)


class RangeMinimum:
    """A sparse table: minima of all stretches of ``values`` whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (step := 1 << len(self.levels) - 1) * 2 <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of each stretch ``first`` to ``last``, both included."""
        power = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(power):
            own = power == k
            found[own] = np.minimum(self.levels[k][first[own]], self.levels[k][last[own] - (1 << k) + 1])
        return found

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row that share ``depth`` turns with row ``at``.

        The values say how many turns each row shares with the row before it.
        Each side is a binary search of its own, from the longest stretch down.
        """
        left, right = at.copy(), at.copy()
        for k in reversed(range(len(self.levels))):
            step, level = 1 << k, self.levels[k]
            fits = np.flatnonzero(left >= step)
            left[fits[level[left[fits] - step + 1] >= depth[fits]]] -= step
            fits = np.flatnonzero(right + step < len(self.levels[0]))
            right[fits[level[right[fits] + 1] >= depth[fits]]] += step
        return left, right


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two sequences have in common at the start."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // TURN_BYTES
    differ = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return int(differ.argmax()) // TURN_BYTES


def _block_nodes(block: pd.DataFrame) -> pd.DataFrame:
    """What one block of distinct sequences adds to each node that has members in it.

    Rows without ``copies`` belong to the neighbouring blocks: they only tell
    which prefixes go on there.
    """
    block = block.sort_values("sequence")
    sequences, copies = block["sequence"].tolist(), block["copies"].to_numpy()
    size, own = len(block), np.flatnonzero(copies)
    shared = np.array([0, *map(shared_turns, sequences[:-1], sequences[1:])])
    lengths = np.array([len(s) // TURN_BYTES for s in sequences])
    leaf = (copies > 0) & (np.append(shared[1:], -1) < lengths)

    at, depth, before, names, parents = [], [], [], [], []
    total, fresh = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for i in own.tolist():
        text_bytes = np.cumsum(np.frombuffer(sequences[i], ">i8").reshape(-1, 3)[:, 2], dtype=np.int64)
        upto = np.concatenate([[0], text_bytes])
        total[i], fresh[i] = upto[-1], upto[-1] - upto[shared[i]]
        start = 0 if i == own[0] else shared[i] + 1
        name = hashlib.md5(sequences[i][: max(start - 1, 0) * TURN_BYTES], usedforsecurity=False)
        for d in range(start, lengths[i] + 1):
            parents.append(name.digest() if d else None)
            if d:
                name.update(sequences[i][(d - 1) * TURN_BYTES : d * TURN_BYTES])
            names.append(name.digest())
        at.append(np.full(lengths[i] + 1 - start, i))
        depth.append(np.arange(start, lengths[i] + 1))
        before.append(upto[np.maximum(depth[-1] - 1, 0)])

    at, depth, before = map(np.concatenate, (at, depth, before))
    left, right = RangeMinimum(shared).extents(at, depth)

    def members(values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` over each node's rows."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[right + 1] - sums[left]

    n_convs = members(copies)
    # text bytes of all members below the node, less those of each distinct prefix once
    begins = copies[left] > 0
    begun = np.where(begins, before - (total - fresh)[left], 0)
    saved = members(copies * total) - n_convs * before - members(fresh) + begun
    return pd.DataFrame({
        "node": names,
        "parent": parents,
        "depth": depth,
        "n_convs": n_convs,
        "conv_id": RangeMinimum(block["conv_id"].to_numpy()).minimum(left, right),
        "n_leaves": members(leaf.astype(np.int64)),
        "saved_tokens": saved,
    })


def _hashed_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ``conv_id`` of each run of equal ``node``."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, rows in groupby(zip(batch["node"], batch["conv_id"]), key=lambda row: row[0]):
            ids = ",".join(str(conv_id) for _, conv_id in rows).encode()
            if name == node:
                digest.update(b"," + ids)
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(ids)
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as bytes that sort and compare turn by turn: ``conv_id, sequence``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    code = F.concat(name, F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0"))
    coded = turns.select("conv_id", F.struct("turn", code.alias("code")).alias("coded"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    joined = F.array_join(F.sort_array(F.collect_list("coded"))["code"], "")
    return coded.groupBy("conv_id").agg(F.unhex(joined).alias("sequence"))


def prefix_nodes(
    turns: DataFrame, conversations: DataFrame | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per distinct conversation prefix, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``, ordered by ``turn`` (null
    first, ties by content); ``conversations`` may name conversations without
    turns, which belong to the root alone. A missing role or text counts as
    empty, a repeated row as a turn of its own; other columns are ignored.
    No conversations give no nodes.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (over the
    node's subtree, text bytes of each prefix's last turn times its members
    but one) and ``ends_sha256`` (of the ids that end at the node).

    Conversations are sorted into blocks, copies as one row. Each block counts
    how many turns neighbours share, and finds every prefix's members by binary
    search over range minima. Blocks add up what they found of a prefix. A
    conversation takes 24 bytes a turn in the one task that orders it.
    """
    ship_package(turns.sparkSession)
    whole = store(sequences(turns, conversations), "trie-sequences")
    distinct = whole.groupBy("sequence").agg(F.count(F.lit(1)).alias("copies"), F.min("conv_id").alias("conv_id"))
    size = whole.agg(F.sum(F.length("sequence") + 64)).first()[0] or 0
    blocks = store(
        distinct.repartitionByRange(size // block_bytes + 1, "sequence").withColumn("block", F.spark_partition_id()),
        "trie-blocks",
    )
    # one row per block, so a single task orders them
    ends = blocks.groupBy("block").agg(F.min("sequence").alias("first"), F.max("sequence").alias("last"))
    by_block = Window.orderBy("block")
    beside = ends.select("block", F.array(F.lag("last").over(by_block), F.lead("first").over(by_block)).alias("beside"))
    context = beside.select("block", F.explode("beside").alias("sequence")).where("sequence IS NOT NULL")
    parts = (
        blocks.unionByName(context.selectExpr("block", "sequence", "0L AS copies", f"{2**63 - 1}L AS conv_id"))
        .groupBy("block")
        .applyInPandas(_block_nodes, _PARTS)
    )
    nodes = store(
        parts.groupBy("node").agg(
            F.first("parent").alias("parent"),
            F.first("depth").alias("depth"),
            F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens")],
        ),
        "trie-nodes",
    )
    last = whole.select(F.unhex(F.md5("sequence")).alias("node"), "conv_id")
    hashed = last.repartition("node").sortWithinPartitions("node", "conv_id")
    ending = hashed.mapInPandas(_hashed_lists, "node binary, ends_sha256 string")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(children, "node", "left")
        .join(ending, "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
