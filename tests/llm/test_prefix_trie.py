"""The prefix tree against one built in memory from the same made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from wakeline.llm.prefix_trie import RangeMinimum, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string, sequence int"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        saved[prefix] = own + sum(saved[c] for c in children[prefix])
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
    rows = set()
    for prefix, ids in members.items():
        ending = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        counts = (len(ids), len(children[prefix]), leaves[prefix], saved[prefix])
        rows.add((min(ids), len(prefix), parent, *counts, hashlib.sha256(ending.encode()).hexdigest()))
    return rows


def test_nodes_equal_a_tree_built_in_memory(spark):
    # made-up chat turns: few distinct texts, so that many openings are shared
    rng = random.Random(8)
    texts = ["", "hi", "où?", "a" * 300, None]
    rows = [(c, t, rng.choice(["user", None]), rng.choice(texts)) for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(c, t, r, x) for c in range(60, 90) for _, t, r, x in rows[:4]] + [(7, None, "user", "first")]
    rows += [(95, t, "user", "again") for t in range(1500)] + rows[:1]
    table = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in range(100)], "conv_id long")

    conversations = {c: [] for c in range(100)}

    def order(row):
        role, text = row[2] or "", row[3] or ""
        name = hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()
        return row[1] is not None, row[1] or 0, name

    for c, _, role, text in sorted(rows, key=order):
        conversations[c].append((role or "", text or ""))
    for block_bytes in (1 << 20, 4000):
        assert {tuple(r) for r in prefix_nodes(table, ids, block_bytes).collect()} == plain_nodes(conversations)
    with_turns = {c: turns for c, turns in conversations.items() if turns}
    assert {tuple(r) for r in prefix_nodes(table).collect()} == plain_nodes(with_turns)
    assert prefix_nodes(table.limit(0)).count() == 0


def test_extents_reach_the_first_and_last_row_that_share_enough():
    values = np.random.default_rng(3).integers(0, 4, 50)
    table = RangeMinimum(values)
    for depth in range(5):
        left, right = table.extents(np.arange(50), np.full(50, depth))
        for at in range(50):
            first, last = at, at
            while first and values[first] >= depth:
                first -= 1
            while last < 49 and values[last + 1] >= depth:
                last += 1
            assert (left[at], right[at]) == (first, last)
    assert table.minimum(np.array([3]), np.array([19]))[0] == values[3:20].min()
