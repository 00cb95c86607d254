"""Phrase fingerprints: phrases of a shared passage, likeness and odd texts."""

from __future__ import annotations

import random

import numpy as np

from wakeline.llm import phrases


def parsed(text: str, levels: int) -> list[np.ndarray]:
    symbols, first, found = np.array([ord(c) for c in text], np.uint64), np.array([0]), []
    for _ in range(levels):
        symbols, first = phrases._next_level(symbols, first)
        found.append(symbols)
    return found


def test_a_passage_is_cut_alike_at_every_offset():
    rng = random.Random(1)
    passage = "".join(rng.choices("abcdefgh ", k=2000)) + "a" * 50 + "".join(rng.choices("ab", k=500))
    alone = parsed(passage, 3)
    for offset in (1, 2, 3, 10, 101):
        moved = parsed("".join(rng.choices("xyz", k=offset)) + passage + "end", 3)
        for level, (a, b) in enumerate(zip(alone, moved)):
            edge = 8
            inside = a[edge:-edge].tolist()
            assert any(b[i : i + len(inside)].tolist() == inside for i in range(len(b))), (offset, level)


def test_labels_of_neighbours_differ():
    symbols = np.random.default_rng(2).integers(0, 2**63, 5000, np.uint64)
    labels = phrases._labels(symbols, np.array([0, 17, 18, 400]))
    own = np.setdiff1d(np.arange(1, 5000), [17, 18, 400])
    assert labels.max() < 6 and (labels[own] != labels[own - 1]).all()


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(4)

    def words(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(n))

    a, b, long = words(400), words(400), words(60_000)
    pairs = [(a, a), (a, b), (a, a[: len(a) // 2] + b[: len(b) // 2]), ("", None), ("", "x"), ("x", "x"), (long, words(50) + long), ("é" * 99, "é" * 99)]
    table = spark.createDataFrame([(i, x, y, "z") for i, (x, y) in enumerate(pairs)], "doc_id long, text string, other string, n_chars string")
    printed = phrases.with_fingerprints(table, {"one": "text", "two": "other"})
    found = [r[0] for r in printed.orderBy("doc_id").select(phrases.likeness("one", "two")).collect()]
    assert [found[i] for i in (0, 3, 4, 5, 7)] == [1, 1, 0, 1, 1]
    assert found[1] < 0.05 and 0.15 < found[2] < 0.55 and found[6] > 0.9
    first, again = printed.where("doc_id IN (0, 2)").orderBy("doc_id").select("one").collect()
    assert first == again and len(first.one) == 4 * phrases.SLOTS
    assert phrases.with_fingerprints(table.limit(0), {"one": "text"}).count() == 0
