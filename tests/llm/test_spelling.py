"""Spelling variants against a comparison of all pairs of made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from wakeline.llm import spelling


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("most", [8192, 7])
def test_variants_equal_all_pairs(spark, most):
    rng = random.Random(1)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(250)} | {"z" * 300, "z" * 299, "y" * 128, "y" * 127}
    counts = {w: rng.choice([3, 5, 6, 25, 30, 150, 800]) for w in sorted(words)}
    rows = [(w, 1, "x") for w, n in counts.items() for _ in range(n)] + [(None, 1, "x"), ("", 1, "x")] * 9
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int, near string"), most=most)
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if one_edit(v, w)] for w in known}
    form = {w: min(near[w], key=lambda v: (-known[v], v), default=None) for w in known}
    form = {w: f if f and known[f] >= 5 * known[w] else None for w, f in form.items()}
    expected = set()
    for w, n in known.items():
        root = w
        while form[root]:
            root = form[root]
        expected.add((w, form[w], root, n, len(near[w]), known[form[w]] if form[w] else None))
    assert {tuple(r) for r in found.collect()} == expected


def test_words_are_runs_of_letters(spark):
    texts = ["Straße, ÉCOLES don't co-operate ABCDEF1abcdefg", None, "", "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = Counter(r.word for r in spelling.words(docs).collect())
    assert found == Counter(["straße", "Écoles", "operate", "abcdef", "abcdefg"])
    assert spelling.spelling_variants(spelling.words(docs)).count() == 0
