"""Document fingerprints from phrases that a text's own characters delimit.

A text is cut into phrases of two to a dozen characters, phrases into phrases
of phrases, and so on up to one. Where a phrase begins depends only on a few
symbols around that place, so a passage is cut alike wherever it stands, but
for its edges. The names of the phrases are sampled into a fingerprint of
fixed size, and two fingerprints tell how much the texts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.session import ship_package

#: Sampled names in a fingerprint, 16 bits each.
SLOTS = 64
#: Phrases of this level, about ten characters long, and of all higher ones are sampled.
LEVEL = 2
#: Texts of fewer characters have few such phrases; those of the first level are sampled too.
SHORT = 32
#: Characters parsed at once; a longer text is parsed alone.
_CHUNK = 1 << 16
#: A symbol's weight by its place in a phrase, so that order counts.
_WEIGHTS = np.random.default_rng(42).integers(0, 2**63, 32, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of ``x``."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD1B54A32D192ED03)
    return x ^ (x >> np.uint64(32))


def _toss(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A small label for each symbol that differs from its left neighbour's.

    It is the place of the lowest bit in which the two symbols differ, with
    that bit. The first symbol of a text takes its lowest bit.
    """
    differ = np.empty_like(values)
    differ[0] = 1
    np.bitwise_xor(values[1:], values[:-1], out=differ[1:])
    differ[first] = 1
    lowest = differ & (~differ + differ.dtype.type(1))
    bit = (values & lowest) != 0
    return (np.bitwise_count(lowest - lowest.dtype.type(1)) << 1 | bit).astype(np.uint8)


#: The same for two labels below 128: row is the left one's, column the symbol's own.
_TOSS_AGAIN = np.array([[_toss(np.array([a, b], np.uint8), np.array([0]))[1] for b in range(128)] for a in range(128)])


def _labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels below 6 that differ between neighbours and depend on five symbols at most."""
    labels = _toss(symbols, first)
    for _ in range(3):
        again = np.empty_like(labels)
        again[1:] = _TOSS_AGAIN[labels[:-1], labels[1:]]
        again[first] = labels[first] & 1
        labels = again
    return labels


def _next_level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases that each text's symbols form, and where each text begins among them."""
    # a run of one symbol becomes a symbol of its own, so that neighbours differ
    change = np.empty(len(symbols), bool)
    change[0] = True
    np.not_equal(symbols[1:], symbols[:-1], out=change[1:])
    change[first] = True
    runs = np.flatnonzero(change)
    if len(runs) < len(symbols):
        length = np.diff(runs, append=len(symbols)).astype(np.uint64)
        symbols = symbols[runs]
        repeated = length > 1
        symbols[repeated] = _mixed(symbols[repeated] + (length[repeated] << np.uint64(32)))
        first = np.searchsorted(runs, first)

    labels = _labels(symbols, first)
    begins = np.zeros(len(symbols), bool)
    begins[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    # the last symbol of a text belongs to the phrase before it
    begins[first[1:] - 1] = False
    begins[first] = True
    phrases = np.flatnonzero(begins)
    place = np.arange(len(symbols)) - np.repeat(phrases, np.diff(phrases, append=len(symbols)))
    names = np.add.reduceat(symbols * _WEIGHTS[place], phrases)
    return _mixed(names), np.searchsorted(phrases, first)


def sampled_names(texts: list[str]) -> np.ndarray:
    """For each text, ``SLOTS`` names sampled from its phrases; 0 where a slot has none.

    Each name falls into one slot, which keeps the smallest. So two texts agree
    in a slot about as often as their phrases are shared.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    least = np.full(len(texts) * SLOTS, np.iinfo(np.uint64).max)
    filled = np.flatnonzero(sizes)
    if len(filled):
        symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        first = np.cumsum(sizes[filled]) - sizes[filled]
        level = 0
        while level < LEVEL or len(symbols) > len(filled):
            symbols, first = _next_level(symbols, first)
            level += 1
            owner, names = np.repeat(filled, np.diff(first, append=len(symbols))), symbols
            if level < LEVEL:
                short = sizes[owner] < SHORT
                owner, names = owner[short], names[short]
            slot = owner * SLOTS + (names >> np.uint64(58)).astype(np.int64)
            np.minimum.at(least, slot, names << np.uint64(6))
    names = 1 + (least >> np.uint64(6)) % np.uint64(65535)
    return np.where(least == np.iinfo(np.uint64).max, 0, names).astype(">u2").reshape(-1, SLOTS)


def fingerprints(texts: list[str]) -> Iterator[str]:
    """The fingerprint of each text, in hexadecimal digits."""
    ends = np.cumsum([len(t) for t in texts])
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _CHUNK, "right")))
        yield from (row.tobytes().hex() for row in sampled_names(texts[at:upto]))
        at = upto


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated share of all phrases of two texts that both have, from their fingerprints: 0 to 1.

    Two texts that are both empty are alike; an empty and another text are not.
    """
    names = [F.regexp_extract_all(side, F.lit("...."), F.lit(0)) for side in (left, right)]
    # slots with a name on either side
    used = F.filter(F.zip_with(*names, lambda a, b: F.struct(a.alias("a"), b.alias("b"))), lambda s: F.greatest(s["a"], s["b"]) > "0000")
    equal = F.size(F.filter(used, lambda s: s["a"] == s["b"]))
    return F.when(F.size(used) == 0, 1.0).otherwise(equal / F.size(used))


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column: ``columns`` maps names to text columns.

    A fingerprint has 256 hexadecimal digits. Equal texts have equal ones, in
    any table. A null text counts as empty. Long texts are parsed whole, in
    about 60 bytes of memory a character.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(fingerprints(texts.fillna("").tolist())), dtype=object)

    return docs.withColumns({name: fingerprint(F.col(text)) for name, text in columns.items()})
