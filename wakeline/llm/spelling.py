"""Spelling variants: words one edit apart, each led to the form that is written most."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.tables import store
from wakeline.session import ship_package

#: A word: letters of the Latin alphabet with the accents of Western Europe.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
#: A form is written at least this many times as often as its variant.
FORM_RATIO = 5
#: Words compared with each other at once: a block pair has this many rows and columns.
BLOCK = 512
#: Words that share half of their letters are held together up to this many; more are dealt out in parts.
MOST = 8192

_NEAR = "word string, n_near long, near_n long, near string"


def words(docs: DataFrame, shortest: int = MIN_LENGTH) -> DataFrame:
    """Every word of ``shortest`` letters or more, A-Z lower-cased, as ``doc_id, word``; one row per occurrence."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{shortest},}})"), F.lit(1)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", runs.alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def _codes(block: list[str]) -> np.ndarray:
    """The words' code points, one word per column, padded with zeros."""
    codes = np.array(block).view(np.uint32).reshape(len(block), -1)
    return np.ascontiguousarray(codes.T, np.min_scalar_type(int(codes.max())))


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each word of one block with each word of the other."""
    going = np.ones((left.shape[1], right.shape[1]), bool)
    # wide enough for the sum of two such lengths and one
    length = np.zeros(going.shape, np.min_scalar_type(2 * len(left) + 1))
    for a, b in zip(left, right):
        going &= a[:, None] == b
        if not going.any():
            break
        length += going.view(np.uint8)
    return length


def _single_edits(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of words that one edit turns into each other, from whole groups sorted by ``bucket``.

    Blocks of rows are compared with each other as long as they share a bucket.
    Two words are one edit apart if their common beginning and end together
    leave at most one letter of the longer word.
    """
    word, size = rows["word"].tolist(), rows["word"].str.len().to_numpy()
    group = (rows["bucket"] != rows["bucket"].shift()).cumsum().to_numpy()
    part, apart, shorter = (rows[c].to_numpy() for c in ("part", "apart", "shorter"))
    half = np.where(rows["at_end"], shorter // 2, 0)
    starts = range(0, len(rows), BLOCK)
    forward = [_codes(word[at : at + BLOCK]) for at in starts]
    backward = [_codes([w[::-1] for w in word[at : at + BLOCK]]) for at in starts]
    found = []
    for x, at in enumerate(starts):
        own = slice(at, at + BLOCK)
        last = group[own][-1]
        for y in range(x, len(starts)):
            other = slice(starts[y], starts[y] + BLOCK)
            if group[starts[y]] > last:
                break
            begin, end = _common(forward[x], forward[y]), _common(backward[x], backward[y])
            longer = np.maximum(*np.ix_(size[own].astype(begin.dtype), size[other].astype(begin.dtype)))
            near = np.flatnonzero(begin + end + begin.dtype.type(1) >= longer)
            shared_half = begin.ravel()[near]
            i, j = np.divmod(near, begin.shape[1])
            i, j = i + at, j + starts[y]
            keep = (i < j) & (group[i] == group[j]) & (np.minimum(size[i], size[j]) == shorter[i])
            # words that share their first half too have met there
            keep &= (half[i] == 0) | (shared_half < half[i])
            keep &= (part[i] != part[j]) == apart[i]
            found.append((i[keep], j[keep]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word with near ones: how many, and the one written most."""
    held = pd.DataFrame()
    for batch in chain(batches, [None]):
        rows = pd.concat([held, batch], ignore_index=True)
        if rows.empty:
            continue
        # the next batch may go on with the last bucket
        complete = len(rows) if batch is None else int(rows["bucket"].searchsorted(rows["bucket"].iat[-1]))
        held, rows = rows[complete:], rows[:complete]
        if rows.empty:
            continue
        i, j = _single_edits(rows)
        i, j = np.append(i, j), np.append(j, i)
        most = np.lexsort((rows["word"].to_numpy(str), -rows["n"]))
        place = np.empty(len(rows), np.int64)
        place[most] = np.arange(len(rows))
        first = np.full(len(rows), len(rows))
        np.minimum.at(first, i, place[j])
        has = np.flatnonzero(first < len(rows))
        best = rows.iloc[most[first[has]]]
        yield pd.DataFrame({
            "word": rows["word"].to_numpy()[has],
            "n_near": np.bincount(i, minlength=len(rows))[has],
            "near_n": best["n"].to_numpy(),
            "near": best["word"].to_numpy(),
        })


def _buckets(counted: DataFrame, most: int) -> DataFrame:
    """Each word under the halves that it shares with every word one edit away.

    An edit leaves the first or the last half of the shorter word as it is.
    Words meet those as long as they are and those one letter longer. A bucket
    of more than ``most`` words is dealt out: all pairs of its parts meet.
    """
    length = F.length("word")
    entries = (
        counted.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
        .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("at_end"))
        .withColumn("first", F.floor(F.col("shorter") / 2).cast("int"))
        .withColumn("rest", F.col("shorter") - F.col("first"))
        .withColumn("half", F.expr("IF(at_end, right(word, rest), left(word, first))"))
        .drop("first", "rest")
    )
    key = ["shorter", "at_end", "half"]
    crowded = entries.groupBy(key).count().where(F.col("count") > most)
    parts = F.coalesce(F.ceil(F.col("count") / most), F.lit(1))
    dealt = entries.join(crowded, key, "left").withColumn("parts", parts).drop("count")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    bucket = F.concat_ws(" ", "shorter", "at_end", "half", F.least("part", "other"), F.greatest("part", "other"))
    return met.select(
        bucket.alias("bucket"), "word", "n", "shorter", "at_end", "part", (F.col("part") != F.col("other")).alias("apart")
    )


def spelling_variants(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, most: int = MOST
) -> DataFrame:
    """One row per word of ``occurrences`` (``word``, one row each): its variants and its usual form.

    Counts words of at least ``min_length`` code points and keeps those with
    ``min_count`` occurrences. Two are near if one inserted, deleted or replaced
    code point turns one into the other. ``form`` is the near word written most
    (ties: the smaller one) if that is at least five times as often; ``root``
    is where following forms ends. ``n_near`` counts near words, ``form_n`` is
    the form's count. Null words and other columns are ignored.
    """
    spark = occurrences.sparkSession
    ship_package(spark)
    counted = store(
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count),
        "words",
    )
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    near = (
        _buckets(counted, most)
        .repartition(parts, "bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(_near_words, _NEAR)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.minus_n")).alias("near_n"))
    )
    is_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    found = store(
        counted.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        # each turn doubles the steps taken; counts grow fivefold a step, so there are few
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = store(
            roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), "onward"), "roots"
        )
        moved = not roots.where("onward IS NOT NULL").isEmpty()
        roots = roots.drop("onward")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
