"""Removing word sequences that repeat anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wakeline.llm.tables import store
from wakeline.session import ship_package
from wakeline.sources.tables import read_table

#: Words of the shortest repeated sequence that is removed.
WINDOW_WORDS = 35
#: Words of the grams whose smallest hash in a window is the window's anchor.
_GRAM = 8
_FACTOR = 0x9E3779B97F4A7C15


def _rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` values; equal runs have equal hashes wherever they stand."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        out = out * np.uint64(_FACTOR) + hashes[i : i + len(out)]
    out ^= out >> np.uint64(32)
    return out * np.uint64(_FACTOR)


def _window_minima(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of each ``n`` neighbours, by doubling."""
    size = 1
    while 2 * size <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (n - size)], values[n - size :])


def _word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def anchored_runs(text: bytes | None, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: ``anchor, content, first, windows, repeats``.

    Equal windows have equal anchors, so a window can only repeat within runs
    of its anchor. ``content`` is a hash of all words of the run, and
    ``repeats`` tells whether a window of the run occurs twice in this text.
    """
    words = _word_hashes(text or b"")
    if len(words) < window:
        return (*(np.zeros(0, np.int64),) * 4, np.zeros(0, bool))
    minima = _window_minima(_rolling(words, _GRAM), window - _GRAM + 1)
    first = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
    count = np.diff(np.append(first, len(minima)))
    mixed = _rolling(words, window)
    place = (np.arange(len(mixed)) - np.repeat(first, count)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    content = np.add.reduceat((mixed ^ (mixed >> np.uint64(29))) * place, first)
    repeats = np.zeros(len(first), bool)
    if len(np.unique(mixed)) < len(mixed):
        _, which, times = np.unique(mixed, return_inverse=True, return_counts=True)
        repeats = np.logical_or.reduceat(times[which] > 1, first)
    return minima[first].view(np.int64), content.view(np.int64), first, count, repeats


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where word windows of ``docs`` (``key, text``) occur more than once: ``key, first, windows``.

    A row is a run of ``windows`` neighbouring windows from word ``first`` on.
    Rows with equal ``key`` must have equal texts.

    Runs of windows are compared before single windows: a run whose whole
    content occurs twice is repeated. Only a run with new content whose anchor
    occurs elsewhere, or that repeats a window itself, is read again and
    compared window by window, with one example of each other content of
    that anchor. Counting is by hash with partial sums, so neither copies nor a
    passage that a third of all documents share meet in one task.
    """
    ship_package(docs.sparkSession)

    def find_runs(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), 256):
                rows = part.iloc[at : at + 256]
                found = [anchored_runs(text, window) for text in rows["text"]]
                columns = dict(zip(("anchor", "content", "first", "windows", "repeats"), map(np.concatenate, zip(*found))))
                yield pd.DataFrame({"key": np.repeat(rows["key"].to_numpy(), [len(f[0]) for f in found]), **columns})

    runs = store(
        docs.select("key", F.col("text").cast("binary").alias("text")).mapInPandas(
            find_runs, "key long, anchor long, content long, first int, windows int, repeats boolean"
        ),
        "runs",
    )
    contents = store(
        runs.groupBy("anchor", "content").agg(
            F.count(F.lit(1)).alias("n"),
            F.max("repeats").alias("repeats"),
            F.min(F.struct("key", "first", "windows")).alias("example"),
        ),
        "run-contents",
    )
    copied = runs.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")

    open_anchors = (
        contents.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("contents"), F.min("n").alias("least"), F.max("repeats").alias("repeats"))
        .where("least = 1 and (contents > 1 or repeats)")
    )
    examples = (
        contents.join(open_anchors, "anchor", "left_semi")
        .select("example.key", F.struct("example.first", "example.windows", (F.col("n") == 1).alias("open")).alias("run"))
        .groupBy("key")
        .agg(F.collect_list("run").alias("runs"))
    )

    def hash_windows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for key, text, found in zip(part["key"], part["text"], part["runs"]):
                hashes = _rolling(_word_hashes(text), window).view(np.int64)
                places = [np.arange(r["first"], r["first"] + r["windows"]) for r in found]
                first = np.concatenate(places)
                is_open = np.repeat([r["open"] for r in found], [len(p) for p in places])
                yield pd.DataFrame({"hash": hashes[first], "key": key, "first": first, "open": is_open})

    texts = docs.select("key", F.col("text").cast("binary").alias("text")).join(examples, "key")
    single = store(
        texts.mapInPandas(hash_windows, "hash long, key long, first int, open boolean"), "windows"
    )
    repeated = single.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.max("open").alias("open")).where("n > 1 and open")
    alone = single.where("open").join(repeated.select("hash"), "hash", "left_semi")
    return copied.select("key", "first", "windows").unionByName(alone.select("key", "first", F.lit(1).alias("windows")))


def remove_repeated(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every row of ``docs``.

    Each word covered by a window of ``window`` words that also starts anywhere
    else in the corpus, the same text included, is removed; windows are judged
    on the input. ``kept`` joins the other words by single spaces. Null and
    empty texts have no words; a row that occurs twice loses all its windows.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    spans = (
        repeated_windows(keyed.select("key", "text"), window)
        .groupBy("key")
        .agg(F.collect_set(F.struct("first", "windows")).alias("spans"))
    )

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for text, spans in zip(part["text"], part["spans"]):
                words = (text or b"").split()
                edges = np.zeros(len(words) + 1, np.int64)
                for span in spans if spans is not None else []:
                    edges[span["first"]] += 1
                    edges[span["first"] + span["windows"] + window - 1] -= 1
                covered = np.cumsum(edges)[:-1] > 0
                kept = b" ".join(w for w, gone in zip(words, covered.tolist()) if not gone)
                rows.append((len(words), int(covered.sum()), kept.decode(errors="replace")))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"]).assign(doc_id=part["doc_id"].to_numpy())

    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = keyed.join(spans, "key", "left").select("doc_id", F.col("text").cast("binary").alias("text"), "spans")
    return joined.mapInPandas(cut, f"n_words long, n_removed long, kept string, doc_id {kind}").select(
        "doc_id", "n_words", "n_removed", "kept"
    )


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document are repeated passages, and a digest of the rest."""
    cleaned = remove_repeated(read_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
