"""Finding benchmark passages in documents by spaced-seed hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wakeline.llm.tables import store
from wakeline.session import ship_package
from wakeline.sources.tables import read_table

#: Token positions that count, 1, and that are ignored, 0. Wherever its substitutions lie, any overlap within the
#: limits below matches one of these.
MASKS = ("111111", "11101011", "11001111", "101100100011")
#: Texts of fewer words than the first mask are looked up whole, by a mask of their own length.
_WHOLE = tuple("1" * n for n in range(1, len(MASKS[0])))
#: Words that an overlap needs at least, and the share of them that must be equal.
MIN_WORDS = 13
MIN_SIMILARITY = 0.8
#: Words kept around a hit, more than enough for an overlap of MIN_WORDS on either side.
_CONTEXT = 64
#: Bits of the filter that documents' seeds pass before the join; its size does not depend on the data.
_FILTER_BITS = 24
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text: runs of letters, digits and non-ASCII bytes, A-Z lower-cased."""
    words = (text or b"").translate(_PLAIN).split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def seeds(words: np.ndarray, mask_no: int) -> np.ndarray:
    """Hash of the words under a mask at each place where the whole mask fits."""
    mask = (*MASKS, *_WHOLE)[mask_no]
    n = max(0, len(words) - len(mask) + 1)
    out = np.full(n, mask_no + 1, np.uint64)
    for at in (i for i, kept in enumerate(mask) if kept == "1"):
        out = (out ^ words[at : at + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def best_overlap(passage: np.ndarray, item: np.ndarray, offset: int) -> tuple[int, int, int]:
    """Start in ``item``, length and equal words of the longest overlap that is similar enough.

    ``offset`` is where the item's first word would lie in the passage; they must meet there. The
    overlap starts and ends with equal words, and :data:`MIN_SIMILARITY` of
    its words are equal; of overlaps equally long the first is taken.

    Each equal word adds to a running score and each step costs
    :data:`MIN_SIMILARITY` of it, so an overlap is similar enough if the score
    hardly falls from its start to its end. The farthest such start is the
    first place where the lowest score so far is low enough.
    """
    first, last = max(0, -offset), min(len(item), len(passage) - offset)
    equal = item[first:last] == passage[first + offset : last + offset]
    places = np.flatnonzero(equal)
    if not len(places):
        return 0, 0, 0
    percent = round(100 * MIN_SIMILARITY)
    score = 100 * np.arange(len(places)) - percent * places
    starts = np.searchsorted(-np.minimum.accumulate(score), percent - 100 - score)
    lengths = places - places[starts] + 1
    b = int(lengths.argmax())
    a = int(starts[b])
    return int(first + places[a]), int(lengths[b]), b - a + 1


def _seed_table(items: DataFrame) -> DataFrame:
    """``seed, item, item_at`` of every place of every benchmark text.

    ``whole`` is the number of words of a text too short for the masks, which has one seed, else 0.
    """

    def split(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for item, text in zip(part["item"], part["text"]):
                words = word_hashes(text)
                whole = len(words) if len(words) <= len(_WHOLE) else 0
                for k in [len(MASKS) + whole - 1] if whole else range(len(MASKS)):
                    found = seeds(words, k).view(np.int64)
                    yield pd.DataFrame({"seed": found, "item": item, "item_at": np.arange(len(found)), "whole": whole})

    return items.mapInPandas(split, "seed long, item long, item_at int, whole int")


def _passages(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Passages of ``docs`` around seeds that may be the benchmark's.

    ``wanted`` is a fixed-size filter of the benchmark's seeds. Rows hold the
    words' hashes of a passage, its first word's number and its seeds.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)
    low = np.uint64((1 << _FILTER_BITS) - 1)

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                words = word_hashes(text)
                hits = []
                for k in range(len(MASKS)):
                    found = seeds(words, k)
                    at = np.flatnonzero(shared.value[(found & low).astype(np.int64)])
                    hits.append(np.stack([at, found[at].view(np.int64)]))
                at, found = np.concatenate(hits, axis=1)
                order = np.argsort(at, kind="stable")
                breaks = np.flatnonzero(np.diff(at[order]) > _CONTEXT) + 1
                for run in np.split(order, breaks) if len(order) else []:
                    start = max(0, at[run[0]] - _CONTEXT)
                    passage = words[start : at[run[-1]] + 2 * _CONTEXT].view(np.int64)
                    rows.append((doc_id, start, passage, found[run], at[run] - start))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "passage", "seeds", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start int, passage array<long>, seeds array<long>, places array<int>"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInPandas(scan, schema)


def _whole_texts(docs: DataFrame, table: DataFrame, lengths: list[int]) -> DataFrame:
    """The first place in each of ``docs`` of every benchmark text in ``table``, all of them of ``lengths`` words."""

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for doc_id, text in zip(part["doc_id"], part["text"]):
                words = word_hashes(text)
                for n in lengths:
                    found, at = np.unique(seeds(words, len(MASKS) + n - 1).view(np.int64), return_index=True)
                    yield pd.DataFrame({"doc_id": pd.Series([doc_id] * len(at), dtype=part["doc_id"].dtype), "seed": found, "start": at})

    kind = docs.schema["doc_id"].dataType.simpleString()
    places = docs.select("doc_id", F.col("text").cast("binary")).mapInPandas(scan, f"doc_id {kind}, seed long, start int")
    words = F.col("whole")
    return places.join(table, "seed").select(
        "doc_id", "item", "start", F.lit(0).alias("item_start"), words.alias("words"), words.alias("equal_words")
    )


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages that ``docs`` (``doc_id, text``) share with ``benchmark`` (``item_id, text``).

    One row per document and item with the longest overlap: ``doc_id, item_id,
    start`` (the document's word), ``item_start, words, equal_words``. Overlaps
    have :data:`MIN_WORDS` words or more, some of which may be substituted.
    Items shorter than that must occur whole. Null and empty texts share nothing. Rows
    that repeat a ``doc_id`` count as one document, and so do rows without one;
    the same holds for items.
    """
    ship_package(docs.sparkSession)
    named = benchmark.where("text is not null").select("item_id", F.xxhash64("text").alias("item"), "text")
    items = named.select("item", F.col("text").cast("binary")).distinct()
    table = store(_seed_table(items), "benchmark-seeds")
    bits = table.select(F.col("seed").bitwiseAND((1 << _FILTER_BITS) - 1).alias("bit")).distinct().toPandas()["bit"]
    wanted = np.zeros(1 << _FILTER_BITS, bool)
    wanted[bits.to_numpy()] = True

    passages = store(_passages(docs, wanted).withColumn("passage_no", F.monotonically_increasing_id()), "passages")
    hits = passages.select("passage_no", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
    aligned = (
        hits.select("passage_no", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
        .join(table.where("whole = 0"), "seed")
        .select("passage_no", "item", (F.col("place") - F.col("item_at")).alias("offset"))
        .distinct()
    )

    def verify(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for row in part.itertuples(index=False):
                item = word_hashes(row.text).view(np.int64)
                at, length, equal = best_overlap(row.passage, item, row.offset)
                if length >= min(MIN_WORDS, len(item)):
                    rows.append((row.doc_id, row.item, row.start + row.offset + at, at, length, equal))
            yield pd.DataFrame(rows, columns=["doc_id", "item", "start", "item_start", "words", "equal_words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = (
        aligned.join(passages.select("passage_no", "doc_id", "start", "passage"), "passage_no")
        .join(items, "item")
        .mapInPandas(verify, f"doc_id {kind}, item long, start int, item_start int, words int, equal_words int")
    )
    short = table.where("whole > 0")
    lengths = [row.whole for row in short.select("whole").distinct().collect()]
    if lengths:
        found = found.unionByName(_whole_texts(docs, short, lengths))
    found = found.join(named.select("item", "item_id").distinct(), "item")
    longest = F.max_by(
        F.struct("start", "item_start", "words", "equal_words"), F.struct("words", "equal_words", -F.col("start"))
    )
    return found.groupBy("doc_id", "item_id").agg(longest.alias("best")).select("doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that share a passage with ``benchmark``.

    Rows are told apart by id and text, so a clean text stays if another one
    shares its ``doc_id``, and texts without an id are searched like all others.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = benchmark_overlaps(keyed.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    return keyed.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").drop("_row")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document and benchmark item that share a passage, with its place and length."""
    return benchmark_overlaps(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
