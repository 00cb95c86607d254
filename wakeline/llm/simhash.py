"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wakeline.llm.links import components
from wakeline.llm.tables import store
from wakeline.session import ship_package
from wakeline.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Fingerprints of one bucket that are compared with each other directly; larger buckets go through whole balls.
DIRECT = 2048
#: Shingles hashed at once, so that a long text needs no more memory than this.
_CHUNK = 1 << 18
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text; 0 for a text without words.

    A-Z are lower-cased, words are split at ASCII white space, and a bit is set
    if it is set in more than half of the hashes of all word shingles. A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, total, _CHUNK):
        part = words[at : at + _CHUNK + shingle_words - 1]
        n = min(_CHUNK, total - at)
        shingles = [b" ".join(part)] if total == 1 else map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
        for k, column in enumerate(hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T):
            counts[8 * k : 8 * k + 8] += np.bincount(column, minlength=256) @ _BITS
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit integer) of every row of ``docs``."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            prints = (fingerprint(text, shingle_words) for text in part)
            yield pd.Series(np.fromiter(prints, np.uint64, len(part)).view(np.int64))

    return docs.select("doc_id", simhash(F.col("text").cast("binary")).alias("fingerprint"))


def _flips(bits: Iterable[int], radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of ``bits``, as signed 64-bit integers."""
    masks = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(bits, r)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _linked(codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all of ``codes`` within ``distance`` bits of each other: a spanning forest."""
    codes = np.unique(codes)
    left = np.ones(len(codes), bool)
    reached: list[int] = []
    while left.any() or reached:
        if not reached:
            reached = [int(left.argmax())]
            left[reached[0]] = False
        at = reached.pop()
        near = np.flatnonzero(left & (np.bitwise_count((codes ^ codes[at]).view(np.uint64)) <= distance))
        left[near] = False
        reached += near.tolist()
        yield np.full(len(near), codes[at]), codes[near]


def _bucket_links(batches: Iterator[pd.DataFrame], distance: int, direct: int) -> Iterator[pd.DataFrame]:
    """Links within each bucket of entries ``bucket, fingerprint``, which come sorted by bucket.

    Members of a bucket beyond ``direct`` come back linked to themselves only, so
    that no more entries than that and a batch are held.
    """
    held, crowded = pd.DataFrame({"fingerprint": [], "bucket": []}, dtype=np.int64), None
    for batch in chain(batches, [None]):
        rows = pd.concat([held, batch])
        if rows.empty:
            continue
        buckets, codes = rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy()
        starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        ends = np.append(starts[1:], len(rows))
        # the next batch may go on with the last bucket
        complete = len(starts) - (batch is not None and ends[-1] - starts[-1] <= direct)
        held = rows[starts[complete] :] if complete < len(starts) else rows[:0]
        links = []
        for k in np.flatnonzero((ends - starts > 1) | (buckets[starts] == crowded)):
            members = codes[starts[k] : ends[k]]
            if k < complete and (len(members) > direct or buckets[starts[k]] == crowded):
                crowded = buckets[starts[k]]
                links.append((members, members))
            elif k < complete:
                links += _linked(members, distance)
        if links:
            yield pd.DataFrame({"a": np.concatenate([a for a, _ in links]), "b": np.concatenate([b for _, b in links])})


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE, direct: int = DIRECT) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``distance`` bits of each other.

    Two such fingerprints differ in at most half of ``distance`` bits in one of
    their 32-bit segments. Each fingerprint enters the table of a segment under
    every value within half of that again, so the two meet under a common
    value, where their complete distance is verified. The entries are sorted
    into buckets once; each bucket is read in one pass that returns a spanning
    forest instead of all pairs. Members of a bucket beyond ``direct`` instead
    enter a table under every 64-bit value within half of ``distance`` and link
    to the smallest member there; this takes no pairs at all.
    """
    spark = prints.sparkSession
    ship_package(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    codes = prints.select("fingerprint").distinct().repartition(parts)
    radius = (distance // 2 + 1) // 2
    low = F.col("fingerprint").bitwiseAND(0xFFFFFFFF)
    high = F.shiftrightunsigned("fingerprint", 32)
    flips = F.array(*map(F.lit, _flips(range(32), radius)))
    # the 33rd bit of a bucket tells the segments apart
    values = F.array(low, high.bitwiseXOR(F.lit(1 << 32)))
    entries = codes.select("fingerprint", F.explode(values).alias("value")).select(
        "fingerprint", F.explode(F.transform(flips, lambda flip: flip.bitwiseXOR(F.col("value")))).alias("bucket")
    )
    found = store(
        entries.repartition(parts, "bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(lambda batches: _bucket_links(batches, distance, direct), "a long, b long"),
        "simhash-links",
    )
    whole = F.explode(F.array(*map(F.lit, _flips(range(64), (distance + 1) // 2))))
    points = (
        found.where("a = b")
        .select(F.col("a").alias("fingerprint"))
        .distinct()
        .withColumn("flip", whole)
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
    )
    stars = (
        points.join(points.groupBy("point").agg(F.min("fingerprint").alias("b")), "point")
        .select(F.col("fingerprint").alias("a"), "b")
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
    )
    return found.where("a != b").union(stars).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Each document's group of near duplicates: ``doc_id, fingerprint, component_id``.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; a group is all that links reach, and ``component_id`` its smallest
    ``doc_id``. Null and empty texts share fingerprint 0. Copies are grouped
    by fingerprint first, so a text's copies cost one entry. Repeated rows give
    repeated rows; a null ``doc_id`` never names a group unless it is alone.
    """
    prints = store(fingerprints(docs, shingle_words), "simhash")
    roots = store(components(fingerprint_links(prints, distance)), "simhash-roots")
    by_print = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = by_print.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(groups.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest ``doc_id``.

    Rows are told apart by id and text: texts that share a ``doc_id`` each stay
    unless they are near duplicates, and so do texts without one, which
    represent a group only if no other member has an id.
    """
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"))
    keyed = docs.withColumn("_row", row)
    groups = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"), shingle_words, distance)
    kept = groups.select(F.col("component_id").alias("_row")).distinct()
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
