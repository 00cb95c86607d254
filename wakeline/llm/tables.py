"""Shared steps of the corpus operators: stored intermediates, words, labels and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.sources import fs

#: A word: a run of bytes other than space, tab, newline, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    Later steps start from the written table, so they neither repeat the work
    nor lose it with an executor.
    """
    spark = df.sparkSession
    path = fs.work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents kept out of training, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled documents outside the held-out third, as ``doc_id, text, label``.

    The ids with the smallest hashes are taken, so a rerun trains on the same
    rows. Only these ids are broadcast: ``most`` bounds their size. An id that
    repeats adds one text, the first by code point.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label"))


def with_running_totals(
    df: DataFrame, group: str, order: list[str], totals: dict[str, Column], buckets: int = 1024
) -> DataFrame:
    """Add, for each name in ``totals``, the sum of its column over the group's earlier rows.

    Rows are ordered within a group by a hash bucket of the ``order`` columns,
    then by those columns. Each bucket is summed on its own and starts from
    the total of the buckets before it, so a group holding a third of all rows
    is spread over ``buckets`` tasks. ``group`` must not be null.
    """
    rows = df.withColumns({f"_{n}": c for n, c in totals.items()}).withColumn(
        "_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets))
    )
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_bucket")
        .agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in totals])
        .select(group, "_bucket", *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}_start") for n in totals])
    )
    within = (
        Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = rows.withColumns({n: F.coalesce(F.sum(f"_{n}").over(within), F.lit(0)) for n in totals})
    joined = summed.join(starts, [group, "_bucket"])
    return joined.select(*df.columns, *[(F.col(n) + F.col(f"_{n}_start")).alias(n) for n in totals])
