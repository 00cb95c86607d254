"""Assigning rows to shards by jump consistent hashing."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.tables import with_running_totals
from wakeline.session import ship_package
from wakeline.sources.tables import read_table

SHARDS = 40


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key, after Lamping and Veach (2014).

    Each key jumps forward through shard numbers at places that depend only on
    the key; its shard is the last one reached below ``shards``. Appending a
    shard therefore moves only the keys whose next jump lands on it.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    following = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = following[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        following[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[following[moving] < shards]
    return shard.astype(np.int32)


def shard_of(shards: int) -> Callable[[Column], Column]:
    """A column function from a 64-bit key to its shard among ``shards``."""

    @F.pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards))

    return shard


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard``, ``grown_shard`` (with one more shard) and ``slot``.

    Only ``doc_id`` decides the shard, so reruns and other tables with the same
    ids agree. ``slot`` numbers the rows of a shard from 0 without gaps. Rows
    with a null or repeated ``doc_id`` share a shard and get slots of their
    own. Columns of these three names in ``docs`` are replaced.
    """
    ship_package(docs.sparkSession)
    key = F.xxhash64("doc_id")
    placed = (
        docs.drop("shard", "grown_shard", "slot")
        .withColumn("shard", shard_of(shards)(key))
        .withColumn("grown_shard", shard_of(shards + 1)(key))
    )
    return with_running_totals(placed, "shard", ["doc_id"], {"slot": F.lit(1)})


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, with its stored size and a checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard"
    )
