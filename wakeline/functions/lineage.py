"""Cutting lineage before a result is used more than once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame reading the stored result.

    Uses a reliable checkpoint in the session's checkpoint folder (shared
    storage on a cluster, so losing an executor loses nothing). Without a
    checkpoint folder it persists to memory and disk instead, which Spark
    recomputes from lineage if an executor is lost.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def spread(df: DataFrame, always: bool = False) -> DataFrame:
    """``df`` over at least the cluster's default parallelism, for CPU-heavy row work.

    Parsing text or scoring with a Python UDF costs far more per row than
    moving the row, so an input read as fewer splits than there are cores is
    spread round-robin first; inputs that already have enough partitions are
    left alone. With ``always`` the rows are repartitioned regardless, which
    also keeps adaptive execution from merging a small input into one task
    just before the costly stage.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if always:
        return df.repartition(max(target, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    try:
        current = df.rdd.getNumPartitions()
    except Exception:
        current = 0
    if current < target:
        return df.repartition(max(current, target))
    return df
