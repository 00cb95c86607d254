"""Forests for successive months, each grown on the rows before its month only."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.forest.estimator import RandomCutForestModel
from wakeline.forest.trees import NODE_COLUMNS, NODE_SCHEMA, grow_tree
from wakeline.functions.columns import unit_hash
from wakeline.functions.lineage import materialize
from wakeline.session import ship_package


def grow_before(
    rows: DataFrame, months: list[datetime.date], trees: int = 100, samples: int = 256, seed: int = 42
) -> DataFrame:
    """The nodes of one forest per month of ``months``: ``forest_month`` and the node columns.

    ``rows`` has ``mmsi, date_float_ts, month, features``. Each forest is the one
    that fitting on the rows before its month alone would give.

    Forests sample the rows with the smallest hashes. A month's candidates are
    among those of the months before it, so one pass over the rows draws the
    samples of all forests: at most ``trees * samples`` rows of each month.
    """
    ship_package(rows.sparkSession)
    pool_size = trees * samples
    order = [F.col("_hash"), F.col("mmsi").asc_nulls_first(), F.col("date_float_ts").asc_nulls_first()]
    hashed = rows.withColumn("_hash", unit_hash(seed, "mmsi", "date_float_ts"))
    best = hashed.withColumn("_rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)))
    later = F.filter(F.array(*map(F.lit, months)), lambda m: m > F.col("month"))
    pools = materialize(
        best.where(F.col("_rank") <= pool_size)
        .withColumn("forest_month", F.explode(later))
        .withColumn("_idx", F.row_number().over(Window.partitionBy("forest_month").orderBy(*order)) - 1)
        .where(F.col("_idx") < pool_size)
        .select("forest_month", "_idx", "features")
    )
    # which places of a pool a tree draws depends on the pool's size only, and most pools are full;
    # explicit counts keep adaptive execution from merging the trees into a few tasks
    parts = rows.sparkSession.sparkContext.defaultParallelism * 4
    sizes = pools.groupBy("forest_month").agg(F.count(F.lit(1)).cast("int").alias("_size"))
    tree_ids = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    by_tree = Window.partitionBy("_size", "tree_id").orderBy("_draw", "_idx")
    picks = (
        sizes.select("_size").distinct()
        .select("_size", tree_ids.alias("tree_id"))
        .repartition(parts, "_size", "tree_id")
        .withColumn("_idx", F.explode(F.sequence(F.lit(0), F.col("_size") - 1)))
        .withColumn("_draw", unit_hash(seed, F.col("tree_id"), F.col("_idx")))
        .withColumn("_place", F.row_number().over(by_tree))
        .where(F.col("_place") <= samples)
    )

    def grow(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("_place")
        tree_id = int(sample["tree_id"].iloc[0])
        nodes = grow_tree(np.vstack(sample["features"]), np.random.default_rng([seed, tree_id]), tree_id)
        return nodes.assign(forest_month=sample["forest_month"].iloc[0])

    drawn = picks.join(sizes, "_size").join(pools, ["forest_month", "_idx"])
    drawn = drawn.repartition(parts, "forest_month", "tree_id")
    grown = drawn.groupBy("forest_month", "tree_id").applyInPandas(grow, f"{NODE_SCHEMA}, forest_month DATE")
    return grown.select("forest_month", *NODE_COLUMNS)


def forest_of(nodes: DataFrame, month: datetime.date) -> RandomCutForestModel:
    """The forest of one month; its size is set by its parameters, not by the data."""
    own = nodes.where(F.col("forest_month") == month).select(*NODE_COLUMNS).orderBy("tree_id", "node_id")
    return RandomCutForestModel(own.toArrow().to_pandas())
