"""Random Cut Forest as a ``pyspark.ml`` Estimator and Model.

Fitting stores the input's keys and features once, then runs three Spark
steps over the stored copy:

1. **Pool.** Every row gets a seeded hash of its key columns; one distributed
   pass keeps the ``numTrees * numSamplesPerTree`` rows with the smallest
   hash (a threshold filter, then a top-k over the few survivors). The pool
   is a uniform sample without replacement and its size never grows with
   the input.
2. **Per-tree samples.** The pool is repeated once per tree and each tree
   keeps the ``numSamplesPerTree`` rows with the smallest hash of
   ``(seed, tree, key)``: a window per tree, so each tree is a uniform
   sample without replacement of all rows (all rows when there are fewer).
3. **Grow.** ``groupBy("tree_id").applyInPandas`` grows each tree in its own
   task from its sample, with randomness seeded by ``(seed, tree_id)``.

The nodes (at most ``numTrees * (2 * numSamplesPerTree - 1)`` rows, about
15 MB at 100 trees of 256 samples and 18 features, whatever the input size)
are kept by the model, broadcast to executors, and scoring is an iterator
pandas UDF over Arrow batches. Saved models are a Parquet node table plus a
JSON metadata file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasSeed
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.forest.trees import NODE_COLUMNS, NODE_SCHEMA, SCORED_TOGETHER, PackedForest, grow_tree
from wakeline.functions.columns import unit_hash
from wakeline.functions.lineage import materialize
from wakeline.session import ship_package


NODE_ARROW_SCHEMA = pa.schema(
    [
        ("tree_id", pa.int32()),
        ("node_id", pa.int32()),
        ("left_id", pa.int32()),
        ("right_id", pa.int32()),
        ("cut_dim", pa.int32()),
        ("cut_value", pa.float64()),
        ("n_points", pa.int32()),
        ("box_min", pa.list_(pa.float64())),
        ("box_max", pa.list_(pa.float64())),
    ]
)


class _ForestParams(HasFeaturesCol, HasSeed):
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    numSamplesPerTree = Param(
        Params._dummy(), "numSamplesPerTree", "points drawn per tree", TypeConverters.toInt
    )
    keyCols = Param(
        Params._dummy(),
        "keyCols",
        "columns identifying a row; sampling hashes them",
        TypeConverters.toListString,
    )
    scoreCol = Param(Params._dummy(), "scoreCol", "output score column", TypeConverters.toString)
    standardize = Param(
        Params._dummy(),
        "standardize",
        "replace each feature by (x - mean) / sample stddev before growing and scoring",
        TypeConverters.toBoolean,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            numTrees=100,
            numSamplesPerTree=256,
            seed=42,
            featuresCol="features",
            keyCols=[],
            scoreCol="anomaly_score",
            standardize=False,
        )


def standardized(features: str, means: list[float], stds: list[float]):
    """Column expression: the feature array with each value replaced by (x - mean) / std.

    A feature whose deviation is 0 or missing becomes 0.
    """
    m = F.array(*[F.lit(float(v)) for v in means])
    s = F.array(*[F.lit(float(v) if v else 0.0) for v in stds])
    return F.transform(
        F.col(features),
        lambda x, i: F.when(s[i] > 0, (x - m[i]) / s[i]).otherwise(F.lit(0.0)),
    )


class RandomCutForest(Estimator, _ForestParams, MLWritable):
    """Unsupervised Random Cut Forest over an array-of-doubles features column."""

    @keyword_only
    def __init__(
        self,
        *,
        featuresCol="features",
        keyCols=None,
        numTrees=100,
        numSamplesPerTree=256,
        seed=42,
        scoreCol="anomaly_score",
        standardize=False,
    ):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> RandomCutForestModel:
        feats = self.getFeaturesCol()
        keys = self.getOrDefault(self.keyCols) or []
        n_trees = self.getOrDefault(self.numTrees)
        m = self.getOrDefault(self.numSamplesPerTree)
        seed = self.getOrDefault(self.seed)
        if n_trees < 1 or m < 1:
            raise ValueError("numTrees and numSamplesPerTree must be positive")
        ship_package(dataset.sparkSession)
        if not keys:
            keys = [feats]
        cols = list(dict.fromkeys([*keys, feats]))
        # the sampling passes (and the moments) all read the keys and
        # features, so they are computed from the input once and stored
        data = materialize(dataset.select(*cols))
        means = stds = None
        if self.getOrDefault(self.standardize):
            means, stds = _moments(data, feats)
            data = data.withColumn(feats, standardized(feats, means, stds))
        samples, pool = _tree_samples(data, keys, feats, n_trees, m, seed)
        try:
            nodes = _grow(samples, keys, feats, seed).toArrow().to_pandas()
        finally:
            pool.unpersist()
        model = RandomCutForestModel(nodes, means=means, stds=stds)
        model._resetUid(self.uid)
        model._set(
            featuresCol=feats,
            keyCols=self.getOrDefault(self.keyCols) or [],
            numTrees=n_trees,
            numSamplesPerTree=m,
            seed=seed,
            scoreCol=self.getOrDefault(self.scoreCol),
            standardize=self.getOrDefault(self.standardize),
        )
        return model

    def write(self):
        raise NotImplementedError("save the fitted model instead")


def _moments(df: DataFrame, feats: str) -> tuple[list[float], list[float]]:
    """Per-feature mean and sample standard deviation, in one aggregate."""
    width = len(df.select(feats).first()[0])
    row = df.agg(
        *[F.avg(F.col(feats)[i]).alias(f"m{i}") for i in range(width)],
        *[F.stddev_samp(F.col(feats)[i]).alias(f"s{i}") for i in range(width)],
    ).first()
    means = [float(row[f"m{i}"] or 0.0) for i in range(width)]
    stds = [float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(width)]
    return means, stds


def _pool(df: DataFrame, keys: list[str], size: int, seed: int) -> DataFrame:
    """The ``size`` rows with the smallest seeded key hash (all rows if fewer).

    One aggregate counts the rows and, for every threshold 2^-k, the rows
    hashing below it; the smallest threshold keeping at least ``size`` rows
    filters the input, and a top-k over those few survivors gives the pool.
    """
    hashed = df.withColumn("_u", unit_hash(seed, *keys))
    levels = list(range(0, 54))
    counts = hashed.agg(
        F.count("*").alias("n"),
        *[F.count_if(F.col("_u") < F.lit(2.0**-k)).alias(f"c{k}") for k in levels],
    ).first()
    if counts["n"] <= size:
        return hashed
    k_best = max(k for k in levels if counts[f"c{k}"] >= size)
    order = [F.col("_u")] + [F.col(k).asc_nulls_first() for k in keys]
    return hashed.where(F.col("_u") < F.lit(2.0**-k_best)).orderBy(*order).limit(size)


def _tree_samples(df, keys, feats, n_trees, m, seed) -> tuple[DataFrame, DataFrame]:
    """Each tree's ``m`` rows: (tree_id, _rn, features), and the cached numbered pool.

    Pool rows are numbered once in hash order (a window over at most
    ``n_trees * m`` rows). The per-tree draw then ranks only small
    ``(tree_id, _idx)`` pairs, and the features are attached by a broadcast
    of the pool, whose size is fixed by the forest's parameters. The caller
    releases the cached pool once the trees are grown.
    """
    pool = _pool(df, keys, n_trees * m, seed)
    order = [F.col("_u")] + [F.col(k).asc_nulls_first() for k in keys]
    indexed = pool.withColumn("_idx", F.row_number().over(Window.orderBy(*order)) - 1)
    indexed = indexed.select("_idx", feats).persist()
    trees = indexed.select(
        "_idx", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree_id")
    ).withColumn("_h", unit_hash(seed, F.col("tree_id"), F.col("_idx")))
    w = Window.partitionBy("tree_id").orderBy("_h", "_idx")
    picks = trees.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= m)
    samples = picks.join(F.broadcast(indexed), "_idx").select("tree_id", "_rn", feats)
    return samples, indexed


def _grow(samples: DataFrame, keys, feats, seed) -> DataFrame:
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_rn", kind="stable")
        tree_id = int(pdf["tree_id"].iloc[0])
        points = np.vstack(pdf[feats].map(lambda v: np.asarray(v, dtype=np.float64)).to_list())
        rng = np.random.default_rng([int(seed), tree_id])
        return grow_tree(points, rng, tree_id)

    # an explicit count keeps adaptive execution from merging the trees into one task
    parts = samples.sparkSession.sparkContext.defaultParallelism * 2
    spread_trees = samples.select("tree_id", "_rn", feats).repartition(parts, "tree_id")
    return spread_trees.groupBy("tree_id").applyInPandas(grow, schema=NODE_SCHEMA)


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over all cores ahead of Python scoring.

    One task per core: a row costs less the more rows are scored together, and
    tasks read theirs in batches, so large ones need no more memory.
    """
    return df if df.isStreaming else df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def scores_of(forest: PackedForest, batches: list[np.ndarray]) -> Iterator[pd.Series]:
    """The scores of each batch, worked out for all of them together."""
    ends = np.cumsum([len(b) for b in batches])[:-1]
    return map(pd.Series, np.split(forest.score(np.concatenate(batches)), ends))


class RandomCutForestModel(Model, _ForestParams, MLWritable, MLReadable):
    """A fitted forest; ``transform`` adds the anomaly score (higher is more unusual)."""

    def __init__(self, nodes: pd.DataFrame | None = None, means=None, stds=None, threshold=None):
        super().__init__()
        self.nodes = nodes if nodes is not None else pd.DataFrame(columns=NODE_COLUMNS)
        self.means = means
        self.stds = stds
        self.threshold = threshold

    def node_table(self, spark: SparkSession) -> DataFrame:
        """The nodes as a Spark DataFrame, one row per node."""
        table = pa.Table.from_pandas(
            self.nodes[NODE_COLUMNS], schema=NODE_ARROW_SCHEMA, preserve_index=False
        )
        return spark.createDataFrame(table)

    def _score_udf(self, spark: SparkSession):
        ship_package(spark)
        shared = spark.sparkContext.broadcast(PackedForest(self.nodes))

        @F.pandas_udf(T.DoubleType())
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            forest = shared.value
            held, rows = [], 0
            for s in batches:
                held.append(np.vstack(s).astype(np.float64, copy=False) if len(s) else np.empty((0, forest.box_min.shape[1])))
                rows += len(s)
                if rows >= SCORED_TOGETHER:
                    yield from scores_of(forest, held)
                    held, rows = [], 0
            if held:
                yield from scores_of(forest, held)

        return score

    def score_column(self, spark: SparkSession, features=None):
        """Column expression scoring an array-of-doubles column with this forest."""
        feats = self.getFeaturesCol() if features is None else features
        col = F.col(feats) if isinstance(feats, str) else feats
        if self.means is not None:
            m = F.array(*[F.lit(float(v)) for v in self.means])
            s = F.array(*[F.lit(float(v) if v else 0.0) for v in self.stds])
            col = F.transform(
                col, lambda x, i: F.when(s[i] > 0, (x - m[i]) / s[i]).otherwise(F.lit(0.0))
            )
        return self._score_udf(spark)(col)

    def score(self, df: DataFrame, features=None, score_col: str | None = None) -> DataFrame:
        """``df`` spread over the cluster with the score of a features column added."""
        name = score_col or self.getOrDefault(self.scoreCol)
        return spread(df).withColumn(name, self.score_column(df.sparkSession, features))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return spread(dataset).withColumn(
            self.getOrDefault(self.scoreCol), self.score_column(dataset.sparkSession)
        )

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: RandomCutForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        from wakeline.sources import fs

        spark = self.sparkSession
        m = self.model
        meta = {
            "class": "wakeline.forest.RandomCutForestModel",
            "uid": m.uid,
            "params": {
                "featuresCol": m.getFeaturesCol(),
                "keyCols": m.getOrDefault(m.keyCols),
                "numTrees": m.getOrDefault(m.numTrees),
                "numSamplesPerTree": m.getOrDefault(m.numSamplesPerTree),
                "seed": m.getOrDefault(m.seed),
                "scoreCol": m.getOrDefault(m.scoreCol),
                "standardize": m.getOrDefault(m.standardize),
            },
            "means": m.means,
            "stds": m.stds,
            "threshold": m.threshold,
        }
        m.node_table(spark).coalesce(1).write.mode("overwrite").parquet(fs.join(path, "nodes"))
        fs.write_text(spark, fs.join(path, "metadata.json"), json.dumps(meta, indent=2))


class _ModelReader(MLReader):
    def load(self, path: str) -> RandomCutForestModel:
        from wakeline.sources import fs

        spark = self.sparkSession
        text = fs.read_text(spark, fs.join(path, "metadata.json"))
        if text is None:
            raise FileNotFoundError(f"no forest saved at {path}")
        meta = json.loads(text)
        nodes = spark.read.parquet(fs.join(path, "nodes")).toArrow().to_pandas()
        model = RandomCutForestModel(
            nodes, means=meta.get("means"), stds=meta.get("stds"), threshold=meta.get("threshold")
        )
        model._resetUid(meta["uid"])
        model._set(**meta["params"])
        return model


def load_forest(path: str) -> RandomCutForestModel:
    return RandomCutForestModel.load(path)
