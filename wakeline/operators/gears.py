"""The likely gear of a vessel, from how fast and how far out it moves."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import safe_ratio
from wakeline.functions.holdout import held_out

UNKNOWN = "unknown"
#: Speeds are counted in steps of half a knot up to this one.
TOP_KNOTS = 15
#: Upper bounds in metres of the classes that distances are counted in.
DISTANCES = [1_000, 5_000, 10_000, 20_000, 40_000, 80_000, 160_000]


def vessel_tracks(positions: DataFrame) -> DataFrame:
    """One row per vessel: its ``gear`` and ``shares``, the shares of its reports by speed and distance.

    A vessel's gear is that of most of its reports (ties: the first by name);
    unknown counts only without any other. Shares come from whole counts, so
    vessels with equal reports have equal ones, in whatever order they are read.
    """
    speeds = [F.count_if((F.col("speed") >= k / 2) & (F.col("speed") < (k + 1) / 2)) for k in range(2 * TOP_KNOTS)]
    distances = [F.count_if(F.col(c) <= top) for c in ("distance_from_port", "distance_from_shore") for top in DISTANCES]
    by_gear = positions.where("mmsi IS NOT NULL").groupBy("mmsi", "gear").agg(
        F.count(F.lit(1)).alias("reports"), F.array(*speeds, *distances).alias("counts")
    )
    size = len(speeds) + len(distances)
    first = F.min(F.struct(F.col("gear") == UNKNOWN, -F.col("reports"), "gear"))["gear"]
    totals = F.array(*[F.sum(F.col("counts")[k]) for k in range(size)])
    vessels = by_gear.groupBy("mmsi").agg(first.alias("gear"), F.sum("reports").alias("reports"), totals.alias("counts"))
    return vessels.select("mmsi", "gear", F.transform("counts", lambda n: safe_ratio(n, F.col("reports"))).alias("shares"))


def _inputs(vessels: DataFrame) -> DataFrame:
    size = 2 * TOP_KNOTS + 2 * len(DISTANCES)
    return vessels.withColumns({f"in_{k}": F.col("shares")[k] for k in range(size)})


def with_holdout(vessels: DataFrame) -> DataFrame:
    """``vessels`` with ``held_out`` for a fifth of those whose gear is known."""
    known = F.col("gear") != UNKNOWN
    return vessels.withColumn("held_out", known & held_out(vessels.where(known).select("mmsi")))


def train_gear_classifier(vessels: DataFrame, trees: int = 100, depth: int = 8, seed: int = 42) -> PipelineModel:
    """A random forest over the vessels' shares that names their ``gear``; all of ``vessels`` are learned from."""
    size = 2 * TOP_KNOTS + 2 * len(DISTANCES)
    stages = [
        VectorAssembler(inputCols=[f"in_{k}" for k in range(size)], outputCol="inputs"),
        RandomForestClassifier(featuresCol="inputs", labelCol="gear_number", numTrees=trees, maxDepth=depth, seed=seed),
    ]
    names = StringIndexer(inputCol="gear", outputCol="gear_number", stringOrderType="alphabetAsc").fit(vessels)
    forest = Pipeline(stages=stages).fit(_inputs(names.transform(vessels)))
    # a copy has no training summary, which holds the session: tasks can't be sent one that has observed metrics
    return PipelineModel([names.setHandleInvalid("keep"), *forest.stages]).copy()


def classify_gear(vessels: DataFrame, classifier: PipelineModel) -> DataFrame:
    """``vessels`` with ``predicted_gear``, the likeliest gear learned, and its probability ``confidence``."""
    names, *forest = classifier.stages
    scored = PipelineModel(forest).transform(_inputs(vessels))
    share = F.slice(vector_to_array("probability"), 1, len(names.labels))
    best = F.array_max(share)
    gear = F.array(*map(F.lit, names.labels))[(F.array_position(share, best) - 1).cast("int")]
    return scored.select(*vessels.columns, gear.alias("predicted_gear"), best.alias("confidence"))
