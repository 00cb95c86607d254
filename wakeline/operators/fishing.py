"""Which reports show a vessel fishing, by a classifier trained on the labelled ones, and the events they form."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import nan_to_null, utc_day
from wakeline.functions.holdout import held_out
from wakeline.functions.lineage import materialize
from wakeline.schema import SPEED_NOT_AVAILABLE

MEASURES = ["speed", "distance_from_shore", "distance_from_port"]
#: Stands for a missing measure; none is negative.
MISSING = -1.0


def fishing_label() -> Column:
    """1 for a report labelled fishing, 0 for one labelled not fishing, null without a label."""
    label = nan_to_null("is_fishing")
    return F.when(label > 0, 1).when(label == 0, 0).cast("int")


def with_inputs(positions: DataFrame) -> DataFrame:
    """``positions`` with the measures that a report is judged by, as ``in_<measure>``."""
    speed = F.when(F.col("speed") < SPEED_NOT_AVAILABLE, F.col("speed"))
    found = {"speed": speed, **{m: nan_to_null(m) for m in MEASURES[1:]}}
    return positions.withColumns({f"in_{m}": F.coalesce(c, F.lit(MISSING)) for m, c in found.items()})


def labelled_reports(positions: DataFrame) -> DataFrame:
    """Reports of known vessels that have a label, with ``held_out`` for a fifth of these vessels."""
    labelled = positions.withColumn("label", fishing_label()).where("mmsi IS NOT NULL AND label IS NOT NULL")
    return labelled.withColumn("held_out", held_out(labelled.select("mmsi")))


def train_fishing_detector(labelled: DataFrame, trees: int = 20, depth: int = 8, seed: int = 42) -> PipelineModel:
    """A random forest over speed, distances and gear, from reports with ``label``.

    Only these columns are read. Needs reports of both labels.
    """
    if labelled.select("label").distinct().count() < 2:
        raise ValueError("training needs reports labelled fishing and reports labelled not fishing")
    stages = [
        StringIndexer(inputCol="gear", outputCol="in_gear", handleInvalid="keep"),
        VectorAssembler(inputCols=["in_gear", *[f"in_{m}" for m in MEASURES]], outputCol="inputs"),
        RandomForestClassifier(featuresCol="inputs", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed),
    ]
    detector = Pipeline(stages=stages).fit(with_inputs(labelled).select("label", "gear", *[f"in_{m}" for m in MEASURES]))
    # a copy has no training summary, which holds the session: tasks can't be sent one that has observed metrics
    return detector.copy()


def detect_fishing(positions: DataFrame, detector: PipelineModel) -> DataFrame:
    """``positions`` with ``fishing_score`` in [0, 1] and ``predicted``: 1 from a score of 0.5."""
    scored = detector.transform(with_inputs(positions))
    scored = scored.withColumn("fishing_score", vector_to_array("probability")[1])
    return scored.select(*positions.columns, "fishing_score", (F.col("fishing_score") >= 0.5).cast("int").alias("predicted"))


def fishing_events(judged: DataFrame, gap_seconds: int = 7200) -> DataFrame:
    """One row per fishing event, from reports with ``label`` and ``predicted``.

    A vessel fishes at a second if any report then has label 1, or none and
    prediction 1. An event lasts while the vessel's successive seconds are all
    fishing and at most ``gap_seconds`` apart. Its place is that of its earliest
    located report. Reports without vessel or time are left out.

    An event is named by the second it begins at, found within the day or
    carried over from the days before it, one row each; so no ordered window
    holds more than a day's seconds or a vessel's days.
    """
    located = nan_to_null("lat").isNotNull() & nan_to_null("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    seconds = materialize(
        judged.where("mmsi IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy("mmsi", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count("label").alias("labelled_reports"),
            F.max(F.coalesce("label", "predicted") == 1).alias("fishes"),
            F.min(F.when(located, F.struct("timestamp", "lat", "lon"))).alias("place"),
        )
        .withColumn("day", utc_day("timestamp"))
    )
    days, within = Window.partitionBy("mmsi").orderBy("day"), Window.partitionBy("mmsi", "day").orderBy("timestamp")
    last = F.struct("timestamp", "fishes")
    day_before = (
        seconds.groupBy("mmsi", "day").agg(F.max(last).alias("last")).select("mmsi", "day", F.lag("last").over(days).alias("day_before"))
    )
    before = F.coalesce(F.lag(last).over(within), F.col("day_before"))
    goes_on = before["fishes"] & (F.col("timestamp") - before["timestamp"] <= gap_seconds)
    begun = materialize(
        seconds.join(day_before, ["mmsi", "day"])
        .withColumn("goes_on", F.coalesce(goes_on, F.lit(False)))
        .where("fishes")
        .withColumn("begins", F.when(~F.col("goes_on"), F.col("timestamp")))
        .drop("day_before", "goes_on", "fishes")
    )
    carried = begun.groupBy("mmsi", "day").agg(F.max("begins").alias("begins")).select(
        "mmsi", "day", F.max("begins").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("carried")
    )
    return (
        begun.withColumn("started", F.max("begins").over(within))
        .join(carried, ["mmsi", "day"])
        .groupBy("mmsi", F.coalesce("started", "carried").alias("started"))
        .agg(
            F.max("timestamp").alias("ended"),
            F.sum("reports").alias("reports"),
            F.sum("labelled_reports").alias("labelled_reports"),
            F.min("place").alias("place"),
        )
        .select("mmsi", "started", "ended", "reports", "labelled_reports", "place.lat", "place.lon")
    )
