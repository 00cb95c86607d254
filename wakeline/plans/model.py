"""Model reports over the tables of a folder: training, scoring, flags and evaluation.

The forest is trained the way the training job does it: the daily table is
published as CSV with its manifest under a fresh folder in the session's
checkpoint storage, read back, and fitted. A trained forest is kept per
table version and settings for the life of the Python process, so the reports that
share it train it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.forest import RandomCutForest
from wakeline.functions.lineage import materialize
from wakeline.operators import anomalies, backtest, drift, features, fleets, requests, tuning
from wakeline.plans import jobs
from wakeline.sources import fs, publish
from wakeline.sources.tables import read_positions, read_table, table_path

_TRAINED: dict[tuple, tuple[str, str]] = {}


def trained_forest(spark: SparkSession, base_dir: str, standardize: bool = False) -> tuple[str, str]:
    """Publish the daily table of ``base_dir`` and train a forest on it.

    Returns ``(features_dir, model_dir)``. A changed positions table is trained on anew.
    """
    version = fs.versions(spark, table_path(base_dir, "positions"))
    key = (spark.sparkContext.applicationId, base_dir, version, standardize)
    if key in _TRAINED and fs.exists(spark, fs.join(_TRAINED[key][1], jobs.FOREST_DIR)):
        return _TRAINED[key]
    root = fs.work_dir(spark, "model")
    features_dir = fs.join(root, "aggregated")
    model_dir = fs.join(root, "models")
    daily = features.vessel_day_features(read_positions(spark, base_dir))
    publish.publish_features(daily, features_dir, single_file=False)
    jobs.train_model_job(spark, features_dir, model_dir, standardize=standardize)
    _TRAINED[key] = (features_dir, model_dir)
    return _TRAINED[key]


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vessel-day's ordered 18-feature vector, missing values as 0."""
    return anomalies.feature_vectors(features.vessel_day_features(read_positions(spark, base_dir)))


def train_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the 100-tree forest on the published daily table; one row per node."""
    _, model_dir = trained_forest(spark, base_dir)
    return spark.read.parquet(fs.join(model_dir, jobs.FOREST_DIR, "nodes"))


def _scored(spark: SparkSession, base_dir: str, standardize: bool = False) -> DataFrame:
    features_dir, model_dir = trained_forest(spark, base_dir, standardize)
    out = fs.work_dir(spark, "scores")
    return jobs.batch_score_job(spark, features_dir, model_dir, out)


def batch_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anomaly score and flag of every vessel-day."""
    return _scored(spark, base_dir)


def train_forest_standardized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores and flags from a forest trained on standardized features."""
    return _scored(spark, base_dir, standardize=True)


def anomalous_vessels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vessels with flagged days."""
    return anomalies.anomalous_vessels(_scored(spark, base_dir))


def vessel_anomaly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vessel: days scored and flagged, mean and maximum score, worst day."""
    return anomalies.vessel_anomaly_summary(_scored(spark, base_dir))


def daily_flag_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC date: vessel-days, mean score and share above the stored training threshold."""
    _, model_dir = trained_forest(spark, base_dir)
    forest = jobs.load_model(model_dir)
    return anomalies.daily_flag_rate(_scored(spark, base_dir), forest.threshold)


def flagged_day_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each flagged vessel-day's three features farthest from its gear's mean."""
    return fleets.flagged_day_drivers(_scored(spark, base_dir), read_positions(spark, base_dir))


def review_label_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    """One settled verdict per reviewed vessel-day."""
    return anomalies.review_label_consensus(read_table(spark, base_dir, "review_labels"))


def labelled_vessel_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily features of reviewed vessel-days with their verdicts."""
    daily = features.vessel_day_features(read_positions(spark, base_dir))
    return anomalies.labelled_vessel_days(daily, review_label_consensus(spark, base_dir))


def evaluate_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement of the flags with reviewers' verdicts, also recorded beside the forest."""
    features_dir, model_dir = trained_forest(spark, base_dir)
    reviews = read_table(spark, base_dir, "review_labels")
    out = fs.work_dir(spark, "scores")
    return jobs.evaluate_model_job(spark, features_dir, model_dir, reviews, out)


def resolve_feature_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature names each published manifest gives training, and their source."""
    out = publish.resolve_feature_columns(read_table(spark, base_dir, "feature_manifests"))
    return out.drop("path")


def model_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record a forest trained under each usable manifest would carry."""
    resolved = publish.resolve_feature_columns(read_table(spark, base_dir, "feature_manifests"))
    return publish.model_records(resolved, jobs.MODEL_NAME)


def score_vessels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest over the per-vessel rollup: each vessel's score and flag."""
    vectors = materialize(
        anomalies.vessel_vectors(features.vessel_summary(read_positions(spark, base_dir)))
    )
    model = RandomCutForest(keyCols=["mmsi"]).fit(vectors)
    scored = materialize(model.transform(vectors).select("mmsi", "anomaly_score"))
    return anomalies.flag_anomalies(scored)


def publish_daily_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the daily table with its manifest and return the file read back."""
    out = fs.work_dir(spark, "publish")
    daily = features.vessel_day_features(read_positions(spark, base_dir))
    publish.publish_features(daily, out)
    return publish.read_features(spark, out)


def exploration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capped grouping comparison, with previews saved as CSV."""
    return jobs.exploration_job(spark, read_positions(spark, base_dir), fs.work_dir(spark, "explore"))


def parse_score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted 18-feature records of the first arrival of each scoring request."""
    return requests.parse_requests(read_table(spark, base_dir, "score_requests"))


def rejected_score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refused scoring requests and records, with the reason."""
    return requests.rejected_requests(read_table(spark, base_dir, "score_requests"))


def score_parsed_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted request record scored with the trained forest (missing values as 0)."""
    _, model_dir = trained_forest(spark, base_dir)
    forest = jobs.load_model(model_dir)
    recs = parse_score_requests(spark, base_dir)
    scored = forest.score(recs, requests.zero_filled(F.col("features")))
    return scored.select("request_id", "record_no", "anomaly_score")


def tune_forest_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement with reviewers' verdicts for a grid of forest sizes and flag thresholds."""
    daily = features.vessel_day_features(read_positions(spark, base_dir))
    consensus = review_label_consensus(spark, base_dir)
    return tuning.tune_forest(anomalies.feature_vectors(daily), consensus)


def monthly_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's flags by a forest trained on earlier vessel-days, against reviewers' verdicts."""
    daily = features.vessel_day_features(read_positions(spark, base_dir))
    return backtest.monthly_backtest(daily, review_label_consensus(spark, base_dir))


def request_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and feature, how far requested values are from the vessel-days trained on."""
    daily = features.vessel_day_features(read_positions(spark, base_dir))
    return drift.request_drift(parse_score_requests(spark, base_dir), daily)
