"""The project's batch jobs: feature publication, training, scoring, exploration.

Each job takes folder paths, reads and writes only there, logs what it did,
and raises on failure instead of carrying on.
"""

from __future__ import annotations

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.forest import RandomCutForest, RandomCutForestModel
from wakeline.functions.lineage import materialize
from wakeline.operators import anomalies, features, fishing, gears, ports, profile
from wakeline.schema import MODEL_RECORD_FILE
from wakeline.sources import fs, publish
from wakeline.sources.position_files import file_names, read_position_csv

log = logging.getLogger(__name__)

MODEL_NAME = "wakeline-random-cut-forest"
FOREST_DIR = "forest"
ANOMALIES_DIR = "anomalies"


def daily_feature_job(
    spark: SparkSession, input_dir: str, output_dir: str, single_file: bool = True
) -> DataFrame:
    """Read every raw position CSV file under ``input_dir``, publish daily features to ``output_dir``.

    Drops ``source``, rolls reports up by vessel and UTC day, writes
    ``aggregated_vessel_days.csv`` and then ``columns_daily.json``. The
    input and output counts are collected with ``observe`` during the write,
    so the input is scanned once. Returns the published table read back.
    With ``single_file=False`` the table is published as parallel part files
    under the same name, for daily tables too large for one writing task.
    """
    rows = read_position_csv(spark, input_dir).drop("source", "file_name", "line_no", "gear")
    from pyspark.sql import Observation

    seen = Observation("input")
    rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
    daily = features.vessel_day_features(rows)
    made = Observation("output")
    daily = daily.observe(made, F.count(F.lit(1)).alias("vessel_days"))
    paths = publish.publish_features(daily, output_dir, single_file=single_file)
    log.info(
        "read %s position rows, published %s vessel-days to %s",
        seen.get.get("rows"),
        made.get.get("vessel_days"),
        paths["data"],
    )
    return publish.read_features(spark, output_dir)


def train_model_job(
    spark: SparkSession,
    features_dir: str,
    model_dir: str,
    num_trees: int = 100,
    samples_per_tree: int = 256,
    seed: int = 42,
    standardize: bool = False,
    k: float = 3.0,
) -> RandomCutForestModel:
    """Train a forest on a published daily table and save it with its record.

    Column names come from the manifest, or the CSV header when the manifest
    is missing or unreadable; the features are those names without the
    identifiers, in that order, missing values as 0, unscaled unless
    ``standardize``. The flag threshold (mean + k * stddev of the training
    rows' scores) is stored with the model for streaming use.
    """
    names, source = publish.resolve_columns(spark, features_dir)
    feats = publish.feature_names(names)
    if not feats:
        raise ValueError(f"no feature columns remain in {names}")
    daily = publish.read_features(spark, features_dir)
    vectors = anomalies.feature_vectors(daily, feats)
    forest = RandomCutForest(
        keyCols=["mmsi", "date_float_ts"],
        numTrees=num_trees,
        numSamplesPerTree=samples_per_tree,
        seed=seed,
        standardize=standardize,
    )
    model = forest.fit(vectors)
    model.threshold = anomalies.score_threshold(model.transform(vectors).select("anomaly_score"), k)
    model.write().overwrite().save(fs.join(model_dir, FOREST_DIR))
    record = {
        "model_name": MODEL_NAME,
        "feature_columns_used": feats,
        "input_data_source": fs.join(features_dir, publish.DAILY_DATA_FILE),
        "etl_metadata_source": source,
    }
    fs.write_text(spark, fs.join(model_dir, MODEL_RECORD_FILE), json.dumps(record, indent=2))
    log.info("trained %d trees on %s features from %s", num_trees, len(feats), source)
    return model


def load_model(model_dir: str) -> RandomCutForestModel:
    return RandomCutForestModel.load(fs.join(model_dir, FOREST_DIR))


def batch_score_job(
    spark: SparkSession, features_dir: str, model_dir: str, output_dir: str, k: float = 3.0
) -> DataFrame:
    """Score every published vessel-day with the saved forest; write the flagged ones.

    Never retrains. Scores are materialized once, the threshold is
    ``mean + k * stddev`` of all scores, and flagged vessel-days go to
    ``<output_dir>/anomalies``. Returns every scored vessel-day.
    """
    model = load_model(model_dir)
    names, _ = publish.resolve_columns(spark, features_dir)
    feats = publish.feature_names(names)
    daily = publish.read_features(spark, features_dir)
    scored = materialize(
        model.transform(anomalies.feature_vectors(daily, feats)).select(
            "mmsi", "date_float_ts", "anomaly_score"
        )
    )
    flagged = anomalies.flag_anomalies(scored, k)
    flagged.where(F.col("is_anomaly")).write.mode("overwrite").parquet(
        fs.join(output_dir, ANOMALIES_DIR)
    )
    return flagged


EVALUATION_FILE = "evaluation.json"


def evaluate_model_job(
    spark: SparkSession,
    features_dir: str,
    model_dir: str,
    reviews: DataFrame,
    output_dir: str,
    k: float = 3.0,
) -> DataFrame:
    """Score the published vessel-days, compare the flags with reviewers' verdicts, record it.

    Reviews are settled to one verdict per vessel-day (the latest non-null
    review wins); the one-row result (confusion counts, accuracy,
    precision, recall, F1) is written as ``evaluation.json`` beside the
    saved forest and returned.
    """
    flagged = batch_score_job(spark, features_dir, model_dir, output_dir, k)
    result = anomalies.evaluate_flags(flagged, anomalies.review_label_consensus(reviews))
    row = result.first()
    fs.write_text(spark, fs.join(model_dir, EVALUATION_FILE), json.dumps(row.asDict(), indent=2))
    log.info("evaluated the forest in %s against reviewers: %s", model_dir, row.asDict())
    return spark.createDataFrame([row], result.schema)


def exploration_job(
    spark: SparkSession,
    positions: DataFrame,
    output_dir: str,
    grid_size: float = 1.0,
    cap: int = 1_000_000,
    seed: int = 42,
) -> DataFrame:
    """Cap the input, compare the three groupings, and save five-row previews as CSV."""
    _log_profile(positions)
    used = materialize(profile.cap_rows(positions, cap, seed))
    _write_previews(used, output_dir, grid_size)
    return profile.compare_groupings(used, grid_size)


def _log_profile(positions: DataFrame) -> None:
    prof = profile.dataset_profile(positions).first()
    log.info("exploring %s rows from %s vessels", prof["rows"], prof["vessels"])


def _write_previews(used: DataFrame, output_dir: str, grid_size: float) -> None:
    """Write the first five rows of the vessel, vessel-date and vessel-cell rollups as CSV."""
    previews = {
        "sample_vessel_agg.csv": profile.preview(features.vessel_summary(used), ["mmsi"]),
        "sample_time_agg.csv": profile.preview(features.vessel_date_summary(used), ["mmsi", "date"]),
        "sample_spatial_agg.csv": profile.preview(
            features.vessel_cell_summary(used, grid_size), ["mmsi", "grid_lat", "grid_lon"]
        ),
    }
    for name, df in previews.items():
        publish.write_table(df, fs.join(output_dir, name), single_file=True)


def explore_csv_job(spark: SparkSession, input_path: str, output_dir: str, grid_size: float = 1.0) -> DataFrame:
    """Compare the three groupings for each raw CSV file, and save five-row previews as CSV.

    ``input_path`` is a file or a folder, of which every file is read, compressed
    or not; a missing path fails the job. All rows are used. Returns one row per
    file, named by its full path.
    """
    files = file_names(spark, input_path)
    rows = materialize(read_position_csv(spark, input_path))
    _log_profile(rows)
    _write_previews(rows, output_dir, grid_size)
    return profile.compare_groupings_by_file(rows, files, grid_size)


FISHING_DIR = "fishing_detector"
GEAR_DIR = "gear_classifier"


def train_fishing_detector_job(spark: SparkSession, positions: DataFrame, model_dir: str) -> DataFrame:
    """Train and save the fishing detector with its held-out quality; return every report scored.

    The detector goes to ``fishing_detector`` under ``model_dir``, accuracy,
    precision and recall on the held-out vessels' labelled reports to
    ``fishing_detector.json`` beside it.
    """
    labelled = materialize(fishing.labelled_reports(positions))
    detector = fishing.train_fishing_detector(labelled.where("NOT held_out"))
    detector.write().overwrite().save(fs.join(model_dir, FISHING_DIR))
    tried = fishing.detect_fishing(labelled.where("held_out"), detector)
    quality = anomalies.evaluate(tried.withColumn("fishes", F.col("predicted") == 1), "label", "fishes").first()
    fs.write_text(spark, fs.join(model_dir, f"{FISHING_DIR}.json"), json.dumps(quality.asDict(), indent=2))
    log.info("trained the fishing detector; on held-out vessels: %s", quality.asDict())
    vessels = labelled.groupBy("mmsi").agg(F.first("held_out").alias("held_out"))
    return fishing.detect_fishing(positions, detector).join(vessels, "mmsi", "left").select(
        "mmsi",
        "timestamp",
        fishing.fishing_label().alias("label"),
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
        "fishing_score",
        "predicted",
    )


def fishing_events_job(positions: DataFrame, model_dir: str) -> DataFrame:
    """Fishing events of all vessels, with the saved detector where reports have no label. Never retrains."""
    detector = PipelineModel.load(fs.join(model_dir, FISHING_DIR))
    judged = fishing.detect_fishing(positions, detector).withColumn("label", fishing.fishing_label())
    return fishing.fishing_events(judged)


def classify_vessel_gear_job(spark: SparkSession, positions: DataFrame, model_dir: str) -> DataFrame:
    """Train and save the gear classifier with its held-out accuracy per gear; return every vessel's likely gear.

    The classifier goes to ``gear_classifier`` under ``model_dir``, vessels and
    accuracy per gear to ``gear_classifier.json`` beside it.
    """
    vessels = materialize(gears.with_holdout(gears.vessel_tracks(positions)))
    classifier = gears.train_gear_classifier(vessels.where((F.col("gear") != gears.UNKNOWN) & ~F.col("held_out")))
    classifier.write().overwrite().save(fs.join(model_dir, GEAR_DIR))
    judged = materialize(gears.classify_gear(vessels, classifier))
    right = F.avg((F.col("gear") == F.col("predicted_gear")).cast("double"))
    quality = judged.where("held_out").groupBy("gear").agg(F.count(F.lit(1)).alias("vessels"), right.alias("accuracy"))
    found = {r.gear: {"vessels": r.vessels, "accuracy": r.accuracy} for r in quality.collect()}
    fs.write_text(spark, fs.join(model_dir, f"{GEAR_DIR}.json"), json.dumps(found, indent=2))
    log.info("trained the gear classifier; on held-out vessels: %s", found)
    return judged.select("mmsi", "gear", "held_out", "predicted_gear", "confidence")


PORT_CELLS_DIR = "port_cells"


def discover_ports_job(spark: SparkSession, positions: DataFrame, output_dir: str) -> DataFrame:
    """Find the ports that vessels use and return one row for each.

    The port of every cell goes to ``port_cells`` under ``output_dir``, to name
    port calls and the ends of trips by.
    """
    in_port = materialize(ports.vessel_days_in_port(positions))
    path = fs.join(output_dir, PORT_CELLS_DIR)
    ports.port_cells(in_port).write.mode("overwrite").parquet(path)
    return ports.port_summary(in_port, spark.read.parquet(path))
