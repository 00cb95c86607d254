"""Rollup and exploration reports over the ``positions`` table of a folder.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import features, profile
from wakeline.sources import fs, publish
from wakeline.sources.tables import read_positions


def vessel_day_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily feature table: twenty measures per vessel and UTC day."""
    return features.vessel_day_features(read_positions(spark, base_dir))


def vessel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-vessel rollup of speed, course and position."""
    return features.vessel_summary(read_positions(spark, base_dir))


def vessel_date_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vessel and UTC date: count, speed, course and mean position."""
    return features.vessel_date_summary(read_positions(spark, base_dir))


def vessel_cell_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vessel and one-degree cell, with time between first and last report."""
    return features.vessel_cell_summary(read_positions(spark, base_dir), 1.0)


def vessel_cell_summary_fine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vessel-cell rollup on a 0.1-degree grid."""
    return features.vessel_cell_summary(read_positions(spark, base_dir), 0.1)


def positions_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed reports with event time, UTC day keys and one-degree cell."""
    return features.positions_enriched(read_positions(spark, base_dir))


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports and distinct vessels."""
    return profile.dataset_profile(read_positions(spark, base_dir))


def approx_dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports exactly, distinct vessels by HyperLogLog++."""
    return profile.approx_dataset_profile(read_positions(spark, base_dir))


def compare_groupings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows left by each grouping and their share of the input, in one scan."""
    return profile.compare_groupings(read_positions(spark, base_dir))


def approx_compare_groupings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The grouping comparison with approximate distinct counts."""
    return profile.approx_compare_groupings(read_positions(spark, base_dir))


def occupied_cell_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct one-degree cells reported from."""
    return profile.occupied_cell_count(read_positions(spark, base_dir))


def approx_occupied_cell_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct one-degree cells reported from."""
    return profile.approx_occupied_cell_count(read_positions(spark, base_dir))


def mean_positions_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean reports per vessel and UTC date."""
    return profile.mean_positions_per_day(read_positions(spark, base_dir))


def cap_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position reports capped at 1,000,000 rows drawn without replacement, seed 42."""
    return profile.cap_rows(read_positions(spark, base_dir), 1_000_000, 42)


def capped_compare_groupings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The grouping comparison over the capped sample, as the exploration run reports it."""
    return profile.capped_compare_groupings(read_positions(spark, base_dir))


def _saved(preview: DataFrame, name: str) -> DataFrame:
    """``preview``, also written as one CSV file in the session's checkpoint storage."""
    publish.write_table(preview, fs.join(fs.work_dir(preview.sparkSession, "preview"), name), single_file=True)
    return preview


def preview_vessel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five rows of the per-vessel rollup with the smallest vessel ids."""
    return _saved(profile.preview_vessel_summary(read_positions(spark, base_dir)), "sample_vessel_agg.csv")


def preview_vessel_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five rows of the vessel-date rollup with the smallest keys."""
    return _saved(profile.preview_vessel_dates(read_positions(spark, base_dir)), "sample_time_agg.csv")


def preview_vessel_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five rows of the one-degree vessel-cell rollup with the smallest keys."""
    return _saved(profile.preview_vessel_cells(read_positions(spark, base_dir)), "sample_spatial_agg.csv")
