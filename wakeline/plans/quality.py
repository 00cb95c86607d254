"""Quality, skew and activity reports over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import features, fleets, plausibility, quality, tracks
from wakeline.sources.tables import read_positions, read_table


def duplicate_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports occurring more than once, with their number of copies."""
    return quality.duplicate_reports(read_positions(spark, base_dir))


def dedup_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports with exact repeats removed."""
    return quality.dedup_positions(read_positions(spark, base_dir))


def vessel_day_features_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily features with each repeated report counted once."""
    return quality.vessel_day_features_dedup(read_positions(spark, base_dir))


def position_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gear: missing values, AIS codes, zero positions and repeated rows."""
    return quality.position_quality_report(read_positions(spark, base_dir))


def daily_quality_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: missing values, AIS codes and zero positions."""
    return quality.daily_quality_monitor(read_positions(spark, base_dir))


def fishing_label_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports per gear and fishing-label class."""
    return quality.fishing_label_breakdown(read_positions(spark, base_dir))


def daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: reports, vessels, fishing and unlabelled reports."""
    return quality.daily_totals(read_positions(spark, base_dir))


def approx_daily_vessels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: exact reports, approximate vessels."""
    return quality.approx_daily_vessels(read_positions(spark, base_dir))


def cell_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per one-degree cell: vessels, reports and vessel-hours."""
    return quality.cell_activity(read_positions(spark, base_dir))


def approx_cell_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per one-degree cell: exact reports, approximate vessels."""
    return quality.approx_cell_activity(read_positions(spark, base_dir))


def single_report_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vessel-days, single-report days and null-key days of the daily table."""
    return quality.single_report_days(features.vessel_day_features(read_positions(spark, base_dir)))


def top_vessels_by_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest vessels and their share of all reports."""
    return quality.top_vessels_by_reports(read_positions(spark, base_dir), 10)


def gear_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gear type: reports, vessels, vessel-days, labelled and fishing reports."""
    return quality.gear_summary(
        read_positions(spark, base_dir), read_table(spark, base_dir, "gear_types")
    )


def vessel_track_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vessel and UTC day: reports, longest reporting gap, gaps over an hour, dark hours."""
    return tracks.vessel_track_gaps(read_positions(spark, base_dir))


def implausible_vessel_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vessel-days breaking a physical rule (speed, distance from shore, (0, 0), track jump)."""
    return plausibility.implausible_vessel_days(read_positions(spark, base_dir))


def gear_feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gear type and model feature: count, mean, spread and range over its vessel-days."""
    return fleets.gear_feature_profile(read_positions(spark, base_dir))


def fishing_effort_by_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fishing hours, vessels and intervals per one-degree cell, gear and UTC month."""
    return tracks.fishing_effort_by_cell(read_positions(spark, base_dir))
