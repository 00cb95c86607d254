"""Reports on where vessels go and what they do there: meetings, trips, tracks, fishing and gear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import encounters, features, habits, transponders, trips
from wakeline.plans import jobs
from wakeline.sources import fs
from wakeline.sources.tables import read_positions


def vessel_encounters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meetings of two vessels away from port."""
    return encounters.vessel_encounters(read_positions(spark, base_dir))


def vessel_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vessel's trips from port to port."""
    return trips.vessel_trips(read_positions(spark, base_dir))


def split_shared_vessel_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports with their track, where several transponders share an id."""
    return transponders.split_shared_vessel_ids(read_positions(spark, base_dir))


def train_fishing_detector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report scored by a fishing detector trained on the labelled ones."""
    return jobs.train_fishing_detector_job(spark, read_positions(spark, base_dir), fs.work_dir(spark, "fishing"))


def classify_vessel_gear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vessel's likely gear, learned from the vessels whose gear is known."""
    return jobs.classify_vessel_gear_job(spark, read_positions(spark, base_dir), fs.work_dir(spark, "gear"))


def fishing_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """When and where each vessel fished, by labels and a saved detector."""
    model_dir = fs.work_dir(spark, "fishing")
    jobs.train_fishing_detector_job(spark, read_positions(spark, base_dir), model_dir)
    return jobs.fishing_events_job(read_positions(spark, base_dir), model_dir)


def discover_ports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ports that vessels use, with their cells, vessels and reports."""
    return jobs.discover_ports_job(spark, read_positions(spark, base_dir), fs.work_dir(spark, "ports"))


def vessel_behaviour_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vessel-days compared with the vessel's own recent days."""
    return habits.behaviour_changes(features.vessel_day_features(read_positions(spark, base_dir)))
