"""Streaming reports over the tables of a folder, run to completion.

Each function streams one table of ``base_dir`` through its streaming
job with an available-now trigger, into a fresh output and checkpoint
folder in the session's checkpoint storage, and returns the job's current
output once the stream has caught up.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans import jobs, model
from wakeline.sources import fs
from wakeline.sources.tables import table_path
from wakeline.streaming import jobs as stream
from wakeline.streaming import position_files as stream_files


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fs.work_dir(spark, f"stream-{name}")
    return fs.join(root, "out"), fs.join(root, "checkpoint")


class _Input(NamedTuple):
    folder: str
    glob: str


def _input(spark: SparkSession, base_dir: str, name: str) -> _Input:
    """Where a stream finds the files of a table stored as one file or as a folder of part files."""
    path = table_path(base_dir, name)
    return _Input(path, "*.parquet") if fs.is_dir(spark, path) else _Input(base_dir, f"{name}.parquet")


def stream_vessel_day_features(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "daily")
    table = _input(spark, base_dir, "positions")
    stream.stream_vessel_day_features(spark, table.folder, out, ckpt, glob=table.glob)
    return stream.read_vessel_day_features(spark, out)


def stream_vessel_day_features_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "closed-days")
    table = _input(spark, base_dir, "positions")
    stream.stream_vessel_day_features_watermarked(
        spark, table.folder, out, ckpt, glob=table.glob
    )
    return stream.read_closed_vessel_days(spark, out)


def stream_dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "profile")
    table = _input(spark, base_dir, "positions")
    stream.stream_dataset_profile(spark, table.folder, out, ckpt, glob=table.glob)
    return stream.read_dataset_profile(spark, out)


def stream_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "daily-totals")
    table = _input(spark, base_dir, "positions")
    stream.stream_daily_totals(spark, table.folder, out, ckpt, glob=table.glob)
    return stream.read_daily_totals(spark, out)


def stream_vessel_cell_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "cells")
    table = _input(spark, base_dir, "positions")
    stream.stream_vessel_cell_summary(spark, table.folder, out, ckpt, glob=table.glob)
    return stream.read_vessel_cell_summary(spark, out)


def stream_quality_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "quality")
    table = _input(spark, base_dir, "positions")
    stream.stream_quality_monitor(spark, table.folder, out, ckpt, glob=table.glob)
    return stream.read_quality_monitor(spark, out)


def stream_flag_vessel_days(spark: SparkSession, base_dir: str) -> DataFrame:
    _, model_dir = model.trained_forest(spark, base_dir)
    forest = jobs.load_model(model_dir)
    out, ckpt = _dirs(spark, "flags")
    table = _input(spark, base_dir, "positions")
    stream.stream_flag_vessel_days(spark, table.folder, out, ckpt, forest, glob=table.glob)
    return stream.read_flagged_vessel_days(spark, out)


def stream_score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    _, model_dir = model.trained_forest(spark, base_dir)
    forest = jobs.load_model(model_dir)
    out, ckpt = _dirs(spark, "requests")
    table = _input(spark, base_dir, "score_requests")
    stream.stream_score_requests(spark, table.folder, out, ckpt, forest, glob=table.glob)
    return stream.read_scored_requests(spark, out)


def stream_implausible_vessel_days(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "rules")
    table = _input(spark, base_dir, "positions")
    stream.stream_implausible_vessel_days(spark, table.folder, out, ckpt, glob=table.glob)
    return stream.read_implausible_vessel_days(spark, out)


def stream_read_position_files(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "position-files")
    table = _input(spark, base_dir, "position_lines")
    stream_files.stream_read_position_files(spark, table.folder, out, ckpt, glob=table.glob)
    return stream_files.read_streamed_rows(spark, out)
