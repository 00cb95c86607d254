"""Publishing the daily feature table and reading it back for training.

A publication is a folder holding one CSV file with a header,
``aggregated_vessel_days.csv``, and ``columns_daily.json``, the ordered list
of its columns under ``aggregated_columns``. The data is written first and
the manifest after it, both by writing beside the target and renaming into
place, so a rerun after a stop replaces an earlier publication whole and a
manifest never describes data that is not there.

Training takes column names from the manifest, or from the CSV header when
the manifest is missing, empty or unreadable, and binds columns by name.
"""

from __future__ import annotations

import json
import logging

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.schema import (
    DAILY_COLUMNS,
    DAILY_DATA_FILE,
    DAILY_SCHEMA,
    ID_COLUMNS,
    MANIFEST_FILE,
    MANIFEST_KEY,
)
from wakeline.session import ship_package
from wakeline.sources import fs

log = logging.getLogger(__name__)

HEADER_SOURCE = "CSV Header"


def write_table(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header, replacing earlier output.

    Without ``single_file`` this is a folder of part files written in
    parallel. With it, the rows are shuffled into one task (the upstream
    stages stay parallel), written to a sibling folder, and the one part file
    is renamed to ``path``; the sibling folder is removed. Its name is fixed,
    so a run after one that was killed replaces what that run left. Fails when
    no part file appears. Where ``path`` is already a folder of part files, it
    stays a folder and its files are replaced by one.
    """
    spark = df.sparkSession
    if not single_file or fs.is_dir(spark, path):
        rows = df.repartition(1) if single_file else df
        rows.write.mode("overwrite").option("header", "true").csv(path)
        return path
    parent, _, name = path.rstrip("/").rpartition("/")
    tmp = fs.join(parent or ".", f"_{name}.staging")
    try:
        df.repartition(1).write.mode("overwrite").option("header", "true").csv(tmp)
        parts = [p for p in fs.list_files(spark, tmp) if p.rsplit("/", 1)[-1].startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one CSV part file in {tmp}, found {len(parts)}")
        fs.rename(spark, parts[0], path)
    finally:
        fs.delete(spark, tmp)
    return path


def manifest_text(columns: list[str]) -> str:
    return json.dumps({MANIFEST_KEY: list(columns)}, indent=2)


def publish_features(daily: DataFrame, directory: str, single_file: bool = True) -> dict:
    """Publish the daily table as CSV with a header, then its column manifest.

    By default the table is one file. With ``single_file=False`` it is a
    folder of part files under the same name, written by every task in
    parallel; Spark readers open either form, so training is unchanged. Use
    it when the daily table is too large for one writing task.
    Returns the paths written. Raises when either write fails.
    """
    spark = daily.sparkSession
    data_path = fs.join(directory, DAILY_DATA_FILE)
    manifest_path = fs.join(directory, MANIFEST_FILE)
    write_table(daily, data_path, single_file=single_file)
    fs.write_text(spark, manifest_path, manifest_text(daily.columns))
    return {"data": data_path, "manifest": manifest_path}


def parse_manifest(text: str | None) -> list[str] | None:
    """Column names of a manifest, or None when it is missing, empty or unreadable."""
    if text is None or not text.strip():
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    names = obj.get(MANIFEST_KEY)
    if not isinstance(names, list) or not names or not all(isinstance(n, str) for n in names):
        return None
    return names


def feature_names(names: list[str]) -> list[str]:
    """The names left after removing the identifier columns, order kept."""
    return [n for n in names if n not in ID_COLUMNS]


def resolve_columns(spark: SparkSession, directory: str) -> tuple[list[str], str]:
    """Column names of a publication and where they came from.

    Returns ``(names, source)`` where source is the manifest path or
    ``"CSV Header"``. Raises FileNotFoundError when the data file is missing.
    """
    data_path = fs.join(directory, DAILY_DATA_FILE)
    manifest_path = fs.join(directory, MANIFEST_FILE)
    if not fs.exists(spark, data_path):
        raise FileNotFoundError(f"daily feature table not found: {data_path}")
    names = parse_manifest(fs.read_text(spark, manifest_path))
    if names:
        return names, manifest_path
    log.warning("manifest %s missing or unreadable; using the CSV header", manifest_path)
    header = spark.read.option("header", "true").csv(data_path).columns
    return list(header), HEADER_SOURCE


def read_features(spark: SparkSession, directory: str) -> DataFrame:
    """The published daily table, columns bound by header name and typed."""
    data_path = fs.join(directory, DAILY_DATA_FILE)
    if not fs.exists(spark, data_path):
        raise FileNotFoundError(f"daily feature table not found: {data_path}")
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(data_path)
    types = {f.name: f.dataType for f in DAILY_SCHEMA.fields}
    cols = [
        F.col(c).try_cast(types.get(c, T.DoubleType())).alias(c) for c in raw.columns
    ]
    return raw.select(*cols)


def manifest_names(body: Column) -> Column:
    """:func:`parse_manifest` over a column of manifest texts."""

    @F.pandas_udf("array<string>")
    def names(bodies: pd.Series) -> pd.Series:
        return bodies.map(parse_manifest)

    return names(body)


def resolve_feature_columns(manifests: DataFrame) -> DataFrame:
    """Per manifest: the feature names training uses, where they came from, and ok.

    Names come from the manifest when it holds a non-empty list of names,
    else from the published header (the 22 daily columns); features are the
    names without the identifiers; ok is false when none remain.
    """
    ship_package(manifests.sparkSession)
    manifests = manifests.withColumn("_names", manifest_names(F.col("body")))
    names = F.col("_names")
    header = F.array(*[F.lit(c) for c in DAILY_COLUMNS])
    ids = F.array(*[F.lit(c) for c in ID_COLUMNS])
    chosen = F.coalesce(names, header)
    feats = F.filter(chosen, lambda x: ~F.array_contains(ids, x))
    out = manifests.select(
        "manifest_id",
        "path",
        F.when(names.isNotNull(), "manifest").otherwise("header").alias("source"),
        feats.alias("features"),
    )
    return out.withColumn("ok", F.size("features") > 0)


def model_records(resolved: DataFrame, model_name: str) -> DataFrame:
    """The record saved beside a forest trained under each usable manifest."""
    usable = resolved.where(F.col("ok"))
    return usable.select(
        "manifest_id",
        F.lit(model_name).alias("model_name"),
        F.col("features").alias("feature_columns_used"),
        F.regexp_replace("path", r"[^/]*$", DAILY_DATA_FILE).alias("input_data_source"),
        F.when(F.col("source") == "manifest", F.col("path"))
        .otherwise(F.lit(HEADER_SOURCE))
        .alias("etl_metadata_source"),
    )
