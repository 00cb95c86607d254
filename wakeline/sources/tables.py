"""Loading the project's Parquet tables from a folder.

A folder holds one Parquet file or directory per table, named
``<table>.parquet``. Reads never infer anything: Parquet carries its schema,
and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wakeline.schema import POSITION_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position reports, with the columns of :data:`POSITION_SCHEMA` in order."""
    df = read_table(spark, base_dir, "positions")
    return df.select(*[f.name for f in POSITION_SCHEMA.fields if f.name in df.columns])
