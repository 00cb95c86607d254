"""Reading raw position CSV files held as a table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources import position_files
from wakeline.sources.tables import read_table


def read_position_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the CSV files in ``position_lines``, bound by header name."""
    return position_files.read_position_lines(read_table(spark, base_dir, "position_lines"))


def quarantine_position_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of those files rejected for a wrong field count."""
    return position_files.quarantine_position_lines(read_table(spark, base_dir, "position_lines"))
