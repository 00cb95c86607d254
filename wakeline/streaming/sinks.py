"""Exactly-once streaming sinks on plain Parquet folders.

A streaming aggregation in update mode emits, per micro-batch, the keys whose
values changed. ``KeyedChangeLog`` writes those rows to
``<folder>/changes/batch_id=<n>/`` with overwrite, so a batch replayed after
a restart replaces its own output instead of adding to it. The current
table is the row of each key from its latest batch: a grouped max-by, so a
busy key costs one partial row per partition.

Every ``snapshot_every`` batches the sink also writes the current table as
``<folder>/snapshots/batch_id=<n>/``; reads start from the newest snapshot
and only merge the changes after it, so reading stays cheap however long
the stream runs. A snapshot is computed only from earlier snapshots and
changes up to its own batch, so replaying that batch rewrites it unchanged.

``AppendLog`` does the same for append-only outputs: every batch's rows
under their batch number, replays overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources import fs


class AppendLog:
    """Append-only output with one sub-folder per micro-batch."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, batch: DataFrame, batch_id: int) -> None:
        path = fs.join(self.folder, f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(path)

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.folder)
        return df.drop("batch_id") if "batch_id" in df.columns else df


def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        int(name.split("=", 1)[1])
        for name in fs.list_dirs(spark, folder)
        if name.startswith("batch_id=")
    )


class KeyedChangeLog:
    """Upserts by key: the current table is the latest batch's row of every key."""

    def __init__(self, folder: str, keys: list[str], snapshot_every: int = 50):
        self.folder = folder
        self.keys = keys
        self.snapshot_every = snapshot_every

    @property
    def changes(self) -> str:
        return fs.join(self.folder, "changes")

    @property
    def snapshots(self) -> str:
        return fs.join(self.folder, "snapshots")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        path = fs.join(self.changes, f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(path)
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            spark = batch.sparkSession
            current = self._current(spark, upto=batch_id)
            current.write.mode("overwrite").parquet(fs.join(self.snapshots, f"batch_id={batch_id}"))

    def _current(self, spark: SparkSession, upto: int | None) -> DataFrame:
        snaps = [n for n in _batch_ids(spark, self.snapshots) if upto is None or n < upto]
        base = snaps[-1] if snaps else -1
        todo = [
            n
            for n in _batch_ids(spark, self.changes)
            if n > base and (upto is None or n <= upto)
        ]
        parts = []
        if snaps:
            parts.append(
                spark.read.parquet(fs.join(self.snapshots, f"batch_id={base}")).withColumn(
                    "batch_id", F.lit(base)
                )
            )
        if todo:
            paths = [fs.join(self.changes, f"batch_id={n}") for n in todo]
            parts.append(spark.read.option("basePath", self.changes).parquet(*paths))
        log = parts[0]
        for p in parts[1:]:
            log = log.unionByName(p)
        values = [c for c in log.columns if c not in (*self.keys, "batch_id")]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row of every key."""
        return self._current(spark, upto=None)
