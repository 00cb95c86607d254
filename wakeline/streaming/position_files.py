"""Reading raw position CSV lines as they stream in, in any order and batching.

A file's header (line 1) may arrive after some of its data lines, so each
micro-batch, inside ``foreachBatch``:

1. records the headers it brings under ``headers/batch_id=<n>``;
2. joins its lines, plus the lines still waiting from the previous batch,
   to every header known so far (a broadcast of one short row per file, so
   a file holding a large share of all lines stays spread over all tasks);
3. parses the matched lines with the batch reader's expressions, appending
   rows to ``rows/`` and rejected lines to ``quarantine/``, and writes the
   lines whose header has not arrived yet as the new waiting set
   ``pending/batch_id=<n>``.

Every output of batch ``n`` is written with overwrite under its batch
number and reads only outputs of earlier batches, so a batch replayed after
a restart produces the same files again: nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.sources import fs
from wakeline.sources.position_files import (
    BROADCAST_HEADER_LIMIT,
    accepted_rows,
    classify_attached,
    rejected_lines,
    split_fields,
    strip_cr,
)
from wakeline.streaming.jobs import _start, file_stream
from wakeline.streaming.sinks import AppendLog

LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, text STRING"
_LINES = "file_name STRING, line_no INT, text STRING"
_HEADERS = "file_name STRING, _header STRING"


def _batches_before(spark: SparkSession, folder: str, batch_id: int) -> list[int]:
    """Numbers of the batch folders under ``folder`` written before ``batch_id``."""
    ids = [
        int(name.split("=", 1)[1])
        for name in fs.list_dirs(spark, folder)
        if name.startswith("batch_id=")
    ]
    return sorted(n for n in ids if n < batch_id)


class LineStreamParser:
    """The per-batch work of :func:`stream_read_position_files`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.rows = AppendLog(fs.join(output_dir, "rows"))
        self.quarantine = AppendLog(fs.join(output_dir, "quarantine"))
        self.headers_dir = fs.join(output_dir, "headers")
        self.pending_dir = fs.join(output_dir, "pending")

    def _known_headers(self, batch_id: int) -> DataFrame:
        done = _batches_before(self.spark, self.headers_dir, batch_id)
        paths = [fs.join(self.headers_dir, f"batch_id={n}") for n in done]
        if not paths:
            return self.spark.createDataFrame([], _HEADERS)
        return self.spark.read.schema(_HEADERS).parquet(*paths)

    def _waiting(self, batch_id: int) -> DataFrame:
        done = _batches_before(self.spark, self.pending_dir, batch_id)
        if not done:
            return self.spark.createDataFrame([], _LINES)
        return self.spark.read.schema(_LINES).parquet(
            fs.join(self.pending_dir, f"batch_id={done[-1]}")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_name", F.col("line_no").cast("int"), "text")
        new_headers = lines.where(F.col("line_no") == 1).select(
            "file_name", strip_cr(F.col("text")).alias("_header")
        )
        new_headers.write.mode("overwrite").parquet(fs.join(self.headers_dir, f"batch_id={batch_id}"))
        headers = self._known_headers(batch_id).unionByName(
            self.spark.read.schema(_HEADERS).parquet(fs.join(self.headers_dir, f"batch_id={batch_id}"))
        ).withColumn("_header_fields", split_fields(F.col("_header")))
        if headers.count() <= BROADCAST_HEADER_LIMIT:
            headers = F.broadcast(headers)
        todo = lines.unionByName(self._waiting(batch_id))
        joined = todo.join(headers, "file_name", "left").persist()
        waiting = joined.where(F.col("_header").isNull()).select("file_name", "line_no", "text")
        waiting.write.mode("overwrite").parquet(fs.join(self.pending_dir, f"batch_id={batch_id}"))
        classified = classify_attached(joined.where(F.col("_header").isNotNull()))
        self.rows.write(accepted_rows(classified), batch_id)
        self.quarantine.write(rejected_lines(classified), batch_id)
        joined.unpersist()


def stream_read_position_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Typed rows to ``<output>/rows`` and rejected lines to ``<output>/quarantine``, append-only."""
    lines = file_stream(spark, input_dir, LINE_SCHEMA, glob, max_files_per_trigger)
    parser = LineStreamParser(spark, output_dir)
    return _start(lines, parser, checkpoint_dir, "append", available_now, "position_files")


def read_streamed_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    return AppendLog(fs.join(output_dir, "rows")).read(spark)


def read_streamed_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return AppendLog(fs.join(output_dir, "quarantine")).read(spark)
