"""Structured Streaming jobs over position reports, raw CSV lines and scoring requests.

Every job takes an input folder, an output folder and a checkpoint folder.
State lives in Spark's state store under the checkpoint; outputs are written
per micro-batch by ``foreachBatch`` into batch-numbered folders, so a
restart after a stop replays unfinished batches onto their own folders and
neither loses nor double-counts rows.

Running aggregates keep no watermark, so reports arriving any time later
still update their vessel-day. Distinct counts, which streaming aggregation
does not offer, are kept as per-(key, vessel) partials in state and rolled
up when the output is read. The watermarked variant instead emits each
vessel-day once, when its day closes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.columns import count_where, event_time, utc_date
from wakeline.functions.lineage import spread
from wakeline.operators import anomalies, features, plausibility, quality, requests
from wakeline.schema import DAILY_COLUMNS, POSITION_SCHEMA
from wakeline.sources import fs
from wakeline.streaming.sinks import AppendLog, KeyedChangeLog

DAILY_KEYS = ["mmsi", "date_float_ts"]
CELL_KEYS = ["mmsi", "grid_lat", "grid_lon"]


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``source_dir`` as a stream, with a fixed schema."""
    reader = spark.readStream.format("parquet").schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(source_dir)


def position_stream(spark: SparkSession, source_dir: str, glob=None, max_files_per_trigger=None):
    """Position reports arriving as Parquet files."""
    return file_stream(spark, source_dir, POSITION_SCHEMA, glob, max_files_per_trigger)


def _start(
    df: DataFrame,
    writer: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str,
    available_now: bool,
    name: str,
) -> StreamingQuery:
    w = (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(writer)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


# Running vessel-day features -------------------------------------------------


def stream_vessel_day_features(
    spark, input_dir, output_dir, checkpoint_dir, glob=None, max_files_per_trigger=None,
    available_now=True,
) -> StreamingQuery:
    """Keep the daily feature table up to date, one row per vessel-day, late reports included."""
    daily = features.vessel_day_features(
        position_stream(spark, input_dir, glob, max_files_per_trigger)
    )
    sink = KeyedChangeLog(output_dir, DAILY_KEYS)
    return _start(daily, sink.write, checkpoint_dir, "update", available_now, "vessel_day_features")


def read_vessel_day_features(spark: SparkSession, output_dir: str) -> DataFrame:
    return KeyedChangeLog(output_dir, DAILY_KEYS).read(spark).select(*DAILY_COLUMNS)


# Watermarked vessel-day features ---------------------------------------------


def stream_vessel_day_features_watermarked(
    spark, input_dir, output_dir, checkpoint_dir, delay: str = "2 days", glob=None,
    max_files_per_trigger=None, available_now=True,
) -> StreamingQuery:
    """Emit each vessel-day once, when the event-time watermark closes its UTC day.

    Reports later than ``delay`` behind the latest event time are dropped;
    reports without a time cannot be placed on a day and are left out.
    """
    p = features.clean_measures(position_stream(spark, input_dir, glob, max_files_per_trigger))
    p = p.where(F.col("timestamp").isNotNull()).withColumn("_t", event_time("timestamp"))
    agg = (
        p.withWatermark("_t", delay)
        .groupBy(F.window("_t", "1 day"), "mmsi")
        .agg(*features.daily_measures())
    )
    out = agg.withColumn("date_float_ts", F.unix_seconds(F.col("window.start")).cast("float"))
    out = out.withColumn(
        "time_span_seconds_in_day", F.col("last_timestamp_of_day") - F.col("first_timestamp_of_day")
    ).select(*DAILY_COLUMNS)
    sink = AppendLog(output_dir)
    return _start(out, sink.write, checkpoint_dir, "append", available_now, "closed_vessel_days")


def read_closed_vessel_days(spark: SparkSession, output_dir: str) -> DataFrame:
    return AppendLog(output_dir).read(spark).select(*DAILY_COLUMNS)


# Running profile, daily totals, cells, quality ------------------------------


def stream_dataset_profile(
    spark, input_dir, output_dir, checkpoint_dir, glob=None, max_files_per_trigger=None,
    available_now=True,
) -> StreamingQuery:
    """Running report count and distinct vessels, kept as per-vessel counts."""
    s = position_stream(spark, input_dir, glob, max_files_per_trigger)
    per_vessel = s.groupBy("mmsi").agg(F.count("*").alias("n"))
    sink = KeyedChangeLog(output_dir, ["mmsi"])
    return _start(per_vessel, sink.write, checkpoint_dir, "update", available_now, "profile")


def read_dataset_profile(spark: SparkSession, output_dir: str) -> DataFrame:
    per_vessel = KeyedChangeLog(output_dir, ["mmsi"]).read(spark)
    return per_vessel.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count("mmsi").alias("vessels"),
    )


def stream_daily_totals(
    spark, input_dir, output_dir, checkpoint_dir, glob=None, max_files_per_trigger=None,
    available_now=True,
) -> StreamingQuery:
    """Running per-day counts, kept per (day, vessel) so distinct vessels stay exact."""
    s = position_stream(spark, input_dir, glob, max_files_per_trigger)
    s = s.where(F.col("timestamp").isNotNull())
    fishing = F.col("is_fishing")
    per = s.groupBy(utc_date("timestamp").alias("date"), "mmsi").agg(
        F.count("*").alias("n"),
        count_where(fishing > 0).alias("fishing"),
        count_where(fishing.isNull() | (fishing == -1.0)).alias("no_label"),
    )
    sink = KeyedChangeLog(output_dir, ["date", "mmsi"])
    return _start(per, sink.write, checkpoint_dir, "update", available_now, "daily_totals")


def read_daily_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    per = KeyedChangeLog(output_dir, ["date", "mmsi"]).read(spark)
    return per.groupBy("date").agg(
        F.sum("n").cast("long").alias("reports"),
        F.count("mmsi").alias("vessels"),
        F.sum("fishing").cast("long").alias("fishing_reports"),
        F.sum("no_label").cast("long").alias("no_label_reports"),
    )


def stream_vessel_cell_summary(
    spark, input_dir, output_dir, checkpoint_dir, glob=None, max_files_per_trigger=None,
    available_now=True,
) -> StreamingQuery:
    """Keep the one-degree vessel-cell rollup up to date."""
    cells = features.vessel_cell_summary(
        position_stream(spark, input_dir, glob, max_files_per_trigger), 1.0
    )
    sink = KeyedChangeLog(output_dir, CELL_KEYS)
    return _start(cells, sink.write, checkpoint_dir, "update", available_now, "vessel_cells")


def read_vessel_cell_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    df = KeyedChangeLog(output_dir, CELL_KEYS).read(spark)
    return df.select(
        "mmsi", "grid_lat", "grid_lon", "position_count", "avg_speed", "speed_std",
        "avg_course", "first_seen", "last_seen", "time_in_cell_hours",
    )


def stream_quality_monitor(
    spark, input_dir, output_dir, checkpoint_dir, glob=None, max_files_per_trigger=None,
    available_now=True,
) -> StreamingQuery:
    """Keep the daily data-quality counts up to date."""
    daily = quality.daily_quality_monitor(
        position_stream(spark, input_dir, glob, max_files_per_trigger)
    )
    sink = KeyedChangeLog(output_dir, ["date"])
    return _start(daily, sink.write, checkpoint_dir, "update", available_now, "quality_monitor")


def read_quality_monitor(spark: SparkSession, output_dir: str) -> DataFrame:
    df = KeyedChangeLog(output_dir, ["date"]).read(spark)
    return df.select(
        "date", "rows", "null_mmsi", "missing_speed", "missing_course", "missing_position",
        "speed_code", "course_code", "zero_position", "no_fishing_label",
    )


def stream_implausible_vessel_days(
    spark, input_dir, output_dir, checkpoint_dir, glob=None, max_files_per_trigger=None,
    available_now=True,
) -> StreamingQuery:
    """Keep the physical-rule screen of every vessel-day up to date as reports arrive.

    Every updated vessel-day is logged with its (possibly empty) list of
    broken rules, so a day that stops looking like a jump once later
    reports widen its time span drops out of the screen on read.
    """
    reports = position_stream(spark, input_dir, glob, max_files_per_trigger)
    rules = plausibility.vessel_day_rules(reports)
    sink = KeyedChangeLog(output_dir, ["mmsi", "date"])
    return _start(rules, sink.write, checkpoint_dir, "update", available_now, "vessel_day_rules")


def read_implausible_vessel_days(spark: SparkSession, output_dir: str) -> DataFrame:
    rules = KeyedChangeLog(output_dir, ["mmsi", "date"]).read(spark)
    return plausibility.only_implausible(rules).select(
        "mmsi", "date", "reports", "fast_reports", "far_offshore_reports",
        "zero_position_reports", "lat_span_degrees", "reachable_degrees", "position_jump",
        "reasons",
    )


# Real-time flags -------------------------------------------------------------


def stream_flag_vessel_days(
    spark, input_dir, output_dir, checkpoint_dir, model, glob=None, max_files_per_trigger=None,
    available_now=True,
) -> StreamingQuery:
    """Rescore every vessel-day whose features changed with a fixed forest and its stored threshold."""
    daily = features.vessel_day_features(
        position_stream(spark, input_dir, glob, max_files_per_trigger)
    )
    score = model.score_column(spark, F.col("features"))
    threshold = model.threshold
    sink = KeyedChangeLog(output_dir, DAILY_KEYS)

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = anomalies.feature_vectors(batch).select(
            "mmsi", "date_float_ts", score.alias("anomaly_score")
        )
        sink.write(anomalies.flag_with(scored, threshold), batch_id)

    return _start(daily, write, checkpoint_dir, "update", available_now, "flag_vessel_days")


def read_flagged_vessel_days(spark: SparkSession, output_dir: str) -> DataFrame:
    return KeyedChangeLog(output_dir, DAILY_KEYS).read(spark).select(
        *DAILY_KEYS, "anomaly_score", "is_anomaly"
    )


# Scoring requests ------------------------------------------------------------

REQUEST_SCHEMA = "request_id BIGINT, received_at TIMESTAMP, content_type STRING, body STRING"


# A state horizon suited to request feeds that arrive in time order: copies
# come seconds apart and late requests at most a couple of days late, so a
# week gives the same first arrivals as keeping every request id forever.
REQUEST_HORIZON = "7 days"

_EARLIEST = "us BIGINT, content_type STRING, body STRING"
#: Stands for the arrival time of copies that have none: they count after all others.
_NEVER = 2**63 - 1


def _horizon_ms(horizon: str) -> int:
    number, unit = horizon.split()
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}
    return int(float(number) * seconds[unit.rstrip("s")] * 1000)


def earliest_arrivals(requests_stream: DataFrame, horizon: str | None = None) -> DataFrame:
    """Each request id's earliest copy, emitted again only when an earlier one turns up.

    Retries that arrive later emit nothing, in whichever micro-batch they
    come. Without a ``horizon`` (the default) every request id stays in state
    for good, so the result is the same however the input is split into
    micro-batches, in any order.

    With a ``horizon`` (such as ``REQUEST_HORIZON``) the state is bounded,
    for long-running feeds that arrive roughly in time order: each id's
    earliest copy is kept until the event-time watermark (latest
    ``received_at`` seen minus the horizon) passes that copy plus the
    horizon. Copies older than the watermark are dropped, so a copy that
    arrives more than the horizon behind newer requests is never seen.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    arrived = F.col("received_at").isNotNull()
    us = F.coalesce(F.unix_micros("received_at"), F.lit(_NEVER)).alias("us")
    sent = [F.when(arrived, F.col(c)).alias(c) for c in ("content_type", "body")]
    received_at = F.when(F.col("us") != _NEVER, F.timestamp_micros("us")).alias("received_at")
    if horizon is None:
        # the time is one value for a whole micro-batch, so it tells whether the earliest copy came in this one
        now = F.current_timestamp()
        copies = requests_stream.select("request_id", F.struct(us, now.alias("seen"), *sent).alias("copy"))
        changed = copies.groupBy("request_id").agg(F.min("copy").alias("copy")).where(F.col("copy.seen") == now)
        return changed.select("request_id", "copy.*").select("request_id", received_at, "content_type", "body")
    keep_ms = _horizon_ms(horizon)

    def keep_earliest(key, batches, state):
        import pandas as pd

        if state.hasTimedOut:
            state.remove()
            return
        known = state.get if state.exists else None
        best = known
        for pdf in batches:
            for us, content_type, body in zip(pdf["us"], pdf["content_type"], pdf["body"]):
                if best is None or us < best[0]:
                    best = (int(us), content_type, body)
        if best is None:
            return
        if best is not known:
            state.update(best)
            yield pd.DataFrame([(key[0], *best)], columns=["request_id", "us", "content_type", "body"])
        state.setTimeoutTimestamp(max(best[0] // 1000 + keep_ms, state.getCurrentWatermarkMs() + 1))

    first = (
        requests_stream.where(arrived)
        .withWatermark("received_at", horizon)
        .select("request_id", us, *sent, "received_at")
        .groupBy("request_id")
        .applyInPandasWithState(
            keep_earliest,
            f"request_id BIGINT, {_EARLIEST}",
            _EARLIEST,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return first.select("request_id", received_at, "content_type", "body")


def stream_score_requests(
    spark, input_dir, output_dir, checkpoint_dir, model, glob=None, max_files_per_trigger=None,
    available_now=True, horizon: str | None = None,
) -> StreamingQuery:
    """Score scoring requests as they arrive; JSON-lines results, rejects to a side output.

    State keeps each request id's earliest arrival (for good, or for
    ``horizon`` after it; see :func:`earliest_arrivals`), so retries and
    repeats add nothing; an earlier copy arriving late replaces the
    request's records in a newer version. Each batch writes JSON lines under
    ``results/`` and refusals under ``rejected/``.
    """
    s = file_stream(spark, input_dir, REQUEST_SCHEMA, glob, max_files_per_trigger)
    first = earliest_arrivals(s, horizon)
    score = model.score_column(spark, requests.zero_filled(F.col("features")))
    results = KeyedChangeLog(fs.join(output_dir, "results"), ["request_id"])
    rejected = KeyedChangeLog(fs.join(output_dir, "rejected"), ["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        # used four times below: kept, so that the state is worked out once, and dealt out evenly for the scoring
        batch = spread(batch, always=True).persist()
        try:
            recs = requests.parse_first_arrivals(batch).select(
                "request_id", F.struct("record_no", score.alias("anomaly_score")).alias("record")
            )
            bad = requests.reject_first_arrivals(batch).select(
                "request_id", F.struct("record_no", "reason").alias("record")
            )
            for log, found in ((results, recs), (rejected, bad)):
                records = found.groupBy("request_id").agg(F.collect_list("record").alias("records"))
                everyone = batch.select("request_id").join(records, "request_id", "left")
                everyone.write.mode("overwrite").json(fs.join(log.changes, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()

    return _start(first, write, checkpoint_dir, "update", available_now, "score_requests")


def _latest_records(spark: SparkSession, folder: str, record_schema: str) -> DataFrame:
    schema = f"request_id BIGINT, records ARRAY<STRUCT<{record_schema}>>, batch_id INT"
    log = spark.read.schema(schema).json(fs.join(folder, "changes"))
    latest = log.groupBy("request_id").agg(F.max_by("records", "batch_id").alias("records"))
    return latest.select("request_id", F.inline("records"))


def read_scored_requests(spark: SparkSession, output_dir: str) -> DataFrame:
    out = _latest_records(spark, fs.join(output_dir, "results"), "record_no INT, anomaly_score DOUBLE")
    return out.select("request_id", "record_no", "anomaly_score")


def read_rejected_requests(spark: SparkSession, output_dir: str) -> DataFrame:
    out = _latest_records(spark, fs.join(output_dir, "rejected"), "record_no INT, reason STRING")
    return out.select("request_id", "record_no", "reason")
