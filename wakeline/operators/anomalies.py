"""Feature vectors, anomaly flags, reviewer verdicts and evaluation.

The forest scores vessel-days; a vessel-day is flagged when its score is
above ``mean + k * sample stddev`` of all scores. Reviewers' verdicts are
settled to one per vessel-day (the latest non-null review wins) and used to
measure how well the flags agree with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import count_where, float_ts_date, safe_ratio
from wakeline.operators.features import VESSEL_DAY_FEATURES_SQL
from wakeline.schema import FEATURES, VESSEL_MEASURES


def feature_vector(cols: list[str]):
    """Array of the named columns as doubles, in order, missing values as 0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])


def feature_vectors(daily: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Each vessel-day's identifiers and its ordered 18-feature vector, nulls as 0."""
    feats = features or FEATURES
    if not feats:
        raise ValueError("no feature columns remain after removing identifiers")
    return daily.select("mmsi", "date_float_ts", feature_vector(feats).alias("features"))


def vessel_vectors(vessels: DataFrame) -> DataFrame:
    """Each vessel's id and its 12 rollup measures as a vector, nulls as 0."""
    return vessels.select("mmsi", feature_vector(VESSEL_MEASURES).alias("features"))


def score_threshold(scored: DataFrame, k: float = 3.0, col: str = "anomaly_score") -> float | None:
    """``mean + k * sample stddev`` of the scores (one small aggregate), None if undefined."""
    row = scored.agg(F.avg(col).alias("m"), F.stddev_samp(col).alias("s")).first()
    if row["m"] is None or row["s"] is None:
        return None
    return float(row["m"]) + k * float(row["s"])


def flag_with(scored: DataFrame, threshold: float | None, col: str = "anomaly_score") -> DataFrame:
    """Add ``is_anomaly``: the score is above the threshold (false when there is none)."""
    if threshold is None:
        return scored.withColumn("is_anomaly", F.lit(False))
    return scored.withColumn("is_anomaly", F.coalesce(F.col(col) > F.lit(threshold), F.lit(False)))


def flag_anomalies(scored: DataFrame, k: float = 3.0, col: str = "anomaly_score") -> DataFrame:
    """Flag rows scoring above ``mean + k * stddev`` of all rows' scores.

    ``scored`` should be materialized first so the scores are not computed twice.
    """
    return flag_with(scored, score_threshold(scored, k, col), col)


def anomalous_vessels(flagged: DataFrame) -> DataFrame:
    """Vessels with at least one flagged day: flagged days, highest score, first flagged day."""
    f = flagged.where(F.col("is_anomaly") & F.col("mmsi").isNotNull())
    return f.groupBy("mmsi").agg(
        F.count("*").alias("flagged_days"),
        F.max("anomaly_score").alias("max_score"),
        F.min("date_float_ts").alias("first_flagged"),
    )


def vessel_anomaly_summary(flagged: DataFrame) -> DataFrame:
    """Per vessel: days scored and flagged, mean and maximum score, and the worst day.

    Only dated vessel-days count: the group of a vessel's reports without a
    time is not a day.
    """
    f = flagged.where(F.col("mmsi").isNotNull() & F.col("date_float_ts").isNotNull())
    return f.groupBy("mmsi").agg(
        F.count("*").alias("days"),
        count_where(F.col("is_anomaly")).alias("flagged_days"),
        F.avg("anomaly_score").alias("mean_score"),
        F.max("anomaly_score").alias("max_score"),
        F.min_by(
            "date_float_ts",
            F.struct(
                -F.col("anomaly_score"),
                F.coalesce(F.col("date_float_ts"), F.lit(float("inf")).cast("float")),
            ),
        ).alias("worst_day"),
    )


def daily_flag_rate(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Per UTC date: vessel-days scored, mean score, and how many exceed a fixed threshold.

    With the threshold stored at training time, a rising flagged share shows
    the data drifting away from what the forest was trained on.
    """
    s = scored.where(F.col("date_float_ts").isNotNull())
    over = F.col("anomaly_score") > F.lit(threshold) if threshold is not None else F.lit(False)
    out = s.groupBy(float_ts_date("date_float_ts").alias("date")).agg(
        F.count("*").alias("vessel_days"),
        F.avg("anomaly_score").alias("mean_score"),
        count_where(over).alias("flagged"),
    )
    return out.withColumn("flagged_share", safe_ratio(F.col("flagged"), F.col("vessel_days")))


def review_label_consensus(reviews: DataFrame) -> DataFrame:
    """One verdict per reviewed vessel-day: the latest non-null review wins.

    Ties on ``reviewed_at`` go to the larger ``review_id``. ``disagree`` is
    true when the non-null reviews hold both verdicts.
    """
    r = reviews.where(F.col("is_anomaly").isNotNull())
    return r.groupBy("mmsi", "day").agg(
        F.max_by("is_anomaly", F.struct("reviewed_at", "review_id")).cast("int").alias("is_anomaly"),
        F.count("*").alias("reviews"),
        (F.min("is_anomaly") != F.max("is_anomaly")).alias("disagree"),
    )


def labelled_vessel_days(daily: DataFrame, consensus: DataFrame) -> DataFrame:
    """Daily features of each reviewed vessel-day with its settled verdict (inner join)."""
    d = daily.withColumn("_day", float_ts_date("date_float_ts"))
    c = consensus.select("mmsi", F.col("day").alias("_day"), "is_anomaly")
    return d.join(c, ["mmsi", "_day"], "inner").select(*daily.columns, "is_anomaly")


def evaluate_flags(flagged: DataFrame, consensus: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 of the flags against verdicts.

    Only vessel-days with a settled verdict count (an inner join on vessel
    and UTC day).
    """
    f = flagged.select("mmsi", float_ts_date("date_float_ts").alias("_day"), "is_anomaly")
    c = consensus.select("mmsi", F.col("day").alias("_day"), F.col("is_anomaly").alias("_truth"))
    return evaluate(f.join(c, ["mmsi", "_day"], "inner"), "_truth")


def evaluate(labelled: DataFrame, label_col: str, flag_col: str = "is_anomaly") -> DataFrame:
    """One row of confusion counts and ratios for a flag column against a 0/1 label column.

    A single aggregate of conditional counts; any ratio with a zero
    denominator, and F1 with a missing input, is NULL.
    """
    m = labelled
    flag = F.coalesce(F.col(flag_col), F.lit(False))
    truth = F.col(label_col)
    counts = m.agg(
        count_where(truth == 1).alias("labelled_positive"),
        count_where(truth == 0).alias("labelled_negative"),
        count_where(flag & (truth == 1)).alias("tp"),
        count_where(flag & (truth == 0)).alias("fp"),
        count_where(~flag & (truth == 1)).alias("fn"),
        count_where(~flag & (truth == 0)).alias("tn"),
    )
    out = counts.select(
        "*",
        safe_ratio(F.col("tp") + F.col("tn"), F.nullif(
            F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"), F.lit(0))).alias("accuracy"),
        safe_ratio(F.col("tp"), F.nullif(F.col("tp") + F.col("fp"), F.lit(0))).alias("precision"),
        safe_ratio(F.col("tp"), F.nullif(F.col("tp") + F.col("fn"), F.lit(0))).alias("recall"),
    )
    p, r = F.col("precision"), F.col("recall")
    return out.withColumn("f1", safe_ratio(2 * p * r, F.nullif(p + r, F.lit(0.0))))


def feature_vectors_sql(daily_sql: str) -> str:
    """DuckDB statement for :func:`feature_vectors` over a daily-table statement."""
    items = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0)" for c in FEATURES)
    return f"SELECT mmsi, date_float_ts, [{items}] AS features FROM ({daily_sql})"


def labelled_vessel_days_sql(daily_sql: str) -> str:
    """DuckDB statement for :func:`labelled_vessel_days` over a daily-table statement."""
    return f"""
WITH d AS ({daily_sql}), c AS ({REVIEW_LABEL_CONSENSUS_SQL})
SELECT d.*, c.is_anomaly FROM d JOIN c
  ON d.mmsi = c.mmsi
 AND CAST(DATE '1970-01-01' + CAST(floor(d.date_float_ts / 86400) AS INTEGER) AS DATE) = c.day
"""


REVIEW_LABEL_CONSENSUS_SQL = """
SELECT mmsi, day, CAST(arg_max(is_anomaly, (reviewed_at, review_id)) AS INTEGER) AS is_anomaly,
  count(*) AS reviews, min(is_anomaly) <> max(is_anomaly) AS disagree
FROM review_labels WHERE is_anomaly IS NOT NULL GROUP BY mmsi, day
"""

FEATURE_VECTORS_SQL = feature_vectors_sql(VESSEL_DAY_FEATURES_SQL)
LABELLED_VESSEL_DAYS_SQL = labelled_vessel_days_sql(VESSEL_DAY_FEATURES_SQL)
