"""Parsing scoring requests: CSV bodies of 18-feature records.

Clients send the 18 daily features of a vessel-day as CSV records, one per
line, and retry a request with the same id, type and body seconds later.
Only the first arrival of each request id counts. A request is scored when
its content type is ``text/csv``; each of its non-empty lines is a record,
accepted when it holds 18 fields that are each empty, ``NaN`` or a decimal
number. Everything else is listed with the reason it was refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FEATURES = 18

# A field holding a plain decimal number, optionally signed.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per request id: its earliest arrival (retries and copies dropped).

    A min-by aggregate, so a request retried many times reaches the shuffle
    as one partial row per partition.
    """
    first = requests.groupBy("request_id").agg(
        F.min_by(F.struct("received_at", "content_type", "body"), F.col("received_at")).alias("_r")
    )
    return first.select("request_id", "_r.received_at", "_r.content_type", "_r.body")


def is_csv(content_type: Column) -> Column:
    return F.lower(F.trim(content_type)).startswith("text/csv")


def record_lines(body: Column) -> Column:
    """Non-empty lines of a body, split on ``\\n`` or ``\\r\\n``."""
    return F.filter(F.split(F.coalesce(body, F.lit("")), r"\r?\n", -1), lambda l: F.trim(l) != "")


def record_fields(line: Column) -> Column:
    return F.transform(F.split(line, ",", -1), lambda f: F.trim(f))


def _valid_field(f: Column) -> Column:
    return (f == "") | (F.lower(f) == "nan") | f.rlike(_DECIMAL)


def _records(first: DataFrame) -> DataFrame:
    """Every record of every text/csv first arrival, numbered from 1."""
    csv = first.where(is_csv(F.col("content_type")))
    exploded = csv.select(
        "request_id",
        "received_at",
        F.posexplode(record_lines(F.col("body"))).alias("_pos", "_line"),
    )
    return exploded.select(
        "request_id",
        "received_at",
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        record_fields(F.col("_line")).alias("_fields"),
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per accepted record: request id, record number, arrival time, 18 features."""
    return parse_first_arrivals(first_arrivals(requests))


def parse_first_arrivals(first: DataFrame) -> DataFrame:
    """:func:`parse_requests` over rows already reduced to one arrival per request."""
    recs = _records(first)
    ok = recs.where(
        (F.size("_fields") == N_FEATURES) & F.forall("_fields", _valid_field)
    )
    return ok.select(
        "request_id",
        "record_no",
        "received_at",
        F.transform(
            "_fields",
            lambda f: F.when((f == "") | (F.lower(f) == "nan"), F.lit(None)).otherwise(
                f.cast("double")
            ),
        ).alias("features"),
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Refused requests (``record_no`` NULL) and records, with the reason."""
    return reject_first_arrivals(first_arrivals(requests))


def reject_first_arrivals(first: DataFrame) -> DataFrame:
    """:func:`rejected_requests` over rows already reduced to one arrival per request."""
    whole = first.select(
        "request_id",
        F.lit(None).cast("int").alias("record_no"),
        F.when(~is_csv(F.col("content_type")), "content_type")
        .when(F.size(record_lines(F.col("body"))) == 0, "empty_body")
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    recs = _records(first).select(
        "request_id",
        "record_no",
        F.when(F.size("_fields") != N_FEATURES, "field_count")
        .when(~F.forall("_fields", _valid_field), "not_numeric")
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    return whole.unionByName(recs)


def zero_filled(features: Column) -> Column:
    """The feature array with missing values as 0."""
    return F.transform(features, lambda x: F.coalesce(x, F.lit(0.0)))


_FIRST_ARRIVALS_SQL = """
  SELECT request_id, received_at, content_type, body FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
    FROM score_requests)
  WHERE rn = 1
"""

_RECORDS_SQL = f"""
  WITH f AS ({_FIRST_ARRIVALS_SQL}),
  l AS (
    SELECT request_id, received_at,
      list_filter(string_split_regex(coalesce(body, ''), '\\r?\\n'), lambda x: trim(x) <> '') AS lines
    FROM f WHERE starts_with(lower(trim(content_type)), 'text/csv'))
  , u AS (
    SELECT request_id, received_at, CAST(generate_subscripts(lines, 1) AS INTEGER) AS record_no,
      unnest(lines) AS line
    FROM l)
  SELECT request_id, received_at, record_no,
    list_transform(string_split(line, ','), lambda x: trim(x)) AS fields
  FROM u
"""

_VALID_FIELD_SQL = (
    "x = '' OR lower(x) = 'nan' OR regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"
)

PARSE_SCORE_REQUESTS_SQL = f"""
WITH r AS ({_RECORDS_SQL})
SELECT request_id, record_no, received_at,
  list_transform(fields, lambda x: CASE WHEN x = '' OR lower(x) = 'nan' THEN NULL
                                   ELSE CAST(x AS DOUBLE) END) AS features
FROM r WHERE len(fields) = 18 AND list_bool_and(list_transform(fields, lambda x: {_VALID_FIELD_SQL}))
"""

REJECTED_SCORE_REQUESTS_SQL = f"""
WITH f AS ({_FIRST_ARRIVALS_SQL}), r AS ({_RECORDS_SQL})
SELECT request_id, CAST(NULL AS INTEGER) AS record_no,
  CASE WHEN NOT starts_with(lower(trim(content_type)), 'text/csv') THEN 'content_type'
       ELSE 'empty_body' END AS reason
FROM f
WHERE NOT starts_with(lower(trim(content_type)), 'text/csv')
   OR len(list_filter(string_split_regex(coalesce(body, ''), '\\r?\\n'), lambda x: trim(x) <> '')) = 0
UNION ALL
SELECT request_id, record_no,
  CASE WHEN len(fields) <> 18 THEN 'field_count' ELSE 'not_numeric' END AS reason
FROM r
WHERE len(fields) <> 18 OR NOT list_bool_and(list_transform(fields, lambda x: {_VALID_FIELD_SQL}))
"""
