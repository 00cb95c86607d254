"""Reading raw position CSV files with a fixed schema.

Raw files come in one schema but with columns in any order, with or without
``source``, and dirty: ids and times written as ``1325376000.0``, empty
fields, ``NaN``, text such as ``n/a``, spaces around values, quoted values
holding commas, truncated lines, lines with an extra field, junk lines,
blank lines and the header repeated inside a file.

Spark's own CSV reader binds columns by position from one header, so files
with different column orders cannot share it. Instead each line is read as
text and split with a quote-aware regular expression, and every file's
header is joined onto its lines, so values bind to columns by name. A line
whose field count differs from its header's is rejected into a quarantine
output instead of being half-read. All of it is built-in Spark expressions;
nothing is inferred.

The gear type is not a column in the files: it is the file's base name
without ``.csv`` and without a trailing ``_<digits>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.lineage import materialize, spread
from wakeline.schema import POSITION_COLUMNS, POSITION_MEASURES

# Column names a header line may hold.
HEADER_NAMES = [*POSITION_COLUMNS, "source"]

# Headers are joined to their lines by broadcast while there are at most this
# many files; beyond it the join shuffles on the file name instead.
BROADCAST_HEADER_LIMIT = 200_000

# A comma outside double quotes: the rest of the line holds an even number of quotes.
_FIELD_SEP = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def strip_cr(text: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(text, "\r$", "")


def split_fields(line: Column) -> Column:
    """Fields of a CSV line: split on commas outside quotes, quotes removed, trimmed."""
    parts = F.split(line, _FIELD_SEP, -1)
    return F.transform(parts, lambda f: F.trim(F.regexp_replace(f, '"', "")))


def gear_of(file_name: Column) -> Column:
    """Gear type from a file path: base name without ``.csv``, a compression ending and a trailing ``_N``."""
    base = F.regexp_extract(file_name, r"([^/\\]*)$", 1)
    stem = F.regexp_replace(base, r"(?i)\.csv(\.\w+)?$", "")
    return F.regexp_replace(stem, r"_[0-9]+$", "")


def _number(text: Column) -> Column:
    """A double from text; empty or unparsable text gives NULL.

    Numbers end in a digit or a point, which leaves out NaN, Infinity and the
    type suffixes that a cast accepts.
    """
    return F.when(F.substring(text, -1, 1).between(".", "9"), text.try_cast("double"))


def _field(fields: Column, header: Column, name: str) -> Column:
    """The value under ``name`` in the header (quotes removed, trimmed), NULL when the
    file lacks that column."""
    idx = F.array_position(header, F.lit(name)).cast("int")
    return F.trim(F.regexp_replace(F.get(fields, idx - F.lit(1)), '"', ""))


def _typed(values: DataFrame) -> DataFrame:
    """Typed columns from the extracted text values ``_v_<name>``.

    Built in two projections so every value is extracted once per line and
    every decimal parse happens once.
    """
    v = {n: F.col(f"_v_{n}") for n in HEADER_NAMES}
    staged = values.select(
        "*",
        v["mmsi"].try_cast("decimal(38,18)").alias("_d_mmsi"),
        v["timestamp"].try_cast("decimal(38,18)").alias("_d_timestamp"),
    )
    d_mmsi, d_ts = F.col("_d_mmsi"), F.col("_d_timestamp")
    return staged.select(
        "file_name",
        "line_no",
        F.when(d_mmsi == F.floor(d_mmsi), d_mmsi.try_cast("long")).alias("mmsi"),
        F.floor(d_ts).try_cast("long").alias("timestamp"),
        *[_number(v[m]).alias(m) for m in POSITION_MEASURES],
        F.when(v["source"] != "", v["source"]).alias("source"),
        gear_of(F.col("file_name")).alias("gear"),
    )


def _headers_joined(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Attach each file's header and its cleaned names to its lines.

    The header names are split and cleaned once per file, before the join.
    Headers are broadcast while there are few files (one small row each);
    beyond that the join shuffles on the file name.
    """
    headers = headers.withColumn("_header_fields", split_fields(F.col("_header")))
    n_files = headers.count()
    if n_files <= BROADCAST_HEADER_LIMIT:
        headers = F.broadcast(headers)
    return lines.join(headers, "file_name", "left")


def classify_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Mark every line of every file as header, blank, accepted or rejected.

    ``lines`` has ``file_name``, ``line_no`` and ``text``; ``headers`` has one
    row per file with ``file_name`` and ``_header`` (the header line without
    its carriage return).
    """
    return classify_attached(_headers_joined(lines, headers))


def classify_attached(joined: DataFrame) -> DataFrame:
    """:func:`classify_lines` over lines that already carry their file's ``_header``.

    Lines are split once, on commas outside quotes; quotes and spaces are
    removed only from the values that are read.
    """
    if "_header_fields" not in joined.columns:
        joined = joined.withColumn("_header_fields", split_fields(F.col("_header")))
    body = strip_cr(F.col("text"))
    fields = F.split(body, _FIELD_SEP, -1)
    header_fields = F.col("_header_fields")
    return joined.select(
        "file_name",
        "line_no",
        "text",
        F.when(F.col("_header").isNull(), "no_header")
        .when(F.trim(body) == "", "blank")
        .when(body == F.col("_header"), "header")
        .when(F.size(fields) != F.size(header_fields), "rejected")
        .otherwise("accepted")
        .alias("_status"),
        fields.alias("_fields"),
        header_fields.alias("_header_fields"),
    )


def _lines_from_table(position_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = spread(position_lines.select("file_name", F.col("line_no").cast("int"), "text"))
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", strip_cr(F.col("text")).alias("_header")
    )
    return lines, headers


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Typed position rows of the accepted lines, with file name, line number and gear."""
    ok = classified.where(F.col("_status") == "accepted")
    values = ok.select(
        "file_name",
        "line_no",
        *[
            _field(F.col("_fields"), F.col("_header_fields"), n).alias(f"_v_{n}")
            for n in HEADER_NAMES
        ],
    )
    return _typed(values)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines whose field count differs from their header's."""
    bad = classified.where(F.col("_status") == "rejected")
    return bad.select(
        "file_name",
        "line_no",
        "text",
        F.size("_fields").cast("int").alias("field_count"),
        F.size("_header_fields").cast("int").alias("expected_fields"),
    )


def read_position_lines(position_lines: DataFrame) -> DataFrame:
    """Typed rows of CSV files held as a table of lines (file_name, line_no, text).

    Line 1 of each file is its header; blank lines and repeats of the header
    are skipped; lines with the wrong field count are left out (see
    :func:`quarantine_position_lines`).
    """
    lines, headers = _lines_from_table(position_lines)
    return accepted_rows(classify_lines(lines, headers))


def quarantine_position_lines(position_lines: DataFrame) -> DataFrame:
    """The lines :func:`read_position_lines` rejects, with found and expected field counts."""
    lines, headers = _lines_from_table(position_lines)
    return rejected_lines(classify_lines(lines, headers))


def classify_csv_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of every file under ``paths``, classified as in :func:`classify_lines`.

    A path is a file or a folder; all files in a folder are read, whatever
    their names end in, and compressed ones as if they were not. Lines are read
    as text with their file path; line numbers are not known for raw files and
    are NULL. A file's header is its first line. A missing path fails the read.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(paths)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.lit(None).cast("int").alias("line_no"),
            F.col("value").alias("text"),
        )
    )
    # ids grow in reading order, and the split at a file's start is read from its first line on
    headers = (
        raw.where("_start = 0")
        .withColumn("_order", F.monotonically_increasing_id())
        .groupBy("file_name")
        .agg(F.min_by(strip_cr(F.col("text")), "_order").alias("_header"))
    )
    return classify_lines(raw.drop("_start"), materialize(headers))


def read_position_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed position rows of every CSV file under ``paths``, bound by header name."""
    return accepted_rows(classify_csv_files(spark, paths))


def file_names(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_name`` of every file under ``paths``, empty ones included; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select(F.col("_metadata.file_path").alias("file_name"))
