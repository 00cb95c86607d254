"""Column expressions used inside the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Day keys are computed by epoch arithmetic, which makes them
UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.schema import SECONDS_PER_DAY


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """The value, or NULL when it is NaN."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def is_missing(c: str | Column) -> Column:
    """True when the value is NULL or NaN (never NULL itself)."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def utc_day(ts: str | Column = "timestamp") -> Column:
    """Day number since 1970-01-01 UTC of an epoch-seconds column, as a long."""
    return F.floor(col_of(ts) / F.lit(SECONDS_PER_DAY)).cast("long")


def day_float_ts(day: str | Column) -> Column:
    """UTC midnight of a day number, in epoch seconds, as a 32-bit float."""
    return (col_of(day) * F.lit(SECONDS_PER_DAY)).cast("float")


def day_date(day: str | Column) -> Column:
    """Calendar date of a day number."""
    return F.date_from_unix_date(col_of(day).cast("int"))


def utc_date(ts: str | Column = "timestamp") -> Column:
    """UTC calendar date of an epoch-seconds column."""
    return day_date(utc_day(ts))


def float_ts_date(c: str | Column = "date_float_ts") -> Column:
    """Calendar date of a float midnight key such as date_float_ts."""
    return day_date(F.floor(col_of(c).cast("double") / F.lit(SECONDS_PER_DAY)))


def event_time(ts: str | Column = "timestamp") -> Column:
    """Epoch seconds as a timestamp (an instant, shown in the session zone)."""
    return F.timestamp_seconds(col_of(ts))


def grid_floor(c: str | Column, grid_size: float = 1.0) -> Column:
    """South-west corner of the grid cell holding the coordinate, in degrees.

    Floors in double arithmetic: -0.25 gives -1 at one degree, and at 0.1
    degree 0.3 falls in the cell starting at 0.2, as floor(0.3 / 0.1) is 2.
    """
    if not grid_size > 0:
        raise ValueError(f"grid_size must be positive, got {grid_size}")
    g = F.lit(float(grid_size))
    return F.floor(nan_to_null(c) / g).cast("double") * g


def count_where(cond: Column) -> Column:
    """Number of rows where the condition holds (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when the denominator is zero or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def unit_hash(seed: int, *cols: str | Column) -> Column:
    """A deterministic pseudo-random number in [0, 1) from the seed and columns.

    Uses the top 53 bits of xxhash64, so equal inputs give equal numbers on
    every engine run and partitioning.
    """
    h = F.xxhash64(F.lit(int(seed)), *[col_of(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))
