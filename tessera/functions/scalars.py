"""Scalar column functions used across the feature jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_DAY = 86400


def quoted(name: str) -> str:
    """A column's name as it stands in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def parse_timestamp(c: Column | str) -> Column:
    """Text to a time without zone; text that does not match ``TIME_FORMAT`` or names no real time gives NULL.

    The text is read without any zone, so that a time which the session's zone skips in spring stays.
    """
    text = F.col(c) if isinstance(c, str) else c
    return F.when(F.try_to_timestamp(text, F.lit(TIME_FORMAT)).isNotNull(), text.try_cast("timestamp_ntz"))


def elapsed_seconds(start: Column, end: Column, wrap_days: bool = False) -> Column:
    """Whole seconds from ``start`` to ``end``.

    With ``wrap_days`` only the seconds part of the difference is kept (0 to 86,399), which is
    what a time-delta's seconds field holds once whole days are dropped.
    """
    diff = F.timestamp_diff("SECOND", start, end)
    return F.pmod(diff, F.lit(SECONDS_PER_DAY)) if wrap_days else diff


def planar_distance(x: Column, y: Column) -> Column:
    """Distance from (0, 0) in the plane: sqrt(x^2 + y^2); NULL if either input is NULL."""
    return F.sqrt(x * x + y * y)


def safe_ratio(a: Column, b: Column) -> Column:
    """``a / b`` with NULL for a zero or missing divisor (never +-infinity, never an error)."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def concat_key(a: Column, b: Column) -> Column:
    """Two texts joined without a separator; different pairs can give the same key on purpose."""
    return F.concat(a, b)


def fill_missing(c: Column, value) -> Column:
    """Replace NULL by a sentinel value."""
    return F.coalesce(c, F.lit(value))


def as_category(c: Column) -> Column:
    """Text form of a value; missing becomes the level ``'nan'``."""
    return F.coalesce(c.cast("string"), F.lit("nan"))
