"""Small column expressions: finiteness, time differences, site keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    """Unix epoch as a zone-less timestamp, the type of every time column here."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def finite(c: Column | str) -> Column:
    """True when the value is a number: not null, not NaN, not infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds for zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in (fractional) seconds."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch, for bucketing zone-less timestamps."""
    return F.timestamp_diff("SECOND", epoch(), ts)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch, to order zone-less timestamps in windows over a span of time."""
    return micros_between(epoch(), ts)


def site_key(site: Column | str) -> Column:
    """Site name with surrounding white space removed and letters lower-cased."""
    site = F.col(site) if isinstance(site, str) else site
    return F.lower(F.regexp_replace(site, r"(?U)^\s+|\s+$", ""))


def truncate(ts: Column | str, width: str) -> Column:
    """Start of the tumbling ``width`` (e.g. ``'1 hour'``) holding a zone-less time.

    ``date_trunc`` would return a zoned timestamp; a tumbling window keeps
    the zone-less type and the wall-clock boundaries.
    """
    return F.window(ts, width).getField("start")
