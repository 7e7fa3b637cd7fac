"""Time arithmetic on ``timestamp_ntz`` columns with built-in functions only.

Series timestamps carry no time zone. ``timestampdiff``/``timestampadd`` keep the type, so
buckets and grid points are computed as whole seconds from the Unix epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def epoch() -> Column:
    """1970-01-01 00:00 as a timestamp_ntz literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00 to ``ts``."""
    return F.timestamp_diff("SECOND", epoch(), _c(ts))


def from_epoch_seconds(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, epoch())


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_add("SECOND", seconds if isinstance(seconds, Column) else F.lit(seconds), _c(ts))


def floor_to_step(ts: Column | str, step_seconds: int) -> Column:
    """``ts`` truncated down to a multiple of ``step_seconds`` counted from its midnight."""
    secs = epoch_seconds(ts)
    return from_epoch_seconds(secs - F.pmod(F.pmod(secs, F.lit(SECONDS_PER_DAY)), F.lit(step_seconds)))


def steps_between(start: Column | str, end: Column | str, step_seconds: int) -> Column:
    """Number of whole steps from ``start`` to ``end``."""
    return F.floor((epoch_seconds(end) - epoch_seconds(start)) / F.lit(step_seconds)).cast("bigint")
