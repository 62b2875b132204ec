"""Epoch, instant and wall-clock conversions that ignore the session zone.

Stored ``_est`` columns are New York wall-clock time (with daylight saving)
without a zone. Conversions go epoch -> UTC wall clock -> local wall clock
through ``convert_timezone``, so the session time zone never matters. The
autumn 01:00 hour occurs twice in local time; conversions from epoch keep
both bars, which is why epoch milliseconds stay the identity of a bar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.session import NEW_YORK

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock_from_ms(ms: Column | str) -> Column:
    """Epoch milliseconds as a zone-less UTC wall-clock timestamp."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(_EPOCH_NTZ))


def local_from_epoch_ms(ms: Column | str, tz: str = NEW_YORK) -> Column:
    """Epoch milliseconds as zone-less wall-clock time in ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock_from_ms(ms))


def epoch_ms_from_local(t: Column | str, tz: str = NEW_YORK) -> Column:
    """Zone-less wall-clock time in ``tz`` as epoch milliseconds.

    The inverse of ``local_from_epoch_ms`` except in the repeated autumn
    hour, which is ambiguous; prefer stored epoch columns as cursors.
    """
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(t))
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), utc_wall)


def local_from_instant(ts: Column | str, tz: str = NEW_YORK) -> Column:
    """A zoned instant (``timestamp``) as zone-less wall-clock time in ``tz``."""
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_literal(value: dt.datetime) -> Column:
    """A Python datetime as a zone-less timestamp literal (no zone shift)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def week_start(d: Column | str) -> Column:
    """The Monday on or before date ``d`` (weeks run Monday to Sunday)."""
    return F.trunc(_col(d), "week")
