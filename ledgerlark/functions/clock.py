"""The run's clock as Spark literals.

``as_of`` is always passed in: it is the instant a job runs at. It is turned
into literals so that Catalyst folds every cutoff into a constant that the
Parquet scan can use for row-group skipping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Clock of the ERP snapshot the jobs are usually replayed against; callers
#: running on live data pass their own ``as_of``.
SNAPSHOT_CLOCK = dt.datetime(2026, 7, 1, 12, 0, 0, tzinfo=dt.timezone.utc)

Clock = dt.datetime | str


def to_instant(as_of: Clock) -> dt.datetime:
    """An aware datetime; naive values and strings are read as UTC."""
    if isinstance(as_of, str):
        text = as_of.strip().replace("T", " ")
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        as_of = dt.datetime.fromisoformat(text)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of


def instant(as_of: Clock) -> Column:
    """``now()`` of the run: a timestamp literal."""
    return F.lit(to_instant(as_of))


def today(as_of: Clock) -> Column:
    """``CURRENT_DATE`` of the run, in the session time zone."""
    return F.to_date(instant(as_of))


def days_before(as_of: Clock, days: int) -> Column:
    """The instant ``days`` whole days before the run (wall-clock days)."""
    return instant(as_of) - F.make_dt_interval(F.lit(days))


def midnight_days_before_today(as_of: Clock, days: int) -> Column:
    """Local midnight of ``today - days``, as a timestamp."""
    return F.date_sub(today(as_of), days).cast("timestamp")


def shift(as_of: Clock, minutes: int = 0, hours: int = 0, days: int = 0) -> dt.datetime:
    return to_instant(as_of) + dt.timedelta(minutes=minutes, hours=hours, days=days)
