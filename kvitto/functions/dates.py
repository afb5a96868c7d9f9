"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def epoch_ms_to_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value (NULL stays NULL)."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def month_start(date: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    date = F.col(date) if isinstance(date, str) else date
    return F.trunc(date, "month")


def as_date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def months_before(as_of: str | _dt.date, months: int) -> Column:
    """``as_of`` minus whole calendar months, clamped to the month's last day."""
    return F.add_months(F.lit(as_date(as_of)), -int(months))


def utc_instant(value: str) -> Column:
    """A timestamp literal from ISO text with an explicit zone, e.g. ``...Z``."""
    text = value.replace("Z", "+00:00")
    return F.lit(_dt.datetime.fromisoformat(text).astimezone(_dt.timezone.utc))
