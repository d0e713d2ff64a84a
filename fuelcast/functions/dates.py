"""Date and time expressions.

Everything here is computed in UTC from integer arithmetic, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def us_date(text: Column) -> Column:
    """Parse ``M/d/yyyy`` (either padding), else ``M/d/yy`` as year 2000 + yy.

    Returns null when neither pattern fits, so callers can quarantine the line.
    """
    return F.coalesce(F.try_to_date(text, "M/d/yyyy"), F.try_to_date(text, "M/d/yy"))


def utc_date_of_millis(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")
