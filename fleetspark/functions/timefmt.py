"""Parsing ping times and deriving calendar fields.

Ping times are local wall clock without a zone.  They are parsed as if they
were UTC, so an instant's UTC fields are the wall-clock fields and no
daylight-saving shift enters elapsed times.  Calendar fields are computed from
epoch seconds, so they do not depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

_PING_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _session_is_utc() -> bool:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in ("UTC", "Etc/UTC", "GMT")


def parse_ping_time(text: Column) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` wall clock as a UTC instant, else null.

    Other layouts, fractions, padding, words and impossible dates give null,
    never an error: the shape test rules out all that a cast takes beyond this
    layout, and a cast needs a fraction of the time of a datetime pattern.
    Outside a UTC session the text is pinned to UTC by an explicit offset.
    """
    pinned = text if _session_is_utc() else F.concat(text, F.lit("+00:00"))
    return F.when(text.rlike(_PING_TIME_SHAPE), pinned.try_cast(TimestampType()))


def elapsed_seconds(ts: Column, prev_ts: Column) -> Column:
    """Whole seconds from ``prev_ts`` to ``ts``; null when either is null."""
    return F.unix_seconds(ts) - F.unix_seconds(prev_ts)


def wall_date(ts: Column) -> Column:
    """Calendar date of a wall-clock instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def wall_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a wall-clock instant."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def date_key(day: Column) -> Column:
    """A date as ``yyyyMMdd`` text, the leading part of published row keys."""
    return F.date_format(day, "yyyyMMdd")


def calendar_keys(ts: Column) -> dict[str, Column]:
    """Year, month, day of month and hour of a wall-clock instant."""
    d = wall_date(ts)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "hour": wall_hour(ts),
    }
