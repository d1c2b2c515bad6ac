"""Pings to segments: previous ping, elapsed time, distance and speed.

A segment is a ping together with the same vehicle's preceding ping on the
same service day.  Within a (service_date, vehicle) group rows are ordered by
parsed time (nulls first), then lat, lon, line, brigade, polled_at and
batch_id, all ascending with nulls first, so the result never depends on the
order rows arrived in.  Line or brigade changes do not restart the sequence;
a segment belongs to the line, brigade and hour of its later ping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.geo import DistanceFn, equirectangular_m
from fleetspark.functions.timefmt import elapsed_seconds, parse_ping_time
from fleetspark.operators.sequence import with_previous
from fleetspark.schemas import SEGMENT_COLUMNS

SEQUENCE_GROUP = ["service_date", "vehicle"]
SEQUENCE_ORDER = ["ts", "lat", "lon", "line", "brigade", "polled_at", "batch_id"]
# Of pings whose repeated reports count once, no two agree in all of these.
REPORT_ORDER = SEQUENCE_ORDER[:5]


def with_parsed_time(pings: DataFrame) -> DataFrame:
    """Add ``ts``, the strictly parsed wall-clock time of each ping."""
    return pings.withColumn("ts", parse_ping_time(F.col("time")))


def previous_ping(pings: DataFrame, order_cols: Sequence[str] = SEQUENCE_ORDER, **sequence_options) -> DataFrame:
    """Each ping with its vehicle's previous time and position that day.

    ``pings`` has the ping columns with a double ``lon``.  One output row per
    input row; the first ping of a vehicle on a service day has nulls.
    """
    return with_previous(
        with_parsed_time(pings),
        group_cols=SEQUENCE_GROUP,
        order_cols=order_cols,
        value_cols=["ts", "lat", "lon"],
        secondary_col="lat",
        **sequence_options,
    )


def add_segment_measures(prev: DataFrame, distance: DistanceFn = equirectangular_m) -> DataFrame:
    """Elapsed seconds, metres and metres per second for each segment.

    ``distance`` takes (lat, prev_lat, lon, prev_lon) columns and returns
    metres; speed is null when the duration is zero or null.
    """
    lat, plat, lon, plon = (F.col(c) for c in ("lat", "prev_lat", "lon", "prev_lon"))
    return (prev
            .withColumn("delta_s", elapsed_seconds(F.col("ts"), F.col("prev_ts")))
            .withColumn("delta_m", distance(plat, lat, plon, lon))
            .withColumn("speed_mps", F.try_divide(F.col("delta_m"), F.col("delta_s"))))


def enrich_segments(pings: DataFrame, distance: DistanceFn = equirectangular_m,
                    keep: tuple[str, ...] = (), **sequence_options) -> DataFrame:
    """Raw pings (double ``lon``) to segments with the segment columns.

    ``keep`` names extra input columns to carry through, such as the raw time.
    """
    enriched = add_segment_measures(previous_ping(pings, **sequence_options), distance)
    return enriched.select(*SEGMENT_COLUMNS, *keep)
