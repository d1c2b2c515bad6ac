"""Small daily summaries of line speeds that answer for any span of days.

A summary holds the number of segments, a quantile sketch of their speeds and a
distinct-count sketch of their vehicles: some kilobytes, however busy the line.
Sketches of several days merge into one of the same size, so a year's figures
read a few hundred small rows a line instead of all pings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile sketches of this size are off by about 0.4% of the ranks, distinct counts by about 0.8%.
QUANTILE_SIZE = 800
DISTINCT_BITS = 14


def daily_speed_summaries(segments: DataFrame) -> DataFrame:
    """One row per service day and line: segments, speeds and vehicles of its plausible ``segments``.

    Partial sketches are merged after the shuffle, so a busy line costs one row
    a task.
    """
    return segments.groupBy("service_date", "line").agg(
        F.count(F.lit(1)).alias("segments"),
        F.kll_sketch_agg_double("speed_mps", QUANTILE_SIZE).alias("speeds"),
        F.hll_sketch_agg("vehicle", DISTINCT_BITS).alias("vehicles"))


def line_period_speeds(summaries: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Per line over the days ``first`` to ``last``: days, segments, speed quartiles and number of vehicles.

    Days and segments are exact.  Without limits all summarised days count.
    """
    days = F.col("service_date")
    span = summaries.where((days >= F.lit(first) if first else F.lit(True)) & (days <= F.lit(last) if last else F.lit(True)))
    merged = span.groupBy("line").agg(
        F.count(F.lit(1)).alias("days"), F.sum("segments").alias("segments"),
        F.kll_merge_agg_double("speeds", QUANTILE_SIZE).alias("speeds"), F.hll_union_agg("vehicles").alias("vehicles"))
    quartile = lambda p: F.kll_sketch_get_quantile_double("speeds", F.lit(p)).alias(f"q{int(100 * p)}")
    return merged.select("line", "days", "segments", quartile(0.25), quartile(0.5), quartile(0.75),
                         F.hll_sketch_estimate("vehicles").alias("vehicles"))
