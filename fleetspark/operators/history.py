"""The published history of every line, from the keyed store alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.cells import NONE_TEXT, cell_number, latest_versions


def line_history(cells: DataFrame) -> DataFrame:
    """Days, distance and speeds of each line with published line statistics.

    Dry and rainy speeds are means over the days that have both.  Keys that
    don't begin with a date and an underscore are no line's and drop out.
    """
    picked = cells.where(F.col("table_name").isin("line_stats", "bus_weather_line_stats"))
    by_rain = F.col("table_name") == "bus_weather_line_stats"
    parts = F.when(by_rain, F.regexp_extract("row_key", r"(?s)^\d{8}_(.*)_[01]$", 1)).otherwise(F.substr("row_key", F.lit(10)))
    rain = F.when(by_rain, F.substring("row_key", -1, 1))
    shaped = F.col("row_key").rlike(r"(?s)^\d{8}_.*") & (~by_rain | F.col("row_key").rlike(r"(?s)^\d{8}_.*_[01]$"))
    newest = latest_versions(picked.where(shaped)).withColumns({
        "day": F.try_to_timestamp(F.substring("row_key", 1, 8), F.lit("yyyyMMdd")).cast("date"),
        "line": F.nullif(parts, F.lit(NONE_TEXT)), "rain": rain, "number": cell_number(F.col("value"))})
    of = lambda column, rain: F.max(F.when((F.col("column") == f"stats:{column}") & F.col("rain").eqNullSafe(F.lit(rain)), F.col("number")))
    days = newest.where("day IS NOT NULL").groupBy("line", "day").agg(
        F.bool_or(~by_rain).alias("published"), of("TotalDistLine_km", None).alias("km"), of("AvgSpeedLine_kmph", None).alias("kmph"),
        of("AvgSpeedLine_kmph", "0").alias("dry"), of("AvgSpeedLine_kmph", "1").alias("wet"))
    own = lambda c: F.when(F.col("published"), F.col(c))
    both = F.col("dry").isNotNull() & F.col("wet").isNotNull()
    return days.groupBy("line").agg(
        F.min(own("day")).alias("first_day"), F.max(own("day")).alias("last_day"), F.count(own("day")).alias("days"),
        F.sum("km").alias("total_km"), F.avg("kmph").alias("avg_kmph"), F.count_if(both).alias("rain_days"),
        F.avg(F.when(both, F.col("dry"))).alias("dry_kmph"), F.avg(F.when(both, F.col("wet"))).alias("wet_kmph")).where("days > 0")
