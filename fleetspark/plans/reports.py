"""Reporting jobs: filtered statistics, bands, box plots, histograms and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.weather import condition_band
from fleetspark.operators import summaries
from fleetspark.plans import analysis, daily, inputs
from fleetspark.plans.inputs import MAIN_STATION

KMPH_PER_MPS = 3.6


def with_speed(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Vehicle-by-condition rows that have a speed (zeros kept)."""
    return daily.drop_missing_speed(spark, data_dir, station)


def banded(rows: DataFrame) -> DataFrame:
    """Rows with a weather band; rows whose code is in no band drop out."""
    return rows.withColumn("band", condition_band(F.col("coco"))).where(F.col("band").isNotNull())


def line_mean_distance(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Mean total_km per line over rows with a speed, all days together."""
    return summaries.mean_by(with_speed(spark, data_dir, station), "line", "total_km", "mean_km")


def top_lines_by_distance(spark: SparkSession, data_dir: str, station: str = MAIN_STATION, k: int = 10) -> DataFrame:
    """The k lines with the highest mean distance, ties by line."""
    return summaries.top_k(line_mean_distance(spark, data_dir, station), "mean_km", "line", k)


def line_speed_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box numbers of line average speed in m/s."""
    lines = daily.line_stats(spark, data_dir).select((F.col("line_avg_kmph") / KMPH_PER_MPS).alias("mps"))
    return summaries.box_summary(lines, "mps", keep_empty=True)


def band_speed_box(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Box numbers of vehicle speed per weather band."""
    return summaries.box_summary(banded(with_speed(spark, data_dir, station)), "avg_kmph", by=["band"])


def approx_band_speed_box(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Band box numbers with approximate quartiles, for very large inputs."""
    return summaries.box_summary(banded(with_speed(spark, data_dir, station)), "avg_kmph", by=["band"], approx=True)


def vehicle_distance_box(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Box numbers of total distance over rows with a speed, null codes included."""
    return summaries.box_summary(with_speed(spark, data_dir, station), "total_km", keep_empty=True)


def band_speed_histogram(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Ten-bin speed histogram per band over each band's own range."""
    return summaries.histogram(banded(with_speed(spark, data_dir, station)), "avg_kmph", by=["band"])


def approx_line_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of segment speed per line and day.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches, so a hot line costs no single task its whole data.
    """
    segs = inputs.segments(spark, data_dir).where(F.col("speed_mps").isNotNull())
    q = F.percentile_approx("speed_mps", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), summaries.APPROX_ACCURACY)
    return (segs.groupBy("service_date", "line").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("service_date", "line", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def approx_distinct_vehicles(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per line and day."""
    p = inputs.pings(spark, data_dir).where(F.col("line").isNotNull())
    return p.groupBy("service_date", "line").agg(F.approx_count_distinct("vehicle", rsd).alias("vehicles_est"))


def weather_speed_report(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """The reporting notebook as one job, in long form: report, group, metric, value.

    Box numbers for line speed, band speed and vehicle distance, the band
    histograms and the top lines, all rolled up from one pass over the segments.
    """
    tables = analysis.day_tables(inputs.segments(spark, data_dir), inputs.hourly_weather(spark, data_dir, station))
    rows = summaries.drop_missing(tables["bus_weather_stats"], "avg_kmph").checkpoint(eager=True)
    parts = []

    def box_rows(name: str, box: DataFrame, group: str | None) -> DataFrame:
        g = F.col(group) if group else F.lit(None).cast("string")
        metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                            for m in summaries.BOX_COLUMNS])
        return box.select(F.lit(name).alias("report"), g.alias("group"), F.explode(metrics).alias("_m")) \
                  .select("report", "group", "_m.metric", "_m.value")

    lines = tables["line_stats"].select((F.col("line_avg_kmph") / KMPH_PER_MPS).alias("mps"))
    parts.append(box_rows("line_speed_box", summaries.box_summary(lines, "mps", keep_empty=True), None))
    parts.append(box_rows("band_speed_box", summaries.box_summary(banded(rows), "avg_kmph", by=["band"]), "band"))
    parts.append(box_rows("vehicle_distance_box", summaries.box_summary(rows, "total_km", keep_empty=True), None))
    hist = summaries.histogram(banded(rows), "avg_kmph", by=["band"])
    parts.append(hist.select(F.lit("band_speed_histogram").alias("report"), F.col("band").alias("group"),
                             F.concat(F.lit("bin_"), F.col("bin").cast("string")).alias("metric"),
                             F.col("count").cast("double").alias("value")))
    top = summaries.top_k(summaries.mean_by(rows, "line", "total_km", "mean_km"), "mean_km", "line", 10)
    parts.append(top.select(F.lit("top_lines_by_distance").alias("report"), F.col("line").alias("group"),
                            F.concat(F.lit("rank_"), F.col("rank").cast("string")).alias("metric"),
                            F.col("mean_km").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
