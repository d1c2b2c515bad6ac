"""Models over segments and weather: regression, outliers, forecasts, rest clusters.

Training sets are aggregates (vehicle-hours, line-hours); fitting uses Spark
MLlib's normal-equation solver, which sums the feature cross-products across
partitions and solves the small system once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.timefmt import wall_date, wall_hour
from fleetspark.functions.weather import condition_band
from fleetspark.operators.quantiles import exact_quantiles
from fleetspark.operators.weather_join import bounded_broadcast
from fleetspark.session import checkpoint_root, stored

REGRESSION_FEATURES = ["rain", "wind_speed", "is_average", "is_worst"]
MIN_TRAINING_HOURS = 0.05
OUTLIER_MADS = 5.0
# Medians per line and hour are broadcast up to this many rows.
MAX_BROADCAST_ROWS = 2_000_000


def hourly_training_rows(joined: DataFrame, min_hours: float = MIN_TRAINING_HOURS) -> DataFrame:
    """Vehicle-hours with speed label and weather features.

    One row per service_date, vehicle and hour of ts; features are the
    hour's weather (averaged when a vehicle-hour spans two dates' weather).
    Rows without wind or band are dropped.
    """
    band = condition_band(F.col("coco"))
    rows = joined.withColumns({
        "_hour": wall_hour(F.col("ts")),
        "_avg": F.when(band == "average", 1.0).when(band.isNotNull(), 0.0),
        "_worst": F.when(band == "worst", 1.0).when(band.isNotNull(), 0.0),
    })
    agg = rows.groupBy("service_date", "vehicle", F.col("_hour").alias("hour")).agg(
        (F.sum("delta_m") / 1000.0).alias("km"), (F.sum("delta_s") / 3600.0).alias("h"),
        F.avg("rain").alias("rain"), F.avg("wind_speed").alias("wind_speed"),
        F.avg("_avg").alias("is_average"), F.avg("_worst").alias("is_worst"))
    return (agg.where(F.col("h") > min_hours)
            .withColumn("kmph", F.col("km") / F.col("h"))
            .dropna(subset=["kmph", *REGRESSION_FEATURES]))


def least_squares(training: DataFrame, features: list[str], label: str) -> DataFrame:
    """Ordinary least squares with an intercept: one row per feature with its coefficient and n."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    # The fit reads its rows several times, so they are computed once.
    checkpoint_root(training.sparkSession)
    rows = training.select(label, *features).checkpoint(eager=True)
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(rows)
    model = LinearRegression(featuresCol="_features", labelCol=label, solver="normal",
                             regParam=0.0, fitIntercept=True, standardization=False).fit(assembled)
    n = model.summary.numInstances
    rows = [("intercept", float(model.intercept), int(n))]
    rows += [(f, float(c), int(n)) for f, c in zip(features, model.coefficients.toArray())]
    return training.sparkSession.createDataFrame(rows, "feature string, coefficient double, n bigint")


def speed_weather_regression(joined: DataFrame) -> DataFrame:
    """How rain, wind speed and weather band move vehicle-hour speed."""
    return least_squares(hourly_training_rows(joined), REGRESSION_FEATURES, "kmph")


def speed_outliers(segments: DataFrame, k: float = OUTLIER_MADS) -> DataFrame:
    """Segments whose speed is more than k MADs from the median of their line and hour.

    Medians are exact and computed without holding a line in one task; the
    per-group tables (lines x 24 hours) are joined back by broadcast while
    their size allows.
    """
    # Read four times below: cut the lineage once instead of re-enriching.
    segs = stored(segments.where(F.col("speed_mps").isNotNull() & F.col("line").isNotNull())
                  .select("service_date", "vehicle", "batch_id", "ts", "line", "speed_mps")
                  .withColumn("hour", wall_hour(F.col("ts"))), "segment-speeds")
    med = exact_quantiles(segs, ["line", "hour"], "speed_mps", [0.5]).select(
        "line", "hour", F.col("q_0_5").alias("med"), "n").checkpoint(eager=True)
    # One row per line and hour of day, checked before it is broadcast.
    dev = (segs.join(bounded_broadcast(med, MAX_BROADCAST_ROWS), ["line", "hour"], "inner")
           .withColumn("_dev", F.abs(F.col("speed_mps") - F.col("med"))))
    mad = (exact_quantiles(dev, ["line", "hour"], "_dev", [0.5])
           .select("line", "hour", F.col("q_0_5").alias("mad")).checkpoint(eager=True))
    out = dev.join(bounded_broadcast(mad, MAX_BROADCAST_ROWS), ["line", "hour"], "inner")
    return (out.where((F.col("mad") > 0) & (F.col("_dev") > k * F.col("mad")))
            .select("service_date", "vehicle", "batch_id", "ts", "speed_mps", "med", "mad"))


def travel_segments(segments: DataFrame, max_gap_s: int = 900) -> DataFrame:
    """Segments that are driving: no implausible flag, and 1 s to ``max_gap_s`` long.

    Reporting gaps and clock glitches (such as a ping stamped in 1970) make
    segments of hours or decades; they carry no speed information.
    """
    from fleetspark.operators.quality import flag_implausible
    return (flag_implausible(segments)
            .where(F.col("flag").isNull() & F.col("delta_s").between(1, max_gap_s) & F.col("delta_m").isNotNull())
            .drop("flag"))


def line_hour_speeds(joined: DataFrame) -> DataFrame:
    """Observed speed per line, calendar date and hour, with that hour's weather."""
    band = condition_band(F.col("coco"))
    return (joined.groupBy("line", wall_date(F.col("ts")).alias("date"), wall_hour(F.col("ts")).alias("hour"))
            .agg((F.sum("delta_m") / 1000.0).alias("km"), (F.sum("delta_s") / 3600.0).alias("h"),
                 F.max("rain").alias("rain"), F.max("wind_speed").alias("wind_speed"),
                 F.max(F.when(band == "average", 1.0).otherwise(0.0)).alias("is_average"),
                 F.max(F.when(band == "worst", 1.0).otherwise(0.0)).alias("is_worst"))
            .where((F.col("h") > MIN_TRAINING_HOURS) & F.col("line").isNotNull())
            .withColumn("kmph", F.col("km") / F.col("h")))


# Pseudo-count pulling sparse line-hour means towards the line's mean, and
# line means towards the network mean.
SHRINK_ROWS = 20.0
WEATHER_FEATURES = ["rain", "wind_speed", "is_average", "is_worst"]


def speed_profile(history: DataFrame, k: float = SHRINK_ROWS) -> DataFrame:
    """Each line's expected speed per hour of day, shrunk towards broader means.

    profile = (n_lh * mean_lh + k * line) / (n_lh + k), where line is the
    line's mean shrunk the same way towards the network mean.  All three are
    aggregates; the per-line and network tables are small and broadcast.
    """
    overall = history.agg(F.avg("kmph").alias("_g"))
    lines = (history.groupBy("line").agg(F.count(F.lit(1)).alias("_nl"), F.avg("kmph").alias("_ml"))
             .crossJoin(F.broadcast(overall))
             .select("line", ((F.col("_nl") * F.col("_ml") + k * F.col("_g")) / (F.col("_nl") + k)).alias("_line")))
    cells = history.groupBy("line", "hour").agg(F.count(F.lit(1)).alias("_n"), F.avg("kmph").alias("_m"))
    return (cells.join(F.broadcast(lines), "line")
            .select("line", "hour", ((F.col("_n") * F.col("_m") + k * F.col("_line")) / (F.col("_n") + k))
                    .alias("profile_kmph")))


def travel_speed_forecast(history: DataFrame, future_weather: DataFrame, target_date) -> DataFrame:
    """Forecast each line's hourly speed on ``target_date``.

    The forecast is the line's shrunk hourly profile plus a weather
    adjustment: least squares of the history's deviations from the profile
    on the hour's rain, wind speed and band.  Lines and hours without history
    get no forecast.
    """
    profile = speed_profile(history)
    train = (history.join(profile, ["line", "hour"]).dropna(subset=["wind_speed"])
             .withColumn("_resid", F.col("kmph") - F.col("profile_kmph")))
    adjust = {r.feature: r.coefficient for r in least_squares(train, WEATHER_FEATURES, "_resid").collect()}
    band = condition_band(F.col("coco"))
    wx = future_weather.where(F.col("date") == F.lit(target_date).cast("date")).select(
        "date", "hour", F.when(F.col("prcp") > 0, 1).otherwise(0).alias("rain"),
        F.coalesce(F.col("wind_speed"), F.lit(0.0)).alias("wind_speed"),
        F.when(band == "average", 1.0).otherwise(0.0).alias("is_average"),
        F.when(band == "worst", 1.0).otherwise(0.0).alias("is_worst"))
    shift = F.lit(adjust["intercept"])
    for f in WEATHER_FEATURES:
        shift = shift + F.lit(adjust[f]) * F.col(f)
    return (profile.join(F.broadcast(wx), "hour")
            .select("line", "date", "hour", "profile_kmph", "rain", "wind_speed",
                    (F.col("profile_kmph") + shift).alias("forecast_kmph")))


def rest_points(segments: DataFrame, min_rest_s: int = 600, max_move_m: float = 50.0) -> DataFrame:
    """Positions where a vehicle rests: a long stop, or its first fix of the service day.

    A long stop is a segment of at least ``min_rest_s`` seconds over at most
    ``max_move_m`` metres.  Missing and zero fixes are left out.
    """
    valid = segments.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                           & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    dwell = (F.col("delta_s") >= min_rest_s) & (F.col("delta_m") <= max_move_m)
    first = F.col("prev_ts").isNull() & F.col("ts").isNotNull()
    # A first fix has no duration, so no segment is both and one pass finds them all.
    return (valid.withColumn("kind", F.when(dwell, "dwell").when(first, "overnight")).where(F.col("kind").isNotNull())
            .select("vehicle", "lat", "lon", F.when(F.col("kind") == "dwell", F.col("delta_s")).alias("rest_s"), "kind"))


def connected_cells(cells: DataFrame) -> DataFrame:
    """Label each occupied grid cell with the smallest cell id of its 8-connected component.

    Min-label propagation over the cell table (one row per occupied cell, a
    number bounded by area / cell size), iterated until no label changes.  A
    cell also takes over the label of the cell that its label names, so long
    components need few rounds; each is checkpointed so the lineage stays short.
    """
    offsets = F.explode(F.array(*[F.struct(F.lit(a).alias("da"), F.lit(b).alias("db"))
                                  for a in (-1, 0, 1) for b in (-1, 0, 1)]))
    ids = cells.select("cell_lat", "cell_lon").distinct()
    edges = (ids.select("cell_lat", "cell_lon", offsets.alias("_o"))
             .select("cell_lat", "cell_lon", (F.col("cell_lat") + F.col("_o.da")).alias("n_lat"),
                     (F.col("cell_lon") + F.col("_o.db")).alias("n_lon"))
             .join(ids.select(F.col("cell_lat").alias("n_lat"), F.col("cell_lon").alias("n_lon")), ["n_lat", "n_lon"])
             .checkpoint(eager=True))
    labels = ids.withColumn("label", F.struct("cell_lat", "cell_lon")).checkpoint(eager=True)
    while True:
        pulled = (edges.join(labels.select(F.col("cell_lat").alias("n_lat"), F.col("cell_lon").alias("n_lon"),
                                           F.col("label").alias("n_label")), ["n_lat", "n_lon"])
                  .groupBy("cell_lat", "cell_lon").agg(F.min("n_label").alias("_best")))
        # Every cell is its own neighbour, so the least label around is never above its own.
        named = pulled.select(F.struct("cell_lat", "cell_lon").alias("_best"), F.col("_best").alias("label"))
        new = pulled.join(named, "_best").select("cell_lat", "cell_lon", "label").checkpoint(eager=True)
        changed = new.join(labels.withColumnRenamed("label", "_old"), ["cell_lat", "cell_lon"]) \
                     .where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def rest_clusters(segments: DataFrame, cell_deg: float = 0.005, min_rest_s: int = 600,
                  max_move_m: float = 50.0, min_vehicles: int = 2) -> DataFrame:
    """Depots and terminals: connected groups of grid cells where several vehicles rest.

    Rest points (``rest_points``) are snapped to a grid of ``cell_deg``
    degrees (about 550 m north-south); neighbouring occupied cells form one
    cluster, and clusters with at least ``min_vehicles`` distinct vehicles
    are kept.
    """
    rests = rest_points(segments, min_rest_s, max_move_m).withColumns(
        {"cell_lat": F.floor(F.col("lat") / cell_deg), "cell_lon": F.floor(F.col("lon") / cell_deg)})
    # Few of the segments are rests; they are read for the cells and for the result.
    rests = stored(rests, "rests")
    cells = rests.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("_n"))
    labels = connected_cells(cells)
    labelled = rests.join(labels, ["cell_lat", "cell_lon"])
    return (labelled.groupBy("label")
            .agg(F.count(F.lit(1)).alias("rests"),
                 F.sum(F.when(F.col("kind") == "overnight", 1).otherwise(0)).alias("overnight_rests"),
                 F.count_distinct("vehicle").alias("vehicles"),
                 F.count_distinct("cell_lat", "cell_lon").alias("cells"),
                 F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon"),
                 F.sum("rest_s").alias("rest_seconds"))
            .where(F.col("vehicles") >= min_vehicles)
            .select(F.concat_ws(":", F.col("label.cell_lat").cast("string"), F.col("label.cell_lon").cast("string"))
                    .alias("cluster_id"),
                    "center_lat", "center_lon", "rests", "overnight_rests", "vehicles", "cells", "rest_seconds"))
