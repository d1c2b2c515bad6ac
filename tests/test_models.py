"""Models against brute-force versions on small data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetspark.operators import models
from fleetspark.operators.enrich import enrich_segments
from fleetspark.operators.weather_join import join_hourly_weather
from fleetspark.plans import inputs
from tests import golden


@pytest.fixture(scope="module")
def joined(spark, data_root):
    d = f"{data_root}/sf0.01"
    segs = enrich_segments(inputs.pings(spark, d))
    return join_hourly_weather(segs, inputs.hourly_weather(spark, d)).checkpoint(eager=True)


def test_regression_matches_numpy_least_squares(joined):
    got = {r.feature: (r.coefficient, r.n) for r in models.speed_weather_regression(joined).collect()}
    train = models.hourly_training_rows(joined).toPandas()
    x = np.column_stack([np.ones(len(train))] + [train[f].to_numpy(float) for f in models.REGRESSION_FEATURES])
    coef, *_ = np.linalg.lstsq(x, train["kmph"].to_numpy(float), rcond=None)
    for name, c in zip(["intercept", *models.REGRESSION_FEATURES], coef):
        assert got[name][1] == len(train)
        assert abs(got[name][0] - c) <= 1e-6 * max(1.0, abs(c)), name


def test_forecast_holds_up_on_a_held_out_day(spark, data_root):
    """Held-out accuracy: no worse than the network's flat mean speed (within 5%)."""
    d = f"{data_root}/sf0.1"
    segs = models.travel_segments(enrich_segments(inputs.pings(spark, d)))
    history = models.line_hour_speeds(join_hourly_weather(segs, inputs.hourly_weather(spark, d))).checkpoint(eager=True)
    days = sorted(r.date for r in history.select("date").distinct().collect())
    held_out = days[-2]
    past = history.where(F.col("date") < held_out)
    fc = models.travel_speed_forecast(past, inputs.hourly_weather(spark, d), held_out)
    truth = history.where(F.col("date") == held_out).select("line", "hour", "kmph")
    scored = fc.join(truth, ["line", "hour"]).toPandas()
    assert len(scored) > 0
    flat = past.agg(F.avg("kmph")).first()[0]
    mae_model = (scored["forecast_kmph"] - scored["kmph"]).abs().mean()
    mae_flat = (flat - scored["kmph"]).abs().mean()
    assert mae_model <= 1.05 * mae_flat


def test_rest_clusters_match_python_components(spark, small_dir):
    segs = enrich_segments(inputs.pings(spark, small_dir))
    got = {(r.rests, r.vehicles, r.cells) for r in models.rest_clusters(segs, min_vehicles=1).collect()}
    points = models.rest_points(segs).collect()
    cell = lambda p: (int(np.floor(p.lat / 0.005)), int(np.floor(p.lon / 0.005)))
    occupied = {cell(p) for p in points}
    parent = {c: c for c in occupied}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c
    for a, b in occupied:
        for da in (-1, 0, 1):
            for db in (-1, 0, 1):
                n = (a + da, b + db)
                if n in occupied:
                    ra, rb = find((a, b)), find(n)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for p in points:
        groups.setdefault(find(cell(p)), []).append(p)
    exp = {(len(v), len({p.vehicle for p in v if p.vehicle is not None}), len({cell(p) for p in v}))
           for v in groups.values()}
    assert got == exp


def test_rests_are_found_in_one_pass(spark):
    segs = enrich_segments(golden.pings(spark))
    rests = models.rest_points(segs)
    windows = [df._jdf.queryExecution().optimizedPlan().toString().count("Window [") for df in (segs, rests)]
    assert 0 < windows[1] <= windows[0]
    long_stops = segs.where("(lat != 0 OR lon != 0) AND delta_s >= 600 AND delta_m <= 50").count()
    first_fixes = segs.where("(lat != 0 OR lon != 0) AND prev_ts IS NULL AND ts IS NOT NULL").count()
    assert long_stops > 0 and first_fixes > 0
    got = rests.groupBy("kind", F.col("rest_s").isNull()).count().collect()
    assert sorted(map(tuple, got)) == [("dwell", False, long_stops), ("overnight", True, first_fixes)]
