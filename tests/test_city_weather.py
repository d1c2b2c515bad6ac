"""The city's weather series from several stations, on rows made up here."""

from __future__ import annotations

import datetime as dt

from fleetspark.plans.weather import city_weather_hours

OBSERVED = ("station string, obs_ts timestamp_ntz, fetched_at timestamp, temp double, dew_point double, rel_humidity double, prcp double, "
            "snow double, wind_dir double, wind_speed double, wind_gust double, pressure double, sunshine_min double, coco double")
NAN = float("nan")


def row(station, obs_ts, fetched, temp, prcp):
    return (station, obs_ts, dt.datetime(2024, 1, fetched), temp, None, None, prcp, None, None, 5.0, None, None, None, None)


def test_each_value_comes_from_the_first_station_that_has_it(spark, tmp_path):
    old, new, alone = dt.datetime(2023, 12, 31, 23), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 1)
    rows = [row("a", old, 2, 1.0, 0.5), row("a", old, 3, 2.0, None), row("b", old, 2, 9.0, 0.7),  # an older export fills no gap
            row("a", new, 2, NAN, NAN), row("b", new, 2, None, 0.2), row("c", new, 2, 4.0, 0.3), row("c", new, 2, 4.0, 0.3),
            row("c", alone, 2, None, None)]
    data, exports = str(tmp_path / "data"), str(tmp_path / "exports")
    write = lambda some: spark.createDataFrame(some, OBSERVED).write.mode("overwrite").parquet(f"{data}/weather_obs.parquet")
    read = lambda *args: sorted((str(r.date), r.hour, r.station, r.prcp, r.temp) for r in city_weather_hours(spark, data, *args).collect())
    write(rows)
    assert read(None, exports) == [("2023-12-31", 23, "a", 0.7, 2.0), ("2024-01-01", 0, "a", 0.2, 4.0), ("2024-01-01", 1, "c", None, None)]
    assert read(["c", "b"]) == [("2023-12-31", 23, "b", 0.7, 9.0), ("2024-01-01", 0, "c", 0.3, 4.0), ("2024-01-01", 1, "c", None, None)]
    # A later run replaces the exports of its years.
    write(rows[-1:])
    assert read(None, exports) == [("2024-01-01", 1, "c", None, None)]
    write([])
    assert read() == []
