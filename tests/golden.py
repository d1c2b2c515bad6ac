"""A small hand-made service day with known results (all rows invented for the tests).

Eleven pings of four vehicles on 2022-12-31, three hours of weather and the
expected segments and statistics, worked out by hand from the definitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from fleetspark import schemas

DAY = dt.date(2022, 12, 31)
POLLED = dt.datetime(2022, 12, 31, 23, 0)

# line, vehicle, brigade, time, lat, lon, batch_id
PINGS = [
    ("175", "1000", "1", "2022-12-31 09:59:00", 52.200, 21.00, 1),
    ("175", "1000", "1", "2022-12-31 10:00:00", 52.205, 21.00, 2),
    ("175", "1000", "1", "2022-12-31 10:00:00", 52.205, 21.00, 3),
    ("175", "1000", "1", "2022-12-31 10:02:00", 52.205, 21.01, 4),
    ("180", "1000", "2", "2022-12-31 11:00:00", 52.215, 21.01, 5),
    ("175", "2000", "2", "2022-12-31 10:00:00", 52.250, 21.00, 6),
    ("175", "2000", "2", "2022-12-31 10:10:00", 52.250, 21.00, 7),
    ("175", "3000", "3", "2022-12-31 10:00:00", 52.230, 21.02, 8),
    ("175", "3000", "3", "2022-12-31 10:05:00", 52.240, 21.03, 9),
    ("175", "3000", "3", "2022-12-31 12:00:00", 52.260, 21.03, 10),
    ("N01", "4000", "01", "2022-12-31 09:30:00", 52.100, 20.90, 11),
]

# batch_id -> (delta_s, delta_m, speed_mps)
SEGMENTS = {
    1: (None, None, None), 2: (60, 555.974633, 9.266244), 3: (0, 0.0, None), 4: (120, 681.444873, 5.678707),
    5: (3480, 1111.949266, 0.319526), 6: (None, None, None), 7: (600, 0.0, 0.0), 8: (None, None, None),
    9: (300, 1303.906187, 4.346354), 10: (6900, 2223.898533, 0.322304), 11: (None, None, None),
}

# hour -> (prcp, coco, wind_speed)
WEATHER = {9: (0.0, 2.0, 10.0), 10: (0.4, 7.0, 25.0), 11: (None, None, 45.0)}

VEHICLE_STATS = {
    ("175", "1000", "1"): (1.237420, 0.050000, 24.748390),
    ("175", "2000", "2"): (0.0, 0.166667, 0.0),
    ("175", "3000", "3"): (3.527805, 2.000000, 1.763902),
    ("180", "1000", "2"): (1.111949, 0.966667, 1.150292),
    ("N01", "4000", "01"): (None, None, None),
}
LINE_STATS = {
    "175": (4.765224, 2.216667, 13.256146),
    "180": (1.111949, 0.966667, 1.150292),
    "N01": (None, None, None),
}
# (line, vehicle, brigade, coco, rain, wind) -> (total_km, total_h, avg_kmph)
WEATHER_STATS = {
    ("175", "1000", "1", 2.0, 0, "calm"): (None, None, None),
    ("175", "1000", "1", 7.0, 1, "moderate"): (1.237420, 0.050000, 24.748390),
    ("175", "2000", "2", 7.0, 1, "moderate"): (0.0, 0.166667, 0.0),
    ("175", "3000", "3", 7.0, 1, "moderate"): (1.303906, 0.083333, 15.646874),
    ("180", "1000", "2", None, 0, "strong"): (1.111949, 0.966667, 1.150292),
    ("N01", "4000", "01", 2.0, 0, "calm"): (None, None, None),
}
LINE_RAIN = {
    ("175", 0): (None, None, None, None),
    ("175", 1): (2.541326, 0.847109, 0.100000, 20.197632),
    ("180", 0): (1.111949, 1.111949, 0.966667, 1.150292),
    ("N01", 0): (None, None, None, None),
}


def pings(spark: SparkSession):
    rows = [(b, POLLED, DAY, line, veh, brig, t, lat, lon) for line, veh, brig, t, lat, lon, b in PINGS]
    return spark.createDataFrame(rows, schemas.PINGS)


def weather_obs(spark: SparkSession, station: str = "S1"):
    fetched = dt.datetime(2023, 1, 1, 6, 0)
    rows = []
    for hour, (prcp, coco, wind) in WEATHER.items():
        values = {m: None for m in schemas.WEATHER_MEASURES}
        values.update(prcp=prcp, coco=coco, wind_speed=wind)
        rows.append((station, dt.datetime(2022, 12, 31, hour), fetched, *[values[m] for m in schemas.WEATHER_MEASURES]))
    return spark.createDataFrame(rows, schemas.WEATHER_OBS)
