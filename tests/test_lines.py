"""Bunched buses, latest weather, period speeds and the audit against plain Python, on rows made up here."""

from __future__ import annotations

import datetime as dt
import glob
import math
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from fleetspark import schemas
from fleetspark.operators import areas, audit, bunching, detours, speed_sketches
from fleetspark.operators.weather_join import join_latest_weather

DAY = dt.date(2024, 5, 13)
START = dt.datetime(2024, 5, 13, 8)
SEGMENTS = "service_date date, line string, vehicle string, ts timestamp, lat double, lon double, speed_mps double"


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    return 6371000 * math.hypot((lon2 - lon1) * math.cos((lat1 + lat2) / 2), lat2 - lat1)


def expected_bunching(rows, radius, minutes):
    last = {}
    for day, line, vehicle, ts, lat, lon, speed in rows:
        if line is not None and vehicle is not None and speed is not None and 1 <= speed <= 33.3:
            key = day, line, int(ts.timestamp() // 60), vehicle
            last[key] = max(last.get(key, (ts, lat, lon)), (ts, lat, lon))
    others, found = defaultdict(set), defaultdict(lambda: [0, 0])
    for day, line, minute, vehicle in last:
        others[day, line, minute].add(vehicle)
    close = lambda line, minute, a, b: all((*line, minute, v) in last for v in (a, b)) and metres(
        last[*line, minute, a][1:], last[*line, minute, b][1:]) < radius
    for *line, minute, vehicle in last:
        found[tuple(line)][0] += 1
        found[tuple(line)][1] += any(all(close(line, minute - k, vehicle, other) for k in range(minutes))
                                     for other in others[*line, minute] - {vehicle})
    return {line: tuple(counts) for line, counts in found.items()}


@pytest.mark.parametrize("centre", [(52.2, 21.0), (0.0, 0.0), (-33.9, 179.99), (89.95, 10.0)])
def test_bunching_matches_all_pairs(spark, centre):
    rnd, rows = random.Random(7), []
    for line in ("1", "1 ", None):
        for v in range(7):
            lat, lon = centre[0] + rnd.uniform(-0.004, 0.004), centre[1] + rnd.uniform(-0.006, 0.006)
            for k in range(90):
                lat, lon = lat + rnd.gauss(0, 0.0004), lon + rnd.gauss(0, 0.0006)
                rows.append((DAY, line, f"v{v}" if v else None, START + dt.timedelta(seconds=20 * k + rnd.randrange(3)),
                             lat, lon, rnd.choice([5.0, 33.3, 1.0, 0.5, None])))
    rows += rows[:5]
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    got = bunching.line_bunching(spark.createDataFrame(rows, SEGMENTS), 300.0, 3).collect()
    want = expected_bunching(rows, 300.0, 3)
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == want and all(r[4] == r[3] / r[2] for r in got)
    assert any(bunched for _, bunched in want.values())


def test_partners_across_a_cell_border_are_found(spark):
    """Positions a few metres on either side of a border between grid rows and between cells."""
    height = math.degrees(300 / 6371000) * (1 + 1e-9)
    lat = 19350 * height
    rows = [(DAY, "1", v, START + dt.timedelta(minutes=k), lat + side * 0.00001, 21.0 + side * 0.001, 5.0)
            for k in range(3) for v, side in (("a", -1), ("b", 1))]
    minutes = bunching.vehicle_minutes(spark.createDataFrame(rows, SEGMENTS))
    assert [(r.one, r.two) for r in bunching.close_pairs(minutes, 300.0).collect()] == [("a", "b")] * 3


def test_latest_weather_matches_brute_force(spark):
    rnd = random.Random(2)
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    # Hours are missing, some observations lie between them, and one time has two.
    seen = [(at(m), float(k)) for k, m in enumerate([0, 60, 60, 75, 240, 420, 421, 1500])] + [(None, 9.0), (at(75), None)]
    rows = [(k, at(rnd.randrange(-100, 1800))) for k in range(400)] + [(900, at(60)), (901, at(59)), (902, None), (903, at(255))]
    got = join_latest_weather(spark.createDataFrame(rows, "id int, ts timestamp"),
                              spark.createDataFrame(seen, "obs_ts timestamp, prcp double"), max_age_s=3 * 3600)
    want = {}
    for k, ts in rows:
        known = [(t, v is not None, v) for t, v in seen if t and ts and dt.timedelta() <= ts - t <= dt.timedelta(hours=3)]
        if known:
            want[k] = max(known)[0], max(known)[2]
    assert {r.id: (r.weather.obs_ts, r.weather.prcp) for r in got.collect()} == want


def test_period_speeds_keep_their_bounds(spark):
    rnd, rows = random.Random(4), []
    for day in range(6):
        for _ in range(4000):
            line = rnd.choice(["1", "1", "2"])
            rows.append((DAY + dt.timedelta(days=day), line, f"v{rnd.randrange(300)}", START, 0.0, 0.0,
                         rnd.choice([5.0, rnd.expovariate(0.1), rnd.uniform(day, 20)])))
    rows.append((DAY, "3", None, START, 0.0, 0.0, 7.0))
    summaries = speed_sketches.daily_speed_summaries(spark.createDataFrame(rows, SEGMENTS))
    first, last = DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=3)
    for span, limits in ((rows, ()), ([r for r in rows if first <= r[0] <= last], (first, last))):
        got = {r["line"]: r for r in speed_sketches.line_period_speeds(summaries, *limits).collect()}
        assert set(got) == {r[1] for r in span}
        for line, r in got.items():
            own = [x for x in span if x[1] == line]
            speeds, n = sorted(x[6] for x in own), len(own)
            assert (r["days"], r["segments"]) == (len({x[0] for x in own}), n)
            for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
                below, upto = sum(s < r[name] for s in speeds), sum(s <= r[name] for s in speeds)
                assert r[name] in speeds and below + 1 <= p * n + 0.01 * n + 1 and upto >= p * n - 0.01 * n - 1
            vehicles = len({x[2] for x in own if x[2]})
            assert abs(r["vehicles"] - vehicles) <= max(1, 0.05 * vehicles)


def test_audit_tells_stale_missing_and_left_over_apart(spark):
    cell = "table_name string, row_key string, column string, value string, written_at timestamp"
    old, new = START, START + dt.timedelta(days=1)
    cells = spark.createDataFrame([
        ("t", "20240513_1", "stats:Km", "5.0", old), ("t", "20240513_1", "stats:Km", "7.0", new),
        ("t", "20240513_2", "stats:Km", "7.0", new), ("t", "20240513_2", "stats:Km", "5.0", old),
        ("t", "20240513_3", "stats:Km", "None", new), ("t", "20240513_4", "stats:Km", "None", new),
        ("t", "20240513_5", "stats:Km", "2.0", new), ("t", "20240513_1", "id:Lines", "1", new),
        ("t", "20240514_1", "stats:Km", "1.0", new), ("t", "202405131", "stats:Km", "1.0", new)], cell)
    computed = spark.createDataFrame([
        ("t", "20240513_1", "Km", 7.000001), ("t", "20240513_2", "Km", 7.1), ("t", "20240513_2", "Km", None),
        ("t", "20240513_3", "Km", 0.0), ("t", "20240513_4", "Km", None), ("t", "20240513_6", "Km", None)],
        "table_name string, row_key string, measure string, value double")
    compared = audit.compare_measures(audit.published_measures(cells, [DAY]), computed)
    assert {r.row_key[9:]: (r.stored, r.computed, r.status) for r in compared.collect()} == {
        "1": (7.0, 7.000001, "same"), "2": (7.0, 7.1, "changed"), "3": (None, 0.0, "changed"), "4": (None, None, "same"),
        "5": (2.0, None, "orphan"), "6": (None, None, "unpublished")}
    assert {(r["day"], r["status"]): r["count"] for r in audit.status_counts(compared).collect()} == {
        ("20240513", "same"): 2, ("20240513", "changed"): 2, ("20240513", "orphan"): 1, ("20240513", "unpublished"): 1}


def test_detours_are_found_and_normal_days_are_clean(spark):
    """Twenty trips along one street; one of them goes round by the north and one never comes back."""
    rows = []
    for trip in range(20):
        for k in range(40):
            lat = 52.2
            if trip == 4 and 10 <= k < 20 or trip == 9 and k >= 30:
                lat += 0.02
            rows.append((DAY, "7", f"v{trip}", "1", START + dt.timedelta(minutes=k), lat, 21.0 + 0.004 * k, START, 1))
    celled = detours.with_cells(spark.createDataFrame(
        rows, "service_date date, line string, vehicle string, brigade string, ts timestamp, lat double, lon double, "
              "polled_at timestamp, batch_id long"))
    found = detours.detours(celled, detours.usual_paths(celled)).collect()
    at = lambda k: START + dt.timedelta(minutes=k)
    assert [(r.vehicle, r.left_ts, r.left_lat, r.back_ts, r.cells) for r in found] == [("v4", at(9), 52.2, at(20), 8)]


def test_a_box_query_skips_most_of_the_files(spark, tmp_out):
    """Row groups cover small areas, so only a few of them can hold positions of the box."""
    rnd = random.Random(1)
    rows = [(DAY, "1", f"v{k % 40}", START + dt.timedelta(seconds=k), rnd.uniform(52, 52.4), rnd.uniform(20.8, 21.2), 5.0)
            for k in range(20_000)]
    areas.write_by_position(spark.createDataFrame(rows, SEGMENTS).repartition(8), f"{tmp_out}/placed", row_group_bytes=16_384)
    groups = hits = 0
    for file in glob.glob(f"{tmp_out}/placed/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        for g in range(meta.num_row_groups):
            stats = {c["path_in_schema"]: c["statistics"] for c in meta.row_group(g).to_dict()["columns"]}
            groups += 1
            hits += all(stats[c]["min"] <= high and stats[c]["max"] >= low
                        for c, low, high in (("lat", 52.225, 52.235), ("lon", 21.0, 21.02)))
    assert groups >= 8 and hits <= groups / 4
    plan = areas.area_passages(
        areas.placed_segments(spark.createDataFrame([], schemas.PINGS)), (52.2, 52.3), (21.0, 21.1))
    assert plan.columns == ["service_date", "vehicle", "line", "enter_ts", "leave_ts", "km", "kmph"]


def test_repeated_reports_leave_placed_segments_as_they_are(spark):
    """They are found by the ping before them, not by grouping and shuffling all pings once more."""
    clock = lambda k: f"{START + dt.timedelta(minutes=k):%Y-%m-%d %H:%M:%S}"
    once = [(k, START, DAY, None if k % 3 else "7", "v", "1", clock(20 * (k // 2)), 52.2, 21.0 + k / 1000) for k in range(12)]
    again = [(k + 100, START + dt.timedelta(hours=1), *row[2:]) for k, row in enumerate(once)]
    single, repeated = (areas.placed_segments(spark.createDataFrame(rows, schemas.PINGS)) for rows in (once, once + again + again))
    assert len(single.collect()) == 12 and sorted(map(str, repeated.collect())) == sorted(map(str, single.collect()))
    assert "Aggregate" not in repeated._jdf.queryExecution().executedPlan().toString()
