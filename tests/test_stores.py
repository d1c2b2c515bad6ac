"""Writes and stores: segments written once with backups, keyed upserts, resumes and republishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetspark import schemas
from fleetspark.operators import cells as cellops
from fleetspark.operators.enrich import enrich_segments
from fleetspark.plans import analysis, jobs
from fleetspark.sources.segments import SegmentStore
from fleetspark.sources.store import CellStore, current_view
from fleetspark.sources.weather import weather_hourly_latest
from tests import golden


def test_day_written_once_then_backed_up(spark, tmp_out):
    store = SegmentStore(spark, f"{tmp_out}/segments", f"{tmp_out}/backup")
    segs = enrich_segments(golden.pings(spark))
    first = store.write_day(segs, golden.DAY)
    second = store.write_day(segs, golden.DAY)
    third = store.write_day(segs, golden.DAY)
    assert not first.backup and second.backup and third.backup
    assert len({first.path, second.path, third.path}) == 3
    assert first.rows == second.rows == len(golden.PINGS)
    assert store.scan_day(golden.DAY).count() == len(golden.PINGS)
    assert store.scan_day(dt.date(2022, 12, 30)).count() == 0
    assert store.scan_day(dt.date(2022, 12, 30)).columns == schemas.SEGMENT_COLUMNS


def test_stopped_write_is_invisible_and_resumed(spark, tmp_out):
    store = SegmentStore(spark, f"{tmp_out}/segments")
    segs = enrich_segments(golden.pings(spark))
    segs.limit(3).drop("service_date").write.parquet(f"{store.root}/service_date={golden.DAY}/attempt=stopped")
    assert store.scan_day(golden.DAY).count() == 0
    written = store.write_partitioned(segs)
    assert [w.rows for w in written] == [len(golden.PINGS)]
    assert store.write_partitioned(segs) == []
    assert store.scan_all().count() == len(golden.PINGS)


def test_restart_picks_missing_days_before_pings_are_put_in_order(spark, tmp_out, monkeypatch):
    """Choosing them again afterwards would shuffle the pings twice."""
    store = SegmentStore(spark, f"{tmp_out}/segments")
    next_day = golden.pings(spark).withColumn("service_date", F.date_add("service_date", 1))
    monkeypatch.setattr(jobs.inputs, "pings", lambda spark, data_dir: golden.pings(spark).unionByName(next_day))
    store.write_day(enrich_segments(golden.pings(spark)), golden.DAY)
    write, chosen_again = store.write_partitioned, []
    monkeypatch.setattr(store, "write_partitioned",
                        lambda segs, skip_complete=True: chosen_again.append(skip_complete) or write(segs, skip_complete))
    assert [w.service_date for w in jobs.resume_enrichment(spark, "", store)] == [golden.DAY + dt.timedelta(days=1)]
    assert jobs.resume_enrichment(spark, "", store) == [] and chosen_again == [False]
    assert store.scan_all().count() == 2 * len(golden.PINGS)


def _cells(spark, rows):
    return spark.createDataFrame(rows, "row_key string, column string, value string")


def test_upsert_replaces_only_written_cells(spark, tmp_out):
    base = spark.createDataFrame(
        [("t", "a", "stats:x", "1", dt.datetime(2024, 1, 1)), ("t", "b", "stats:x", "2", dt.datetime(2024, 1, 1)),
         ("t", "a", "stats:x", "0", dt.datetime(2023, 1, 1))], schemas.STAT_CELLS)
    store = CellStore(spark, f"{tmp_out}/cells", base=base)
    store.publish("r1", "t", "d", _cells(spark, [("a", "stats:x", "9")]), dt.datetime(2025, 1, 1))
    view = {(r.row_key, r.column): r.value for r in store.current().collect()}
    assert view == {("a", "stats:x"): "9", ("b", "stats:x"): "2"}
    store.publish("r2", "t", "d", _cells(spark, [("a", "stats:x", "9")]), dt.datetime(2025, 1, 2))
    assert {(r.row_key, r.column): r.value for r in store.current().collect()} == view


def test_partial_publication_is_finished_by_rerun(spark, tmp_out):
    segs = enrich_segments(golden.pings(spark))
    tables = analysis.day_tables(segs, weather_hourly_latest(golden.weather_obs(spark), "S1"))
    at = dt.datetime(2023, 1, 1, 9)

    full = CellStore(spark, f"{tmp_out}/full")
    analysis.publish_tables(full, tables, golden.DAY, "one", at, "src")

    broken = CellStore(spark, f"{tmp_out}/broken")
    analysis.publish_tables(broken, tables, golden.DAY, "run", at, "src", only=cellops.TABLE_ORDER[:2])
    staged = analysis.table_cells("bus_weather_stats", tables["bus_weather_stats"], golden.DAY, at, "src")
    broken.stage("bus_weather_stats", staged.limit(2), at)
    assert {r.table_name for r in broken.current().select("table_name").distinct().collect()} == \
        set(cellops.TABLE_ORDER[:2])
    pub = analysis.publish_tables(broken, tables, golden.DAY, "run", at + dt.timedelta(hours=1), "src")
    assert pub.skipped == cellops.TABLE_ORDER[:2] and pub.published == cellops.TABLE_ORDER[2:]
    rows = lambda s: sorted(map(tuple, current_view(s).collect()))
    assert rows(broken) == rows(full)


def test_cells_round_trip(spark):
    segs = enrich_segments(golden.pings(spark))
    from fleetspark.operators.stats import vehicle_stats
    veh = vehicle_stats(segs)
    cells = cellops.encode_cells(veh, cellops.TABLES["veh_stats"]).select(
        F.lit("veh_stats").alias("table_name"), "*", F.lit(dt.datetime(2024, 1, 1)).alias("written_at"))
    records = {r.row_key: r.record for r in cellops.decode_cells(cells).collect()}
    for r in veh.collect():
        rec = records["_".join(["20221231", r.line, r.vehicle, r.brigade])]
        assert rec["Lines"] == r.line and rec["Brigade"] == r.brigade and rec["Date"] == "20221231"
        for ours, q in cellops.TABLES["veh_stats"].measures.items():
            v = r[ours]
            assert (rec[q] == "None") if v is None else abs(float(rec[q]) - v) <= 1e-9 * max(1, abs(v))


def test_unknown_column_has_no_family(spark):
    import pytest
    assert cellops.family_of("TOTALDIST_KM", cellops.TABLES["veh_stats"]) == "stats"
    with pytest.raises(ValueError):
        cellops.family_of("Unknown", cellops.TABLES["veh_stats"])
    df = spark.createDataFrame([(dt.date(2024, 5, 13), "1", "v", "b", 2.0, 1.0)],
                               "service_date date, line string, vehicle string, brigade string, "
                               "total_km double, extra double")
    with pytest.raises(ValueError):
        cellops.encode_cells(df, cellops.TABLES["veh_stats"])
    assert cellops.encode_cells(df.drop("extra"), cellops.TABLES["veh_stats"]).count() == 5


def test_scheduled_run_keeps_existing_segments(spark, small_dir, tmp_out):
    from fleetspark.plans import inputs, jobs
    first = inputs.first_service_day(spark, small_dir)
    trigger = dt.datetime.combine(first + dt.timedelta(days=1), dt.time(7, 10), dt.timezone.utc)
    assert jobs.previous_local_day(trigger) == first
    run_dir = f"{tmp_out}/run"
    view1 = jobs.scheduled_previous_day_run(spark, small_dir, trigger=trigger, work=run_dir)
    n1 = view1.count()
    marks1 = jobs.DayRun(spark, small_dir, run_dir).segments.completions().count()
    view2 = jobs.scheduled_previous_day_run(spark, small_dir, trigger=trigger, work=run_dir)
    assert jobs.DayRun(spark, small_dir, run_dir).segments.completions().count() == marks1 == 1
    assert view2.count() == n1
    published = view2.where(F.col("row_key").startswith(first.strftime("%Y%m%d"))
                            & (F.col("column") == "meta:BusDataSource")).select("value").distinct().collect()
    # Keys this run wrote carry its source; keys only the earlier store had keep theirs.
    assert jobs.source_label(first) in {r.value for r in published}


def test_publication_wins_over_the_cells_of_earlier_runs(spark, small_dir, tmp_out):
    """Keys already in the store, written after the service day ended, take the new run's values."""
    from fleetspark.plans import inputs, jobs
    day = inputs.first_service_day(spark, small_dir)
    run = jobs.DayRun(spark, small_dir, f"{tmp_out}/run")
    run.ensure_segments(day)
    old = spark.createDataFrame(
        [("line_stats", f"{day:%Y%m%d}_{line}", "stats:TotalDistLine_km", "-1", dt.datetime.combine(day, dt.time(7, 20)) + dt.timedelta(days=1))
         for line in [r.line for r in run.segments.scan_day(day).select("line").distinct().collect()]], schemas.STAT_CELLS)
    run.cells.base = old
    for station in ("wx0117", "wx0117"):
        run.analyse(day, station)
    values = [r.value for r in run.cells.current().where("table_name = 'line_stats' AND column = 'stats:TotalDistLine_km'").collect()]
    assert values and "-1" not in values
    # Both runs published: nothing was taken for a rerun of the other.
    assert run.cells.commits().select("run_id").distinct().count() == 2


def test_signed_and_long_years_are_no_ping_times(spark):
    from fleetspark.functions.timefmt import parse_ping_time
    texts = ["-2024-05-13 05:00:00", "+12024-05-13 05:00:00", "2024-05-13 05:00:00"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_ping_time(F.col("t")).isNull()).collect()
    assert [r[0] for r in got] == [True, True, False]


def test_new_weather_export_replaces_the_one_before(spark, tmp_out):
    from fleetspark.sources import weather as wx
    obs = golden.weather_obs(spark)
    hourly = wx.weather_hourly_latest(obs, "S1")
    wx.publish_weather_export(hourly, f"{tmp_out}/exports", "S1")
    wx.publish_weather_export(hourly.limit(1), f"{tmp_out}/exports", "S1")
    assert wx.current_weather_export(spark, f"{tmp_out}/exports", "S1").count() == 1
