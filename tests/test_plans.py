"""Physical plans: pushed filters, pruned columns, broadcast weather, no Python in the hot path."""

from __future__ import annotations

import datetime as dt

from fleetspark.operators.enrich import enrich_segments
from fleetspark.plans import analysis, daily, inputs
from fleetspark.sources.pings import scan_ping_day, table_paths


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_scan_pushes_the_day_filter(spark, small_dir):
    plan = _plan(scan_ping_day(spark, table_paths(small_dir), dt.date(2024, 5, 13)))
    assert "PushedFilters: [IsNotNull(service_date), EqualTo(service_date" in plan


def test_enrichment_has_no_python_and_prunes_columns(spark, small_dir):
    plan = _plan(enrich_segments(inputs.pings(spark, small_dir)).select("vehicle", "delta_m"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" in plan


def test_weather_join_is_broadcast(spark, small_dir):
    plan = _plan(daily.join_hourly_weather(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan.split("BroadcastHashJoin")[0] or "BroadcastHashJoin" in plan


def test_key_prefix_reaches_the_scan(spark, small_dir):
    from fleetspark.operators import cells as cellops
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    scanned = cellops.scan_key_prefix(inputs.stat_cells(spark, small_dir), "veh_stats", "20240513_1")
    plan = _plan(scanned)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "StringStartsWith(row_key,20240513_1)" in plan
    assert "EqualTo(table_name,veh_stats)" in plan


def test_cluster_settings_scale_with_input():
    from fleetspark.session import TARGET_PARTITION_BYTES, cluster_conf
    small = cluster_conf(10 * 1024 ** 2, cores=8)
    big = cluster_conf(100 * 1024 ** 4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // TARGET_PARTITION_BYTES
    assert big["spark.sql.files.maxPartitionBytes"] == str(TARGET_PARTITION_BYTES)


def test_segments_meet_the_weather_once_for_all_tables(spark, small_dir):
    """The tables are rolled up from stored sums: none of them reads pings or joins again."""
    tables = analysis.day_tables(inputs.segments(spark, small_dir), inputs.hourly_weather(spark, small_dir))
    for table in tables.values():
        plan = _plan(table)
        assert "Scan ExistingRDD" in plan and "Join" not in plan and "FileScan" not in plan
