"""Serving and exploration: snapshots, colour scale, runs, colours, JSON rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from zoneflow.operators import exploration as ex
from zoneflow.operators import serving as sv
from zoneflow.sources.schemas import PANEL_COLUMNS


def small_panel(spark):
    rows = []
    for z in (1, 2, 3):
        for h in range(3):
            rows.append((z, 40.0 + z, -74.0, 1689336000 + h * 3600, 20.5, None, 20.0, 80.0, 1.5, 180.0, None, None, None, 100.0, "Rain" if h < 2 else None, "light rain", z * h, 3 - h))
    schema = ("zone_id int, zone_lat double, zone_lng double, e long, temp double, visibility double, feels_like double, humidity double, "
              "wind_speed double, wind_deg double, wind_gust double, rain_1h double, snow_1h double, clouds_all double, "
              "weather_main string, weather_description string, demand long, supply long")
    df = spark.createDataFrame(rows, schema).withColumn("time", F.timestamp_seconds("e"))
    return df.select(*PANEL_COLUMNS)


def test_snapshot_exact_instant(spark):
    p = small_panel(spark)
    assert sv.zone_snapshot(p, "2023-07-14T08:00:00-04:00").count() == 3
    assert sv.zone_snapshot(p, "2023-07-14T08:30:00-04:00").count() == 0


def test_imbalance_score_example(spark):
    df = spark.createDataFrame([(1, 0, 5), (2, 0, 0), (3, 15, 0)], "zone_id int, supply long, demand long").withColumn("time", F.timestamp_seconds(F.lit(0)))
    got = {r.zone_id: r.score for r in sv.imbalance_score(df).collect()}
    assert got == {1: 0.25, 2: 0.5, 3: 0.875}


def test_weather_runs_example(spark):
    rows = [(0, "Rain"), (1, "Rain"), (3, "Rain"), (4, "Clear"), (5, "Rain"), (6, None), (7, None)]
    df = spark.createDataFrame([(1, h * 3600, w) for h, w in rows], "zone_id int, e long, weather_main string").withColumn("time", F.timestamp_seconds("e"))
    runs = ex.weather_run_colors(ex.weather_runs(df)).orderBy("start_time").collect()
    got = [(r.weather_main, int(r.start_time.timestamp()) // 3600, int(r.end_time.timestamp()) // 3600, r.color) for r in runs]
    assert [(w, e - s) for w, s, e, _ in got] == [("Rain", 4), ("Clear", 1), ("Rain", 1), (None, 1), (None, 1)]
    assert [c for *_, c in got] == ["dodgerblue", "gold", "dodgerblue", "white", "white"]


def test_snapshot_json_strings(spark):
    snap = sv.zone_snapshot(small_panel(spark), "2023-07-14T08:00:00-04:00")
    rows = {r.zone_id: json.loads(r.json) for r in sv.snapshot_json(snap).collect()}
    doc = rows[2]
    assert set(doc) == set(PANEL_COLUMNS)
    assert all(isinstance(v, str) for v in doc.values())
    assert doc["time"] == "2023-07-14T08:00:00.000-04:00"
    assert doc["visibility"] == "null" and float(doc["temp"]) == 20.5 and doc["demand"] == "0"


def test_requests_answered_per_lookup(spark):
    p = small_panel(spark)
    req = spark.createDataFrame([(1, "2023-07-14T08:00:00-04:00"), (2, "2023-07-14T12:00:00Z"), (3, "2023-07-14T08:30:00-04:00"), (4, None)], "lookup_id long, s string")
    req = req.select("lookup_id", F.to_timestamp("s").alias("instant"))
    out = sv.snapshots_for_requests(req, p, salt_buckets=4)
    got = sorted((r.lookup_id, r.zone_id) for r in out.collect())
    assert got == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3)]
