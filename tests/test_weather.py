"""Weather cleaning: one row per hour, the bucketed forward fill, legacy times."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from zoneflow.operators import weather as wx
from zoneflow.sources.schemas import WEATHER_SCHEMA


def obs_rows(spark, rows):
    """Observations with only dt, visibility, weather_id and weather_main set."""
    names = [f.name for f in WEATHER_SCHEMA.fields]
    full = []
    for dt, vis, wid, main in rows:
        r = {n: None for n in names}
        r.update(dt=dt, visibility=vis, weather_id=wid, weather_main=main, dt_iso=str(dt))
        full.append(tuple(r[n] for n in names))
    return spark.createDataFrame(full, WEATHER_SCHEMA)


def test_dedupe_keeps_smallest_code_whole_row(spark):
    df = obs_rows(spark, [(3600, 9000.0, 804, "Clouds"), (3600, 100.0, 500, "Rain"), (3600, 100.0, 500, "Rain"), (7200, None, 800, "Clear")])
    got = {r.dt: (r.weather_id, r.weather_main, r.visibility) for r in wx.dedupe_weather(df).collect()}
    assert got == {3600: (500, "Rain", 100.0), 7200: (800, "Clear", None)}


def test_dedupe_order_does_not_matter(spark):
    a = obs_rows(spark, [(3600, 1.0, 500, "Rain"), (3600, 2.0, 500, "Rain")])
    b = obs_rows(spark, [(3600, 2.0, 500, "Rain"), (3600, 1.0, 500, "Rain")]).repartition(3)
    assert wx.dedupe_weather(a).collect() == wx.dedupe_weather(b).collect()


def test_forward_fill_across_an_empty_bucket(spark):
    week = wx.FILL_BUCKET_SECONDS
    values = [(0, None), (3600, 9000.0), (7200, None), (week + 10, None), (2 * week + 3600, None), (2 * week + 7200, 4000.0)]
    df = spark.createDataFrame(values, "e long, visibility double").select(
        F.timestamp_seconds("e").alias("time"), "visibility"
    )
    got = [r.visibility for r in wx.forward_fill(df).orderBy("time").collect()]
    assert got == [None, 9000.0, 9000.0, 9000.0, 9000.0, 4000.0]


def test_forward_fill_equals_single_pass(spark):
    rng = random.Random(7)
    t, rows = 0, []
    for _ in range(3000):
        t += rng.choice([3600, 3600, 7200, 40 * 3600])
        rows.append((t, None if rng.random() < 0.6 else float(rng.randint(0, 10000))))
    expected, last = [], None
    for _, v in rows:
        last = v if v is not None else last
        expected.append(last)
    df = spark.createDataFrame(rows, "e long, visibility double").select(
        F.timestamp_seconds("e").alias("time"), "visibility"
    ).repartition(7)
    got = [r.visibility for r in wx.forward_fill(df, bucket_seconds=86400).orderBy("time").collect()]
    assert got == expected


def test_clean_weather_one_row_per_dt(spark):
    df = obs_rows(spark, [(3600, None, 801, "Clouds"), (3600, None, 500, "Rain"), (7200, 5.0, 800, "Clear"), (10800, None, 800, "Clear")])
    rows = wx.clean_weather(df).orderBy("time").collect()
    assert [(r.weather_main, r.visibility) for r in rows] == [("Rain", None), ("Clear", 5.0), ("Clear", 5.0)]


def test_legacy_times_collide(spark):
    df = obs_rows(spark, [(1699160400, 1.0, 800, "Clear"), (1699164000, 2.0, 500, "Rain")])
    rows = wx.clean_weather(df, legacy_shift=True).collect()
    assert len(rows) == 1 and rows[0].weather_main == "Rain"
