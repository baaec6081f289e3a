"""The day-ahead forecast: what its features may know, and the job's tables."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from zoneflow.operators import features as feat
from zoneflow.plans import jobs

START = datetime(2023, 1, 2, tzinfo=timezone.utc)


def _panel(spark, days, gaps=(), label=lambda zone, hour: (hour % 24) // 6 + zone):
    rows = [(z, 40.0, -73.0, START + timedelta(hours=h), label(z, h), 0) for z in range(2) for h in range(24 * days) if h not in gaps]
    return spark.createDataFrame(rows, "zone_id int, zone_lat double, zone_lng double, time timestamp, demand long, supply long")


def test_features_match_brute_force_with_missing_hours(spark):
    label = lambda zone, hour: (hour * 7919 + zone) % 23 - 5
    gaps = {30, 31, 200, 410}
    rows = feat.net_demand(_panel(spark, 20, gaps, label)).select("zone_id", "time", "label")
    for r in feat.day_ahead_features(rows).collect():
        hour = round((r.time.replace(tzinfo=timezone.utc) - START).total_seconds() / 3600)
        old = {h: label(r.zone_id, h) for h in range(hour - 23) if h not in gaps}
        if not old:
            assert r.usual is None
            continue
        weekend = lambda h: (START + timedelta(hours=h)).weekday() >= 5
        mean = lambda hours, otherwise: fmean(v) if (v := [old[h] for h in hours if h in old]) else otherwise
        usual = mean([h for h in old if h % 24 == hour % 24 and weekend(h) == weekend(hour)], fmean(old.values()))
        expected = [
            mean([hour - 24], usual), mean([hour - 168], usual), mean(range(hour - 191, hour - 23), fmean(old.values())), usual,
            mean([h for h in range(hour - 696, hour) if h % 24 == hour % 24 and weekend(h) == weekend(hour)], usual),
            mean([h for h in old if (hour - h) % 168 == 0], usual),
        ]
        assert [r[c] for c in feat.DAY_AHEAD_COLUMNS[5:]] == pytest.approx(expected)


def test_labels_of_the_last_day_change_no_feature(spark):
    rows = feat.net_demand(_panel(spark, 15)).select("zone_id", "time", "label")
    at = F.lit(START + timedelta(days=12, hours=5))
    changed = rows.withColumn("label", F.when(F.col("time") > at - F.expr("INTERVAL 24 HOURS"), 1000).otherwise(F.col("label")).cast("long"))
    known = [feat.day_ahead_features(r).where(F.col("time") <= at).drop("label") for r in (rows, changed)]
    assert known[0].count() == 2 * (12 * 24 + 6) and known[0].exceptAll(known[1]).isEmpty()


def test_job_forecasts_the_test_hours_and_the_next_day(spark, tmp_path):
    panel, split = _panel(spark, 40), "2023-02-05T00:00:00Z"
    for _ in range(2):  # the second run replaces the first
        report = jobs.day_ahead_job(panel, f"{tmp_path}/model", f"{tmp_path}/forecasts", split, max_iter=20, max_depth=4)
    found = spark.read.parquet(f"{tmp_path}/forecasts")
    assert found.dtypes == [("zone_id", "int"), ("time", "timestamp"), ("label", "bigint"), ("prediction", "double")]
    rows = found.collect()
    assert len({(r.zone_id, r.time) for r in rows}) == len(rows) == 2 * (6 * 24 + 24)
    to_come = [r for r in rows if r.label is None]
    assert {r.time.replace(tzinfo=timezone.utc) for r in to_come} == {START + timedelta(days=40, hours=h) for h in range(24)}
    assert all(math.isfinite(r.prediction) for r in rows)
    assert report.figures["metrics"]["rmse"] < 0.7
