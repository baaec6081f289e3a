"""Features: lags, rolling frames and differences against hand-worked and pandas values."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from zoneflow.operators import features as feat


def series(spark, labels_by_zone):
    rows = [(z, i * 3600, int(v)) for z, labels in labels_by_zone.items() for i, v in enumerate(labels)]
    return spark.createDataFrame(rows, "zone_id int, e long, label long").select(
        "zone_id", F.timestamp_seconds("e").alias("time"), "label"
    )


def test_worked_example(spark):
    df = series(spark, {1: [2, -1, 5, 0, -3]})
    out = feat.first_difference(feat.rolling_max(feat.rolling_mean(feat.lag_features(df), 3), 24)).orderBy("time").collect()
    assert [r.lag_1 for r in out] == [None, 2, -1, 5, 0]
    assert [r.delta_1h for r in out] == [None, -3, 6, -5, -3]
    assert [r.rolling_24h_max for r in out] == [2, 2, 5, 5, 5]
    assert [round(r.rolling_3h_mean, 9) for r in out] == [2.0, 0.5, 2.0, round(4 / 3, 9), round(2 / 3, 9)]


def test_against_pandas(spark):
    rng = random.Random(3)
    data = {z: [rng.randint(-5, 5) for _ in range(rng.randint(1, 300))] for z in range(4)}
    df = series(spark, data).repartition(5)
    out = feat.first_difference(feat.rolling_max(feat.rolling_mean(feat.lag_features(df), 3), 24)).toPandas()
    for z, labels in data.items():
        got = out[out.zone_id == z].sort_values("time")
        s = pd.Series(labels, dtype="float64")
        for n in (1, 24, 168):
            assert got[f"lag_{n}"].astype("float64").fillna(-999).tolist() == s.shift(n).fillna(-999).tolist()
        assert [round(x, 9) for x in got["rolling_3h_mean"]] == [round(x, 9) for x in s.rolling(3, min_periods=1).mean()]
        assert got["rolling_24h_max"].tolist() == s.rolling(24, min_periods=1).max().astype(int).tolist()
        assert got["delta_1h"].astype("float64").fillna(-999).tolist() == s.diff().fillna(-999).tolist()


def panel_rows(spark, counts_by_zone):
    rows = []
    for z, n in counts_by_zone.items():
        for i in range(n):
            rows.append((z, float(z), float(-z), 1_672_531_200 + i * 3600, i % 3, i % 2))
    return spark.createDataFrame(rows, "zone_id int, zone_lat double, zone_lng double, e long, demand long, supply long").select(
        "zone_id", "zone_lat", "zone_lng", F.timestamp_seconds("e").alias("time"), "demand", "supply"
    )


def test_build_features_warm_up(spark):
    out = feat.build_features(panel_rows(spark, {1: 168, 2: 170}))
    got = {r.zone_id: r.n for r in out.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {2: 2}


def test_causal_features_ignore_own_label(spark):
    changed_at = 1_672_531_200 + 190 * 3600
    base = panel_rows(spark, {1: 200})
    changed = base.withColumn(
        "demand", F.when(F.unix_seconds("time") == changed_at, 99).otherwise(F.col("demand"))
    )
    cols = ["lag_1", "lag_24", "lag_168", "rolling_3h_mean", "rolling_24h_max", "delta_1h"]

    def upto(df):
        out = feat.build_features(df, causal=True).filter(F.unix_seconds("time") <= changed_at)
        return {r.time: [r[c] for c in cols] for r in out.collect()}

    before, after = upto(base), upto(changed)
    assert before and before == after
    # Without the shift, the row's own label reaches its rolling features.
    plain = feat.build_features(changed).filter(F.unix_seconds("time") == changed_at).first()
    assert plain.rolling_24h_max == 99


def test_weather_encoding(spark):
    df = spark.createDataFrame([("Rain",), ("Rain",), ("Clear",), ("Snow",), (None,), ("rain",)], "weather_main string")
    got = {r.weather_main: r.weather_main_index for r in feat.encode_weather(df).collect()}
    assert got == {"Clear": 0, "Rain": 1, "Snow": 2, "rain": 3, None: None}


def test_split_at_boundary(spark):
    df = spark.createDataFrame([(1696118399,), (1696118400,)], "e long").select(F.timestamp_seconds("e").alias("time"))
    assert [r.split for r in feat.time_split(df).orderBy("time").collect()] == ["train", "test"]
