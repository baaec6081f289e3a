"""Laws of the queries whose exact output is open (a choice among rows, a fit, a text form)."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F
from zoneflow.plans import queries as q
from zoneflow.sources.readers import read_weather_obs
from zoneflow.sources.schemas import PANEL_COLUMNS


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_station_dimension_laws(spark, root):
    dim = q.station_dimension(spark, root)
    records = q.distinct_endpoints(spark, root).withColumn("lat", F.col("station_lat").try_cast("double")).withColumn(
        "lng", F.col("station_lng").try_cast("double")
    )
    assert dim.groupBy("station_id").count().filter("count > 1").count() == 0
    joined = dim.alias("d").join(records.alias("r"), "station_id")
    name_ok = joined.groupBy("station_id").agg(F.max((F.col("d.station_name") == F.col("r.station_name")).cast("int")).alias("ok"))
    assert name_ok.filter("ok = 0").count() == 0
    lat_ok = joined.groupBy("station_id").agg(F.max((F.col("d.station_lat") == F.col("lat")).cast("int")).alias("ok"))
    assert lat_ok.filter("ok = 0").count() == 0
    single = records.groupBy("station_id").count().filter("count = 1").join(records, "station_id").filter(
        F.col("lat").isNotNull() & ~F.isnan("lat") & F.col("lng").isNotNull() & ~F.isnan("lng")
    )
    exact = single.join(dim, ["station_id", "station_name"]).filter((F.col("lat") == dim["station_lat"]) & (F.col("lng") == dim["station_lng"]))
    assert exact.count() == single.count()


def test_kmeans_zone_laws(spark, root):
    stations = q.build_zones(spark, root)
    centres = q.zone_centroids(spark, root)
    n = centres.count()
    assert 0 < n <= 50
    assert sorted(r.zone_id for r in centres.collect()) == list(range(n))
    assert stations.groupBy("station_id").count().filter("count > 1").count() == 0
    assert stations.count() == q.station_dimension(spark, root).count()
    box = stations.agg(F.min("station_lat"), F.max("station_lat"), F.min("station_lng"), F.max("station_lng")).first()
    for c in centres.collect():
        assert box[0] - 1e-9 <= c.zone_lat <= box[1] + 1e-9 and box[2] - 1e-9 <= c.zone_lng <= box[3] + 1e-9


def test_build_zone_panel_laws(spark, root):
    panel = q.build_zone_panel(spark, root)
    hours = read_weather_obs(spark, root).select("dt").distinct().count()
    zones = panel.select("zone_id").distinct().count()
    assert panel.count() == zones * hours
    assert panel.filter(F.col("demand").isNull() | F.col("supply").isNull()).count() == 0
    spread = panel.groupBy("time").agg(F.countDistinct(F.coalesce(F.col("weather_main"), F.lit("<null>"))).alias("k"))
    assert spread.filter("k > 1").count() == 0
    stations = q.build_zones(spark, root).select(F.col("station_id").alias("start_station_id"))
    clean = q.clean_trip_table(spark, root)
    starts = clean.join(stations, "start_station_id").groupBy(F.col("started_at_full").alias("time")).count()
    per_time = panel.groupBy("time").agg(F.sum("demand").alias("d")).join(starts, "time", "left").fillna(0, ["count"])
    assert per_time.filter(F.col("d") != F.col("count")).count() == 0


def test_clean_trips_preview_law(spark, root):
    preview = q.clean_trips_preview(spark, root)
    rows = preview.collect()
    assert len(rows) == 20
    latest = max(r.started_at for r in rows)
    clean = q.clean_trip_table(spark, root)
    assert preview.exceptAll(clean).count() == 0
    assert clean.filter(F.col("started_at") < F.lit(latest)).count() <= 20


def test_snapshot_json_law(spark, root):
    rows = q.snapshot_json(spark, root).collect()
    panel = {r.zone_id: r for r in q.zone_snapshot(spark, root).collect()}
    assert len(rows) == len(panel) > 0
    for r in rows:
        doc = json.loads(r.json)
        assert set(doc) == set(PANEL_COLUMNS) and all(isinstance(v, str) for v in doc.values())
        assert doc["time"] == "2023-07-14T08:00:00.000-04:00"
        p = panel[r.zone_id]
        for c in ("zone_lat", "zone_lng", "temp", "visibility", "humidity"):
            assert (doc[c] == "null") if p[c] is None else float(doc[c]) == p[c]


def test_panel_csv_export_law(spark, root):
    export = q.panel_csv_export(spark, root)
    assert export.columns == PANEL_COLUMNS
    panel = q.panel_table(spark, root)
    assert export.count() == panel.count()
    pattern = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:00:00\.000-0[45]:00$")
    assert all(pattern.match(r.time) for r in export.select("time").limit(500).collect())
    back = export.select(
        F.col("zone_id").cast("int").alias("zone_id"), F.to_timestamp("time").alias("time"), F.col("temp").cast("double").alias("temp"),
        F.col("demand").cast("long").alias("demand"),
    )
    assert back.exceptAll(panel.select("zone_id", "time", "temp", "demand")).count() == 0


def test_stream_weather_hours_law(spark, root):
    out = q.stream_weather_hours(spark, root)
    obs = read_weather_obs(spark, root)
    assert out.count() == obs.select("dt").distinct().count()
    cols = ["temp", "humidity", "weather_main"]
    raw = obs.select(F.timestamp_seconds("dt").alias("time"), *cols)
    assert out.select("time", *cols).exceptAll(raw).count() == 0
