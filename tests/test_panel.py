"""The dense panel: counts per zone and hour, zero fill, the weather time axis."""

from __future__ import annotations

from pyspark.sql import functions as F

from zoneflow.operators import panel as pn
from zoneflow.sources.schemas import WEATHER_ATTRIBUTES


def hour(h):
    return 1_700_000_000 - 1_700_000_000 % 3600 + h * 3600


def test_small_panel(spark):
    # Zones A (1) and B (2); weather at 10:00 and 11:00.
    stations = spark.createDataFrame([("sa", 1), ("sb", 2)], "station_id string, zone_id int")
    zones = spark.createDataFrame([(1, 40.0, -74.0), (2, 41.0, -73.0)], "zone_id int, zone_lat double, zone_lng double")
    weather = spark.createDataFrame([(hour(10),), (hour(11),)], "e long").select(
        F.timestamp_seconds("e").alias("time"), *[F.lit(None).cast("double" if c not in ("weather_main", "weather_description") else "string").alias(c) for c in WEATHER_ATTRIBUTES]
    )
    trips = spark.createDataFrame(
        [("sa", hour(10), "sb", hour(11)), ("sa", hour(10), None, hour(10)), ("sb", hour(12), "sa", hour(12))],
        "start_station_id string, s long, end_station_id string, e long",
    ).select("start_station_id", F.timestamp_seconds("s").alias("started_at_full"), "end_station_id", F.timestamp_seconds("e").alias("ended_at_full"))
    demand = pn.zone_demand(pn.station_demand(trips), stations)
    supply = pn.zone_supply(pn.station_supply(trips), stations)
    counts = lambda df, name: {(r.zone_id, (r.e - hour(0)) // 3600): r[name] for r in df.withColumn("e", F.unix_seconds("time")).collect()}
    assert counts(demand, "demand") == {(1, 10): 2, (2, 12): 1}
    assert counts(supply, "supply") == {(2, 11): 1, (1, 12): 1}
    panel = pn.panel_from_trips(pn.zone_time_grid(zones, weather), trips, stations)
    got = {(r.zone_id, (r.e - hour(0)) // 3600): (r.demand, r.supply) for r in panel.withColumn("e", F.unix_seconds("time")).collect()}
    assert got == {(1, 10): (2, 0), (1, 11): (0, 0), (2, 10): (0, 0), (2, 11): (0, 1)}


def test_panel_laws_on_tables(spark, data_dir):
    from zoneflow.plans import queries as q

    root = f"{data_dir}/sf0.001"
    stations = q.grid_station_table(spark, root)
    panel = q.panel_from(spark, root, q.clean_trip_table(spark, root), stations)
    zones = stations.select("zone_id").distinct().count()
    hours = q.read_weather_obs(spark, root).select("dt").distinct().count()
    assert panel.count() == zones * hours
    assert panel.groupBy("zone_id", "time").count().filter("count > 1").count() == 0
    assert panel.filter(F.col("demand").isNull() | F.col("supply").isNull()).count() == 0
    clean = q.clean_trip_table(spark, root)
    weather_hours = panel.select("time").distinct()
    known = clean.join(stations.select(F.col("station_id").alias("start_station_id")), "start_station_id")
    expected = known.join(weather_hours.withColumnRenamed("time", "started_at_full"), "started_at_full").count()
    assert panel.agg(F.sum("demand")).first()[0] == expected
