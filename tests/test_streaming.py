"""Streaming jobs: several batches, restarts, late rows and the idempotent keyed table."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from zoneflow.operators import panel as pn
from zoneflow.operators import trips as tr
from zoneflow.sources.schemas import RAW_TRIP_SCHEMA, WEATHER_SCHEMA
from zoneflow.streaming import jobs as sj
from zoneflow.streaming.tables import KeyedTable


def trip(ride_id, start, end, s_id="A", e_id="B"):
    return (ride_id, "classic_bike", start, end, "A St", s_id, "B St", e_id, "40.7", "-73.9", "40.8", "-73.95", "member")


def land(spark, folder, batches, schema):
    """Write each batch of rows as its own Parquet file, one after another."""
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_clean_trips_stream_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src = f"{base}/in"
    land(spark, src, [[trip("a", "2023-05-01 10:00:00", "2023-05-01 10:20:00")],
                      [trip("b", "2023-05-01 11:00:00", "2023-05-01 10:00:00"), trip("a", "2023-05-01 10:00:00", "2023-05-01 10:20:00")]], RAW_TRIP_SCHEMA)
    source = sj.StreamSource(src, max_files_per_trigger=1)
    sj.stream_clean_trips(spark, source, f"{base}/out", f"{base}/ck")
    sj.stream_clean_trips(spark, source, f"{base}/out", f"{base}/ck")
    assert sorted(r.ride_id for r in spark.read.parquet(f"{base}/out").collect()) == ["a", "a"]
    # A late record for an earlier hour arrives after the restart.
    land(spark, src, [[trip("c", "2022-12-31 23:10:00", "2022-12-31 23:30:00")]], RAW_TRIP_SCHEMA)
    sj.stream_clean_trips(spark, source, f"{base}/out", f"{base}/ck")
    assert sorted(r.ride_id for r in spark.read.parquet(f"{base}/out").collect()) == ["a", "a", "c"]


def test_running_station_hour_counts_with_late_rows(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src = f"{base}/in"
    land(spark, src, [[trip("a", "2023-05-01 10:00:00", "2023-05-01 10:20:00")],
                      [trip("b", "2023-05-01 12:00:00", "2023-05-01 12:20:00")],
                      [trip("c", "2023-05-01 10:30:00", "2023-05-01 10:40:00")]], RAW_TRIP_SCHEMA)
    source = sj.StreamSource(src, max_files_per_trigger=1)
    table = sj.stream_station_hour_demand(spark, source, f"{base}/counts", f"{base}/ck")
    sj.stream_station_hour_demand(spark, source, f"{base}/counts", f"{base}/ck")
    got = sorted((r.started_at_full.hour, r.station_demand) for r in table.read().collect())
    assert got == [(14, 2), (16, 1)]
    assert table.applied().count() == 3


def test_zone_hour_counts_stream(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src = f"{base}/in"
    land(spark, src, [[trip("a", "2023-05-01 10:00:00", "2023-05-01 11:20:00")],
                      [trip("b", "2023-05-01 11:05:00", "2023-05-01 11:10:00", s_id="B", e_id=None)]], RAW_TRIP_SCHEMA)
    stations = spark.createDataFrame([("A", 1), ("B", 2)], "station_id string, zone_id int")
    table = sj.stream_zone_hour_counts(spark, sj.StreamSource(src, max_files_per_trigger=1), stations, f"{base}/c", f"{base}/ck")
    got = sorted((r.zone_id, r.time.hour, r.demand, r.supply) for r in table.read().collect())
    assert got == [(1, 14, 1, 0), (2, 15, 1, 1)]


def test_panel_refresh_equals_a_rebuild_after_every_batch(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="stream-")
    stations = spark.createDataFrame([("A", 1), ("B", 2)], "station_id string, zone_id int")
    zones = stations.selectExpr("zone_id", "40.7D AS zone_lat", "-73.9D AS zone_lng")
    hours = "sequence(TIMESTAMP '2023-05-01 12:00:00Z', TIMESTAMP '2023-05-01 18:00:00Z', INTERVAL 1 HOUR)"
    weather = spark.sql(f"SELECT explode(concat({hours}, array(TIMESTAMP '2023-01-01 00:00:00Z'))) AS time, 'Clear' AS weather_main")
    grid = pn.zone_time_grid(zones, weather)
    batches = [
        [trip("a", "2023-05-01 10:00:00", "2023-05-01 11:20:00")] * 2,
        [trip("late", "2022-12-31 19:05:00", "2022-12-31 19:10:00"), trip("b", "2023-05-01 10:30:00", "2023-05-01 10:40:00", s_id="B", e_id=None)],
        [trip("no weather", "2023-07-01 10:00:00", "2023-07-01 10:40:00"), trip("c", "2023-05-01 10:59:00", "2023-05-01 11:00:00", e_id="A")],
    ]
    read = []
    for i, batch in enumerate(batches):
        land(spark, f"{base}/in", [batch], RAW_TRIP_SCHEMA)
        read += batch
        if i == 1:  # a failure between the counts and the panel, then a restart
            with monkeypatch.context() as broken:
                broken.setattr(KeyedTable, "rows_of", lambda *_: 1 / 0)
                with pytest.raises(StreamingQueryException):
                    sj.stream_panel_refresh(spark, sj.StreamSource(f"{base}/in"), stations, grid, f"{base}/t", f"{base}/ck")
        panel = sj.stream_panel_refresh(spark, sj.StreamSource(f"{base}/in"), stations, grid, f"{base}/t", f"{base}/ck").read()
        clean = tr.clean_trips(tr.parse_trip_records(spark.createDataFrame(read, RAW_TRIP_SCHEMA)))
        counts = pn.zone_counts_from_stations(pn.trip_end_counts(clean), stations)
        rebuilt = pn.zero_fill(grid.join(counts, ["zone_id", "time"], "left")).select(*panel.columns)
        assert panel.count() == 16 and panel.exceptAll(rebuilt).isEmpty()


def test_weather_hours_keep_one_row_per_dt(spark):
    names = [f.name for f in WEATHER_SCHEMA.fields]

    def obs(dt, main):
        r = dict.fromkeys(names)
        r.update(dt=dt, weather_id=800, weather_main=main)
        return tuple(r[n] for n in names)

    base = tempfile.mkdtemp(prefix="stream-")
    src = f"{base}/in"
    land(spark, src, [[obs(3600, "Clear"), obs(7200, "Rain")], [obs(3600, "Clouds"), obs(10800, "Snow")]], WEATHER_SCHEMA)
    source = sj.StreamSource(src, max_files_per_trigger=1)
    for _ in range(2):
        sj.stream_weather_hours(spark, source, f"{base}/out", f"{base}/ck")
    rows = spark.read.parquet(f"{base}/out").select(F.unix_seconds("time").alias("e"), "weather_main").collect()
    assert sorted(r.e for r in rows) == [3600, 7200, 10800]


def test_keyed_table_is_idempotent(spark):
    base = tempfile.mkdtemp(prefix="keyed-")
    table = KeyedTable(spark, base, "k int, n long", keys=["k"])
    assert table.read().count() == 0
    inc = spark.createDataFrame([(1, 2), (None, 1)], "k int, n long")
    assert table.add_counts(inc, "b1")
    assert not table.add_counts(inc, "b1")
    assert table.add_counts(spark.createDataFrame([(1, 5)], "k int, n long"), "b2")
    assert {tuple(r) for r in table.read().collect()} == {(1, 7), (None, 1)}
    assert table.replace_keys(spark.createDataFrame([(None, 9)], "k int, n long"), "b3")
    assert sorted(tuple(r) for r in table.read().collect() if r.k) == [(1, 7)]
    assert [r.n for r in table.read().collect() if r.k is None] == [9]


def test_late_month_counts_and_leaves_other_months_alone(spark):
    table = sj.zone_hour_table(spark, tempfile.mkdtemp(prefix="keyed-"))

    def merge(batch, *days):
        rows = spark.createDataFrame([(1, d, 1, 0) for d in days], "zone_id int, day string, demand long, supply long")
        table.add_counts(rows.select("zone_id", F.to_timestamp("day").alias("time"), "demand", "supply"), batch)

    merge("january", "2023-01-10", "2023-01-11")
    merge("march", "2023-03-10")
    before = table.part_folders()
    merge("february", "2023-02-10", "2023-01-11")
    after = table.part_folders()
    assert after["2023-03"] == before["2023-03"] and after["2023-01"] != before["2023-01"]
    assert sorted((r.time.month, r.time.day, r.demand) for r in table.read().collect()) == [(1, 10, 1), (1, 11, 2), (2, 10, 1), (3, 10, 1)]


def test_counts_by_missing_station_over_batches_and_a_new_checkpoint(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    trips = [trip(i, "2023-05-01 10:00:00", "2023-05-01 10:20:00", s_id=None) for i in "abc"]
    land(spark, f"{base}/rides.parquet", [[t] for t in trips], RAW_TRIP_SCHEMA)
    source = sj.StreamSource(f"{base}/rides.parque[t]", max_files_per_trigger=1)
    for checkpoint in ("first", "second"):
        table = sj.stream_station_hour_demand(spark, source, f"{base}/counts", f"{base}/{checkpoint}")
        assert [(r.start_station_id, r.station_demand) for r in table.read().collect()] == [(None, 3)]
    assert table.applied().count() == 6


def test_lookup_stream_answers_each_request(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src = f"{base}/in"
    schema = "lookup_id bigint, received_at timestamp, time_param string, pick_year int, pick_month int, pick_day int, pick_hour int"
    land(spark, src, [[(1, None, "2023-07-14T08:00:00.000-04:00", None, None, None, None)],
                      [(2, None, "2023-07-14T12:00:00Z", None, None, None, None), (3, None, "now", None, None, None, None)]], schema)
    panel = spark.createDataFrame([(z, 1689336000, z, 0) for z in (1, 2)], "zone_id int, e long, demand long, supply long").select(
        "zone_id", F.timestamp_seconds("e").alias("time"), "demand", "supply"
    )
    source = sj.StreamSource(src, max_files_per_trigger=1)
    for _ in range(2):
        sj.stream_lookup_snapshots(spark, source, panel, f"{base}/out", f"{base}/ck", salt_buckets=4)
    got = sorted((r.lookup_id, r.zone_id, r.demand) for r in spark.read.parquet(f"{base}/out").collect())
    assert got == [(1, 1, 1), (1, 2, 2), (2, 1, 1), (2, 2, 2)]
