"""Stations and zones: endpoint records, the station dimension, grid zones, k-means."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from zoneflow.operators import stations as st


def endpoints(spark, rows):
    return spark.createDataFrame(rows, "side string, station_id string, station_name string, station_lat string, station_lng string")


def test_station_dimension_rules(spark):
    e = endpoints(spark, [
        ("start", "A", "A St", "40.70", "-73.90"),
        ("end", "A", "A Street", "40.71", "-73.91"),
        ("end", "B", "B St", "40.80", "-73.95"),
        ("start", "C", "C St", "abc", "-73.95"),
        ("start", "D", "D St", "NaN", "-73.95"),
    ])
    rows = {r.station_id: r for r in st.station_dimension(st.distinct_endpoints(e)).collect()}
    assert set(rows) == {"A", "B"}
    assert rows["A"].station_name in {"A St", "A Street"}
    assert (rows["B"].station_name, rows["B"].station_lat, rows["B"].station_lng) == ("B St", 40.80, -73.95)


def test_grid_zones_most_frequent_record(spark):
    e = endpoints(spark, [
        ("start", "A", "A St", "40.72", "-73.92"),
        ("end", "A", "A St", "40.72", "-73.92"),
        ("end", "A", "A St ", "40.76", "-73.99"),
        ("start", "T", "Zed", "40.61", "-74.09"),
        ("start", "T", "Alpha", "40.66", "-74.04"),
        ("start", "Z", "Zero", "0.0", "0.0"),
    ])
    rows = {r.station_id: r for r in st.grid_zones(e).collect()}
    assert rows["A"].station_name == "A St" and rows["A"].zone_id == 100 * 2 + 3
    assert rows["T"].station_name == "Alpha" and rows["T"].zone_id == 100 * 1 + 1
    # Cells follow the double arithmetic exactly: 74.10 / 0.05 floors to 1481.
    assert rows["Z"].zone_id == 100 * math.floor((0.0 - 40.60) / 0.05) + math.floor((0.0 + 74.10) / 0.05) == -79719


def test_zone_table_means(spark):
    s = spark.createDataFrame([("a", "x", 1.0, 2.0, 7), ("b", "y", 3.0, 4.0, 7)], "station_id string, station_name string, station_lat double, station_lng double, zone_id int")
    z = st.zone_table(s).first()
    assert (z.zone_id, z.zone_lat, z.zone_lng) == (7, 2.0, 3.0)


def test_nearest_centre_tie_goes_to_smaller_id(spark):
    s = spark.createDataFrame([("a", "x", 0.0, 0.0, 5), ("b", "y", 1.0, 1.0, 5)], "station_id string, station_name string, station_lat double, station_lng double, zone_id int")
    c = spark.createDataFrame([(9, 1.0, 0.0), (3, -1.0, 0.0), (4, 1.0, 1.0)], "zone_id int, zone_lat double, zone_lng double")
    got = {r.station_id: (r.assigned_zone_id, r.distance, r.grid_zone_id) for r in st.nearest_centre(s, c).collect()}
    assert got == {"a": (3, 1.0, 5), "b": (4, 0.0, 5)}


def test_nearest_centre_equals_all_pairs(spark):
    draw = random.Random(3)
    place = lambda spread: (40 + round(draw.gauss(0, spread), 2), -74 + round(draw.gauss(0, spread), 2))
    centres = [(i, *place(draw.choice([0.02, 0.3, 40]))) for i in range(150)] + [(900, 5000.0, -1e7)]
    stations = [(str(i), *place(draw.choice([0.02, 0.3, 40])), 1) for i in range(300)] + [("far", 1e6, 3.0, 1)]
    found = st.nearest_centre(
        spark.createDataFrame(stations, "station_id string, station_lat double, station_lng double, zone_id int"),
        spark.createDataFrame(centres, "zone_id int, zone_lat double, zone_lng double"),
    )
    away = lambda s, c: math.sqrt((s[1] - c[1]) ** 2 + (s[2] - c[2]) ** 2)
    assert {r.station_id: r.assigned_zone_id for r in found.collect()} == {s[0]: min(centres, key=lambda c: (away(s, c), c[0]))[0] for s in stations}


def test_more_centres_than_a_literal_would_hold(spark):
    centres = spark.range(12_000).selectExpr("int(id) AS zone_id", "double(id) AS zone_lat", "0D AS zone_lng")
    stations = spark.createDataFrame([("a", 11_000.2, 0.0, 1)], "station_id string, station_lat double, station_lng double, zone_id int")
    assert st.nearest_centre(stations, centres).first().assigned_zone_id == 11_000


def test_coordinates_that_are_no_plain_number_or_no_zone_drop(spark):
    texts = {"a": "40.7", "b": "40.7f", "c": "40.7d", "d": "NaN", "e": "4e9", "f": "1e300", "g": " 40.7 ", "h": "407e-1"}
    ends = spark.createDataFrame([(k, "n", v, "-73.9") for k, v in texts.items()], ", ".join(f"{c} string" for c in st.ENDPOINT_COLUMNS))
    assert sorted(r.station_id for r in st.grid_zones(ends).collect()) == ["a", "g", "h"]


def test_kmeans_recovers_planted_clusters(spark):
    rows = []
    for k, (lat, lng) in enumerate([(40.70, -74.00), (40.80, -73.90), (40.90, -73.80)]):
        for i in range(20):
            rows.append((f"s{k}_{i}", "n", lat + (i % 5) * 0.001, lng + (i // 5) * 0.001))
    s = spark.createDataFrame(rows, "station_id string, station_name string, station_lat double, station_lng double")
    model = st.fit_zones(s, k=3, seed=42)
    assigned = st.assign_zones(s, model)
    groups = assigned.groupBy(F.substring("station_id", 1, 2).alias("g")).agg(F.countDistinct("zone_id").alias("n")).collect()
    assert all(r.n == 1 for r in groups)
    assert assigned.select("zone_id").distinct().count() == 3


def test_kmeans_fewer_points_than_k(spark):
    rows = [(f"s{i}", "n", 40.0 + i * 0.01, -74.0) for i in range(15)]
    s = spark.createDataFrame(rows, "station_id string, station_name string, station_lat double, station_lng double")
    model = st.fit_zones(s, k=50, seed=42)
    centres = st.zone_centroids(spark, model)
    assert centres.count() <= 15
    assigned = st.assign_zones(s, model)
    nearest = st.nearest_centre(assigned, centres)
    check = assigned.join(nearest, "station_id").filter(F.col("zone_id") != F.col("assigned_zone_id"))
    # Every station sits at a nearest centre (ties either way).
    for r in check.collect():
        c = {x.zone_id: (x.zone_lat, x.zone_lng) for x in centres.collect()}
        own = c[r.zone_id]
        s_row = assigned.filter(F.col("station_id") == r.station_id).first()
        d_own = ((s_row.station_lat - own[0]) ** 2 + (s_row.station_lng - own[1]) ** 2) ** 0.5
        assert abs(d_own - r.distance) < 1e-12


def test_clusterings_add_up_and_improve_with_more_zones(spark):
    draw = random.Random(8)
    spots = [(40.0 + i * 0.1, -73.0 - i % 3 * 0.1) for i in range(6)]
    points = [(f"s{i}", *(c + draw.gauss(0, 0.002) for c in spots[i % 6])) for i in range(120)]
    stations = spark.createDataFrame(points, "station_id string, station_lat double, station_lng double")
    found = defaultdict(list)
    for r in st.compare_zone_counts(stations, ks=(2, 6, 200)).collect():
        found[r.k].append(r)
    for k, centres in found.items():
        nearest = [min(((lat - c.zone_lat) ** 2 + (lng - c.zone_lng) ** 2, c.zone_id) for c in centres) for _, lat, lng in points]
        assert sorted(c.zone_id for c in centres) == list(range(len(centres))) and len(centres) <= k
        assert {c.zone_id: c.stations for c in centres if c.stations} == Counter(z for _, z in nearest)
        assert sum(c.cost for c in centres) == pytest.approx(sum(d for d, _ in nearest), abs=1e-9)
    spread = sum(min((lat - a) ** 2 + (lng - b) ** 2 for a, b in spots) for _, lat, lng in points)
    assert sum(c.cost for c in found[6]) <= 1.01 * spread < sum(c.cost for c in found[2])
