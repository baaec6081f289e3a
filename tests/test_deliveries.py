"""Merging two trip deliveries: versions, counts and what is set aside."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from zoneflow.operators.trips import ids_with_versions, merge_versions
from zoneflow.plans import jobs
from zoneflow.sources.schemas import CLEAN_TRIP_COLUMNS, RAW_TRIP_SCHEMA

HEADER = ",".join(RAW_TRIP_SCHEMA.names)


def _trip(ride_id, start="2023-05-01 10:00:00", end="2023-05-01 10:20:00", name="A St"):
    return (ride_id, "classic_bike", start, end, name, "A", "B St", "B", "40.7", "-73.9", "40.8", "-73.95", "member")


def _lines(*trips):
    return "\n".join([HEADER, *(",".join(f'"{v}"' if "," in v else v for v in t) for t in trips)]) + "\n"


RECORDS = [
    _trip("a"), _trip("a"), _trip("b"), _trip(None), _trip("late", end="2023-05-03 10:20:00"), _trip("bad", start="31/07/2023 18:05"),
]
FILE = _lines(_trip("a"), _trip("b", end="2023-05-01 10:25:00"), _trip("c", name="1 Ave, N"), _trip("")) + "cut,short\n"


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("deliveries")
    (folder / "in").mkdir()
    (folder / "in" / "trips.csv").write_text(FILE)
    for _ in range(2):  # the second run replaces the first
        report = jobs.merge_deliveries_job(spark.createDataFrame(RECORDS, RAW_TRIP_SCHEMA), str(folder / "in"), str(folder / "out"))
    return {name: spark.read.parquet(path) for name, path in report.outputs.items()}


def test_each_trip_comes_once_with_its_counts(merged):
    trips = merged["trips"]
    assert trips.columns == [*CLEAN_TRIP_COLUMNS, "row_count", "versions"]
    assert {r.ride_id: (r.row_count, r.versions, r.ended_at.minute, r.start_station_name) for r in trips.collect()} == {
        "a": (3, 1, 20, "A St"), "b": (2, 2, 25, "A St"), "c": (1, 1, 20, "1 Ave, N"),
    }


def test_all_versions_are_kept(merged):
    assert sorted((r.ride_id, r.ended_at.minute) for r in merged["versions"].collect()) == [("b", 20), ("b", 25)]


def test_every_record_is_accounted_for(merged):
    found = Counter((r.delivery, r.state, r.reason) for r in merged["records"].collect())
    assert found == {
        ("records", "clean", None): 3, ("records", "no_id", None): 1, ("records", "rejected", "duration"): 1, ("records", "rejected", "malformed"): 1,
        ("files", "clean", None): 3, ("files", "no_id", None): 1, ("files", "rejected", "fields"): 1,
    }
    assert [r.line for r in merged["records"].where("reason = 'fields'").collect()] == ["cut,short"]
    assert merged["records"].where("reason = 'malformed'").first().started_at_text == "31/07/2023 18:05"


def test_whole_rows_are_shuffled_by_id_only(spark):
    rows = [("a", None, "x"), ("a", "x", None), ("b", None, "x"), ("b", None, "x"), (None, "x", "x"), (None, "y", "x")]
    trips = spark.createDataFrame(rows, "ride_id string, ended_at string, name string")
    several = ids_with_versions(trips)
    assert [r.ride_id for r in several.collect()] == ["a"]
    merged = merge_versions(trips, trips.join(several, "ride_id", "left_semi").distinct())
    assert sorted(tuple(r) for r in merged.collect()) == [("a", "x", None, 2, 2), ("b", None, "x", 2, 1)]
    plan = merge_versions(trips, trips.limit(0))._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert keys and all(re.fullmatch(r"ride_id#\d+L?", k) for k in keys), keys
