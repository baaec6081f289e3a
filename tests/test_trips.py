"""Trip cleaning: malformed records, durations, the 0-24 h filter and hour buckets."""

from __future__ import annotations

from pyspark.sql import functions as F

from zoneflow.operators import trips as tr
from zoneflow.sources.schemas import RAW_TRIP_SCHEMA


def raw(spark, rows):
    full = [tuple(list(r) + [None] * (13 - len(r))) for r in rows]
    return spark.createDataFrame(full, RAW_TRIP_SCHEMA)


def test_durations_and_filter(spark):
    rows = [
        ("a", "classic_bike", "2023-05-01 10:00:00", "2023-05-01 09:59:59"),
        ("b", "classic_bike", "2023-05-01 10:00:00", "2023-05-01 10:00:00"),
        ("c", "classic_bike", "2023-05-01 10:00:00", "2023-05-02 10:00:00"),
        ("d", "classic_bike", "2023-05-01 10:00:00", "2023-05-02 10:00:01"),
        ("e", "classic_bike", "2023-05-01 10:00:00", None),
        ("f", "classic_bike", "2023-05-01 10:00:00", ""),
    ]
    records = tr.parse_trip_records(raw(spark, rows))
    d = {r.ride_id: (r.duration, r.valid) for r in tr.trip_durations(records).collect()}
    assert d["a"] == (-1 / 3600, False)
    assert d["b"] == (0.0, True)
    assert d["c"] == (24.0, True)
    assert d["d"][1] is False
    assert d["e"] == (None, None) and d["f"] == (None, None)
    clean = tr.clean_trips(records)
    assert sorted(r.ride_id for r in clean.collect()) == ["b", "c"]


def test_autumn_ride_is_negative(spark):
    records = tr.parse_trip_records(raw(spark, [("a", "x", "2023-11-05 01:50:00", "2023-11-05 01:10:00")]))
    row = tr.trip_durations(records).first()
    assert round(row.duration, 4) == -0.6667 and row.valid is False


def test_malformed_times_drop_the_record(spark):
    rows = [
        ("ok", "x", "2023-05-01 10:00:00", "2023-05-01 10:10:00"),
        ("frac", "x", "2023-05-01 10:00:00.123", "2023-05-01 10:10:00"),
        ("badend", "x", "2023-05-01 10:00:00", "2023-02-30 08:15:00"),
        ("iso", "x", "2023-06-01T07:10:00Z", "2023-05-01 10:10:00"),
        ("empty", "x", "", "2023-05-01 10:10:00"),
    ]
    ids = sorted(r.ride_id for r in tr.parse_trip_records(raw(spark, rows)).collect())
    assert ids == ["empty", "ok"]


def test_text_is_kept_and_empty_is_null(spark):
    row = ("r1", "electric_bike", "2023-05-01 10:00:00", "2023-05-01 10:10:00", "  A St ", "", "Café, Ñ", "X1",
           "40.7x", "NaN", "", "-73.9", "member")
    clean = tr.clean_trips(tr.parse_trip_records(raw(spark, [row]))).first()
    assert clean.start_station_name == "  A St "
    assert clean.start_station_id is None
    assert clean.end_station_name == "Café, Ñ"
    assert clean.start_lat == "40.7x" and clean.start_lng == "NaN" and clean.end_lat is None


def test_hour_buckets(spark):
    rows = [("a", "x", "2023-11-05 01:30:00", "2023-11-05 01:59:59")]
    clean = tr.clean_trips(tr.parse_trip_records(raw(spark, rows)))
    r = clean.select(F.unix_seconds("started_at_full"), F.unix_seconds("ended_at_full")).first()
    assert tuple(r) == (1699160400, 1699160400)


def test_cleaning_job_reports_counts(spark, tmp_path):
    from zoneflow.plans import jobs

    rows = [
        ("a", "x", "2023-05-01 10:00:00", "2023-05-01 10:10:00"),
        ("b", "x", "2023-05-01 10:00:00", "2023-05-01 09:00:00"),
        ("c", "x", "bad", "2023-05-01 10:10:00"),
    ]
    out = str(tmp_path / "clean")
    report = jobs.clean_trips_job(tr.parse_trip_records(raw(spark, rows)), out)
    assert report.figures == {"rows_before_filter": 2, "rows_after_filter": 1}
    assert [r.ride_id for r in spark.read.parquet(out).collect()] == ["a"]
