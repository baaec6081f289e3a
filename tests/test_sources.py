"""Sources and sinks: headed trip CSVs with malformed lines, permissive weather CSV, exports."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from zoneflow.operators import trips as tr
from zoneflow.sources import readers, sinks
from zoneflow.sources.schemas import TRIP_FIELDS, WEATHER_COLUMNS

# Made-up trip lines for the test: valid, fractional seconds, impossible
# date, too few fields, too many fields, empty fields, a quoted comma, a
# carriage return and an empty line.
TRIP_FILE = "﻿" + ",".join(TRIP_FIELDS) + "\n" + "\n".join(
    [
        "R1,classic_bike,2023-05-01 10:00:00,2023-05-01 10:10:00,A St,S1,B St,S2,40.7,-73.9,40.8,-73.95,member",
        "R2,classic_bike,2023-05-01 10:00:00.500,2023-05-01 10:10:00,A St,S1,B St,S2,40.7,-73.9,40.8,-73.95,member",
        "R3,classic_bike,2023-02-30 08:15:00,2023-05-01 10:10:00,A St,S1,B St,S2,40.7,-73.9,40.8,-73.95,member",
        "R4,classic_bike,2023-05-01 10:00:00,2023-05-01 10:10:00,A St",
        "R5,classic_bike,2023-05-01 10:00:00,2023-05-01 10:10:00,A St,S1,B St,S2,40.7,-73.9,40.8,-73.95,member,extra",
        "R6,electric_bike,2023-05-01 10:00:00,2023-05-01 10:10:00,,,,,40.71,-73.91,40.81,-73.96,casual",
        '"R7","classic_bike","2023-05-01 10:00:00","2023-05-01 10:30:00","Main St, North","S1","B St","S2","40.7","-73.9","40.8","-73.95","member"\r',
        "",
    ]
) + "\n"


def test_trip_csv_folder(spark):
    folder = Path(tempfile.mkdtemp(prefix="trips-csv-"))
    (folder / "2023" / "05").mkdir(parents=True)
    (folder / "2023" / "05" / "a.csv").write_text(TRIP_FILE, encoding="utf-8")
    (folder / "b.csv").write_text(",".join(TRIP_FIELDS) + "\n" + TRIP_FILE.splitlines()[1] + "\n", encoding="utf-8")
    raw = readers.read_trips_csv(spark, str(folder))
    clean = tr.clean_trips(tr.parse_trip_records(raw))
    # Malformed-line detection needs every field read, so the rows are
    # consumed whole (as the cleaning job's full-width write does).
    collected = clean.collect()
    assert sorted(r.ride_id for r in collected) == ["R1", "R1", "R6", "R7"]
    rows = {r.ride_id: r for r in collected}
    assert rows["R6"].start_station_id is None and rows["R6"].start_lat == "40.71"
    assert rows["R7"].start_station_name == "Main St, North" and rows["R7"].member_casual == "member"


def test_weather_csv_is_permissive(spark):
    folder = Path(tempfile.mkdtemp(prefix="weather-csv-"))
    header = ",".join(WEATHER_COLUMNS)
    good = ["1672531200", "2023-01-01 00:00:00 +0000 UTC", "-18000", "City", "40.7", "-73.9"] + ["1.0"] * 18 + ["800", "Clear", "clear sky", "01n"]
    bad = list(good)
    bad[6] = "warm"
    (folder / "w.csv").write_text("\n".join([header, ",".join(good), ",".join(bad)]) + "\n")
    rows = readers.read_weather_csv(spark, str(folder)).collect()
    assert len(rows) == 2
    assert sorted([r.temp for r in rows], key=lambda v: (v is None, v)) == [1.0, None]


def test_csv_export_round_trip(spark):
    out = tempfile.mkdtemp(prefix="export-") + "/e"
    df = spark.createDataFrame([(1, 0.1, None), (2, 1e-7, "x")], "id int, v double, s string").withColumn(
        "time", F.timestamp_seconds(F.lit(1690891200))
    )
    sinks.write_csv(df, out, single_file=True)
    back = readers.read_csv_strings(spark, out)
    assert back.columns == ["id", "v", "s", "time"]
    rows = sorted(back.collect(), key=lambda r: r.id)
    assert [float(r.v) for r in rows] == [0.1, 1e-7]
    assert rows[0].s is None
    assert rows[0].time == "2023-08-01T08:00:00.000-04:00"
    assert sinks.verify_export(spark, out).first().row_count == 2
    inferred = readers.read_csv_inferred(spark, out)
    assert dict(inferred.dtypes)["id"] == "int"


def test_csv_export_keeps_text(spark):
    out = tempfile.mkdtemp(prefix="export-") + "/e"
    texts = ["light\nrain", " outer spaces ", 'a "quoted", word', "back\\", "\\", "tab\t", "\n", None, "plain"]
    sinks.write_csv(spark.createDataFrame(list(enumerate(texts)), "id int, s string"), out)
    back = readers.read_csv_strings(spark, out).collect()
    assert {int(r.id): r.s for r in back} == dict(enumerate(texts))


def test_cached_tables(spark):
    cached = sinks.cache_tables({"t": spark.range(5)})
    assert cached["t"].count() == 5 and cached["t"].is_cached
    cached.unpersist()
    assert not cached["t"].is_cached
