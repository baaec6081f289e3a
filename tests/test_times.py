"""Time conversions: strict wall clock, daylight-saving edges, offsets, pickers, calendar."""

from __future__ import annotations

from pyspark.sql import functions as F

from zoneflow.functions import times as tm


def epochs(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(F.unix_seconds(expr(F.col("s")))).collect()]


def test_wall_clock_daylight_saving_edges(spark):
    got = epochs(
        spark,
        ["2023-11-05 01:30:00", "2023-03-12 02:30:00", "2023-07-01 12:00:00", "2023-01-15 12:00:00"],
        tm.wall_clock_instant,
    )
    # The repeated autumn hour is its first (daylight) occurrence; the skipped
    # spring hour moves forward by an hour.
    assert got == [1699162200, 1678606200, 1688227200, 1673802000]


def test_wall_clock_rejects_other_forms(spark):
    bad = ["2023-02-30 08:15:00", "31/07/2023 18:05", "NaT", "", "2023-06-01T07:10:00Z", "2023-10-26 20:39:32.324", "2023-1-05 08:00:00", None]
    assert epochs(spark, bad, tm.wall_clock_instant) == [None] * len(bad)


def test_session_time_zone_does_not_matter(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = epochs(spark, ["2023-11-05 01:30:00"], tm.wall_clock_instant)
        floor = spark.createDataFrame([(1699165800,)], "e long").select(
            F.unix_seconds(tm.hour_floor(F.timestamp_seconds("e")))
        ).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1699162200]
    assert floor == 1699164000


def test_hour_floor_keeps_repeated_hours_apart(spark):
    df = spark.createDataFrame([(1699162200,), (1699165800,)], "e long")
    got = [r[0] for r in df.select(F.unix_seconds(tm.hour_floor(F.timestamp_seconds("e")))).collect()]
    assert got == [1699160400, 1699164000]


def test_legacy_shift(spark):
    df = spark.createDataFrame([(1672531200,), (1699160400,), (1699164000,)], "dt long")
    got = [r[0] for r in df.select(F.unix_seconds(tm.legacy_shifted_instant("dt"))).collect()]
    # 2022-12-31T14:00-05:00, and both autumn hours collide at 2023-11-05T01:00Z.
    assert got == [1672513200, 1699146000, 1699146000]


def test_request_instants(spark):
    values = [
        "2023-08-01T08:00:00.000-04:00",
        "2023-08-01T12:00:00Z",
        "2023-08-01T14:00:00 02:00",
        "2023-08-01T14:00:00.000 00:00",
        "2023-08-01T08:30-04:00",
        "2023-08-01T08:00:00.123456789-04:00",
        "2023-02-30T10:00:00.000-05:00",
        "now",
        "1690891200",
        "2023-08-01T08:00:00",
        "",
        None,
        "2023-08-01t08:00:00Z",
    ]
    got = epochs(spark, values, tm.repaired_request_instant)
    assert got[:3] == [1690891200] * 3
    assert got[3] == 1690898400
    assert got[4] == 1690893000
    assert got[5] == 1690891200
    assert got[6:] == [None] * 7


def test_picker_instants(spark):
    df = spark.createDataFrame(
        [(2023, 11, 5, 1), (2023, 3, 12, 2), (2023, 4, 31, 8), (2023, 1, 1, 24), (None, 1, 1, 1)],
        "y int, m int, d int, h int",
    )
    got = [r[0] for r in df.select(F.unix_seconds(tm.local_hour_instant("y", "m", "d", "h"))).collect()]
    assert got == [1699160400, 1678604400, None, None, None]


def test_utc_calendar(spark):
    # 2023-01-06T20:00-05:00 is Saturday 01:00 in UTC.
    df = spark.createDataFrame([(1673053200,)], "e long").select(F.timestamp_seconds("e").alias("t"))
    cal = tm.utc_calendar("t")
    row = df.select(cal["hour"], cal["day_of_week"], cal["month"]).first()
    assert tuple(row) == (1, 5, 1)
