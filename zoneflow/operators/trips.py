"""Trip cleaning: parse the raw text, measure durations, bucket by hour.

All steps are narrow projections and filters, so the cleaning of any amount
of trips runs in one map stage next to the scan, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow import NEW_YORK
from zoneflow.functions.times import epoch_seconds, hour_floor, is_bad_time_text, wall_clock_instant
from zoneflow.sources.schemas import CLEAN_TRIP_COLUMNS, TRIP_FIELDS

TIME_FIELDS = ("started_at", "ended_at")


def blank_to_null(c: str) -> Column:
    """Empty text counts as NULL."""
    return F.nullif(F.col(c), F.lit(""))


def _timed_records(raw: DataFrame, tz: str) -> DataFrame:
    """The trip fields with typed times, their texts, whether the record is ``malformed``, and other columns.

    The two parsed times are produced by a one-row generator. The optimizer
    pushes filters below projections by copying their expressions, which
    would re-run the parse for every later filter and derived column; behind
    the generator each time is parsed exactly once per row.
    """
    other = [c for c in raw.columns if c not in TIME_FIELDS]
    text = raw.select(*[blank_to_null(c).alias(c) if c in TRIP_FIELDS else c for c in raw.columns])
    parsed = text.select(
        *other,
        *[F.col(c).alias(f"{c}_text") for c in TIME_FIELDS],
        F.inline(F.array(F.struct(*[wall_clock_instant(F.col(c), tz).alias(c) for c in TIME_FIELDS]))),
    )
    bad = [is_bad_time_text(f"{c}_text", c) for c in TIME_FIELDS]
    return parsed.withColumn("malformed", bad[0] | bad[1])


def parse_trip_records(raw: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Raw 13 text fields -> trip records with typed times; malformed rows dropped.

    Empty text is NULL in every field. ``started_at`` and ``ended_at`` must be
    local wall clock in ``tz`` of the exact form ``yyyy-MM-dd HH:mm:ss``; a
    non-empty time that fails that form (fractional seconds included) makes
    the whole record malformed. All other fields keep their text unchanged.
    """
    return _timed_records(raw.select(*TRIP_FIELDS), tz).filter(~F.col("malformed")).select(*TRIP_FIELDS)


def judge_trip_records(raw: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Every raw record with the columns of a clean trip and the ``reason`` why it is none.

    ``reason`` is ``malformed``, ``duration`` (missing or out of range) or NULL
    for clean trips. The time texts stay in ``started_at_text`` and
    ``ended_at_text``, and other columns are carried along.
    """
    trips = hour_buckets(trip_duration(_timed_records(raw, tz)))
    reason = F.when(F.col("malformed"), "malformed").when(~F.coalesce(valid_duration(), F.lit(False)), "duration")
    return trips.withColumn("reason", reason).drop("malformed")


def trip_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration``: whole epoch seconds from start to end, in hours (NULL if a time is NULL)."""
    return trips.withColumn(
        "duration", (epoch_seconds("ended_at") - epoch_seconds("started_at")).cast("double") / 3600.0
    )


def valid_duration(lo: float = 0.0, hi: float = 24.0) -> Column:
    """True when ``lo <= duration <= hi`` (both ends inclusive), NULL when duration is NULL."""
    return F.col("duration").between(lo, hi)


def filter_valid_trips(trips: DataFrame, lo: float = 0.0, hi: float = 24.0) -> DataFrame:
    """Keep rides lasting from ``lo`` to ``hi`` hours inclusive; NULL durations drop."""
    return trips.filter(valid_duration(lo, hi))


def hour_buckets(trips: DataFrame) -> DataFrame:
    """Add ``started_at_full`` and ``ended_at_full``: both ride times floored to the hour."""
    return trips.withColumn("started_at_full", hour_floor("started_at")).withColumn(
        "ended_at_full", hour_floor("ended_at")
    )


def trip_durations(records: DataFrame) -> DataFrame:
    """Duration and validity flag of every parsed record, before any duration filter."""
    return trip_duration(records).select(
        "ride_id", "started_at", "ended_at", "duration", valid_duration().alias("valid")
    )


def clean_trips(records: DataFrame, lo: float = 0.0, hi: float = 24.0) -> DataFrame:
    """Parsed trip records -> clean trips: duration, validity filter, hour buckets."""
    return hour_buckets(filter_valid_trips(trip_duration(records), lo, hi)).select(*CLEAN_TRIP_COLUMNS)


def ids_with_versions(trips: DataFrame) -> DataFrame:
    """The ``ride_id`` of every trip whose rows differ, told by their hashes."""
    digest = F.xxhash64(*trips.columns, *(F.col(c).isNull() for c in trips.columns))
    found = trips.groupBy("ride_id").agg(F.min(digest).alias("least"), F.max(digest).alias("most"))
    return found.where("ride_id IS NOT NULL AND least < most").select("ride_id")


def merge_versions(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Each trip once: per ``ride_id``, one whole row, ``row_count`` and the number of different ``versions``.

    ``versions`` has the different rows of the trips that have several. The one
    that ends last is kept; of those, the greatest in column order. Rows
    without a ``ride_id`` are left out. Rows of one id are merged before they
    are shuffled, and whole rows are shuffled only once.
    """
    others = ["ended_at", *(c for c in trips.columns if c not in ("ride_id", "ended_at"))]
    known = trips.filter(F.col("ride_id").isNotNull())
    merged = known.groupBy("ride_id").agg(F.max(F.struct(*others)).alias("_kept"), F.count(F.lit(1)).alias("row_count"))
    counts = versions.groupBy("ride_id").agg(F.count(F.lit(1)).alias("_versions"))
    rows = merged.join(counts, "ride_id", "left").select("ride_id", "_kept.*", "row_count", F.coalesce("_versions", F.lit(1)).alias("versions"))
    return rows.select(*trips.columns, "row_count", "versions")
