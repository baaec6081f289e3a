"""Exploratory views: conditions, one zone-month, weather effects, flows, and what became of the records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow import NEW_YORK
from zoneflow.functions.display import DEFAULT_COLOR, WEATHER_COLORS, map_category
from zoneflow.functions.times import instant_from_epoch, local_day
from zoneflow.operators.features import calendar_features, net_demand

# The busiest station's zone and the month that the plots show by default.
DEFAULT_SLICE_ZONE = 203
DEFAULT_SLICE_START = "2023-08-01T00:00:00Z"
DEFAULT_SLICE_END = "2023-09-01T00:00:00Z"


def weather_categories(panel: DataFrame) -> DataFrame:
    """Distinct conditions of the panel (NULL included) with the number of hours having each."""
    return panel.groupBy("weather_main").agg(F.countDistinct("time").alias("hours"))


def zone_month_slice(
    panel: DataFrame,
    zone_id: int = DEFAULT_SLICE_ZONE,
    start: str = DEFAULT_SLICE_START,
    end: str = DEFAULT_SLICE_END,
) -> DataFrame:
    """One zone's label, counts and condition for the half-open range [start, end)."""
    rows = panel.filter(
        (F.col("zone_id") == zone_id)
        & (F.col("time") >= F.to_timestamp(F.lit(start)))
        & (F.col("time") < F.to_timestamp(F.lit(end)))
    )
    return net_demand(rows).select("zone_id", "time", "label", "demand", "supply", "weather_main")


def weather_runs(df: DataFrame, by: tuple[str, ...] = ("zone_id",), col: str = "weather_main") -> DataFrame:
    """Collapse consecutive rows of equal condition into [first time, last time + 1 h).

    Gaps and islands: a row starts a run when its condition differs from the
    previous row's (exact text) or either is NULL, so every NULL row is a
    run by itself and a time gap does not end a run. A running sum of the
    run starts numbers the runs, and one aggregation per run gives its ends.
    """
    keys = list(by)
    w = Window.partitionBy(*keys).orderBy("time")
    prev = F.lag(col, 1).over(w)
    first_row = F.row_number().over(w) == 1
    starts = first_row | F.col(col).isNull() | prev.isNull() | (F.col(col) != prev)
    marked = df.select(*keys, "time", col, F.when(starts, 1).otherwise(0).alias("_start"))
    numbered = marked.withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = numbered.groupBy(*keys, "_run").agg(
        F.first(col).alias(col), F.min("time").alias("start_time"), F.max("time").alias("_last"), F.count(F.lit(1)).alias("hours")
    )
    return runs.select(
        *keys,
        col,
        "start_time",
        F.timestamp_seconds(F.unix_seconds("_last") + 3600).alias("end_time"),
        "hours",
    )


def weather_run_colors(runs: DataFrame, col: str = "weather_main") -> DataFrame:
    """Tag each run with its display colour (white for other values and NULL)."""
    return runs.withColumn("color", map_category(F.col(col), WEATHER_COLORS, DEFAULT_COLOR))


def zone_month_weather_bands(slice_: DataFrame) -> DataFrame:
    """Coloured weather bands of a zone-month slice; runs are clipped to the slice."""
    runs = weather_runs(slice_.drop("zone_id"), by=())
    return weather_run_colors(runs).select("weather_main", "start_time", "end_time", "color", "hours")


def count_rows(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per named stage with its row count, as one union of global counts."""
    out = None
    for name, df in stages.items():
        part = count_rows(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def sort_by_time(df: DataFrame, by: tuple[str, ...] = (), within_partitions: bool = False) -> DataFrame:
    """Ascending time order, globally (range-partitioned sort) or per key within partitions before a write."""
    cols = [*by, "time"]
    return df.sortWithinPartitions(*cols) if within_partitions else df.orderBy(*cols)


def preview(df: DataFrame, n: int = 20, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order: a top-n that each task pre-limits."""
    return (df.orderBy(order_by) if order_by else df).limit(n)


TRIP_OUTCOMES = ("malformed", "duration", "no_station", "unknown_station", "no_weather", "counted")


def trip_reconciliation(judged: DataFrame, stations: DataFrame, hours: DataFrame) -> DataFrame:
    """What became of both ends of every raw trip record: ``side``, ``outcome`` and ``row_count``.

    ``judged`` comes from :func:`zoneflow.operators.trips.judge_trip_records`,
    ``hours`` has the panel's hours in ``time``. The outcome is the first of
    ``TRIP_OUTCOMES`` that applies; ``counted`` ends are those that the panel
    counts. All twelve pairs come, with 0 where there are none. Records are
    reduced to counts by station and hour before they meet the two tables.
    """
    end = lambda side, station, hour: F.struct(F.lit(side).alias("side"), F.col(station).alias("station_id"), F.col(hour).alias("time"))
    ends = judged.select("reason", F.inline(F.array(end("start", "start_station_id", "started_at_full"), end("end", "end_station_id", "ended_at_full"))))
    clean = F.col("reason").isNull()
    counts = ends.groupBy(
        "side", "reason", F.when(clean, F.col("station_id")).alias("station_id"), F.when(clean, F.col("time")).alias("time")
    ).count()
    known = counts.join(stations.select("station_id", F.lit(True).alias("known")), "station_id", "left")
    known = known.join(hours.select("time", F.lit(True).alias("in_panel")).distinct(), "time", "left")
    outcome = (
        F.when(~clean, F.col("reason")).when(F.col("station_id").isNull(), "no_station").when(F.col("known").isNull(), "unknown_station")
        .when(F.col("in_panel").isNull(), "no_weather").otherwise("counted")
    )
    none = judged.sparkSession.createDataFrame([(side, o, 0) for side in ("start", "end") for o in TRIP_OUTCOMES], "side string, outcome string, count long")
    return known.select("side", outcome.alias("outcome"), "count").unionByName(none).groupBy("side", "outcome").agg(F.sum("count").alias("row_count"))


def weather_demand_effect(clean: DataFrame, observations: DataFrame) -> DataFrame:
    """How departures under each weather condition compare with the usual ones at that season and time of day.

    Every observed hour within the span of the trips counts, with 0
    departures where no trip starts. Its usual level is the mean over all these
    hours of the same month, hour of day and weekend flag (UTC). An hour's
    condition is the smallest code among its observations. ``ratio`` is NULL
    where nothing is expected.
    """
    departures = clean.groupBy(F.col("started_at_full").alias("time")).agg(F.count(F.lit(1)).alias("trips"))
    hours = observations.groupBy(instant_from_epoch("dt").alias("time")).agg(F.min("weather_id").alias("weather_id"))
    span = departures.agg(F.min("time").alias("first"), F.max("time").alias("last"))
    within = hours.join(F.broadcast(span), F.col("time").between(F.col("first"), F.col("last"))).select("time", "weather_id")
    levels = calendar_features(within.join(departures, "time", "left").na.fill(0, ["trips"]))
    usual = F.avg("trips").over(Window.partitionBy("month", "hour", "is_weekend"))
    sums = levels.withColumn("usual", usual).groupBy("weather_id").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("trips").alias("trips"), F.sum("usual").alias("expected_trips")
    )
    return sums.withColumn("ratio", F.try_divide(F.col("trips").cast("double"), "expected_trips"))


def zone_flows(clean: DataFrame, stations: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Monthly trips from zone to zone, their share of all that leave the start zone, and their mean duration.

    Months are those of ``tz``. Trips with an unknown station at either end are
    left out. Trips are summed by pair of stations before they meet the zones.
    """
    month = F.trunc(local_day("started_at", tz), "month").alias("month")
    pairs = clean.groupBy("start_station_id", "end_station_id", month).agg(F.count(F.lit(1)).alias("trips"), F.sum("duration").alias("hours"))
    zones = lambda side: stations.select(F.col("station_id").alias(f"{side}_station_id"), F.col("zone_id").alias(f"{side}_zone_id"))
    flows = pairs.join(zones("start"), "start_station_id").join(zones("end"), "end_station_id")
    flows = flows.groupBy("start_zone_id", "end_zone_id", "month").agg(F.sum("trips").alias("trips"), F.sum("hours").alias("hours"))
    leaving = F.sum("trips").over(Window.partitionBy("start_zone_id", "month"))
    return flows.select(
        "start_zone_id", "end_zone_id", "month", "trips", (F.col("trips") / leaving).alias("share"), (F.col("hours") / F.col("trips")).alias("mean_duration")
    )
