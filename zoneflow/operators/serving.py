"""Serving queries: station and zone lists, hourly snapshots and map values.

A snapshot is a filter on the typed ``time`` column, which reaches the
Parquet scan as a pushed predicate when the panel is a stored table. Batches
of requests are answered with one join of the requested instants against
the panel; the panel side is first cut to the requested hours.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.display import diverging_score, rows_as_json
from zoneflow.functions.times import local_hour_instant, repaired_request_instant
from zoneflow.operators.features import net_supply
from zoneflow.sources.schemas import PANEL_COLUMNS

# The map's default hour: 2023-07-14 08:00 New York time.
DEFAULT_AT = "2023-07-14T08:00:00-04:00"


def instant_literal(at: str | datetime):
    """An ISO-8601 text with offset (or an aware datetime) as a timestamp literal."""
    if isinstance(at, datetime):
        return F.lit(at)
    return F.to_timestamp(F.lit(at))


def list_stations(stations: DataFrame) -> DataFrame:
    """All stations with their zone and numeric coordinates."""
    return stations.select("station_id", "station_name", "station_lat", "station_lng", "zone_id")


def list_zones(zones: DataFrame) -> DataFrame:
    """All zones with their centre positions."""
    return zones.select("zone_id", "zone_lat", "zone_lng")


def zone_snapshot(panel: DataFrame, at: str | datetime = DEFAULT_AT) -> DataFrame:
    """Every zone's panel row at exactly ``at``: no flooring, a miss gives no rows."""
    return panel.filter(F.col("time") == instant_literal(at)).select(*PANEL_COLUMNS)


def lookup_instants(lookups: DataFrame) -> DataFrame:
    """Each logged request's time text as an instant (NULL when it is not a valid time)."""
    return lookups.select("lookup_id", repaired_request_instant("time_param").alias("instant"))


def picker_instants(lookups: DataFrame) -> DataFrame:
    """The map's New York year, month, day and hour pickers as the instant requested."""
    return lookups.select(
        "lookup_id", local_hour_instant("pick_year", "pick_month", "pick_day", "pick_hour").alias("instant")
    )


def snapshots_for_requests(requests: DataFrame, panel: DataFrame, salt_buckets: int = 32) -> DataFrame:
    """Answer many requests at once: one row per (request, zone) at the request's instant.

    ``requests`` has (lookup_id, instant). The panel is first cut to the
    requested hours (a semi-join on the distinct instants) and grouped into
    one row per hour holding that hour's zone counts, so a row holds at most
    one entry per zone. Requests concentrate on a few popular hours, so the
    join is salted: each request takes a bucket from a hash of its id, and
    each hour row is replicated into every bucket. A hot hour's requests
    spread over ``salt_buckets`` tasks; the zones are then exploded map-side.
    """
    valid = requests.filter(F.col("instant").isNotNull()).withColumn(
        "_salt", F.pmod(F.xxhash64("lookup_id"), F.lit(salt_buckets)).cast("int")
    )
    wanted = valid.select(F.col("instant").alias("time")).distinct()
    slice_ = panel.select("zone_id", "time", "demand", "supply").join(wanted, on="time", how="left_semi")
    per_hour = slice_.groupBy("time").agg(F.collect_list(F.struct("zone_id", "demand", "supply")).alias("_zones"))
    salted = per_hour.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    answered = valid.join(
        salted, (valid["instant"] == salted["time"]) & (valid["_salt"] == salted["_salt"]), "inner"
    )
    return answered.select("lookup_id", F.explode("_zones").alias("_z"), "time").select(
        "lookup_id", "_z.zone_id", "time", "_z.demand", "_z.supply"
    )


def zone_metrics(zones: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every zone with its snapshot counts; NULL where the snapshot has no row."""
    counts = snapshot.select("zone_id", "demand", "supply")
    return zones.select("zone_id", "zone_lat", "zone_lng").join(counts, on="zone_id", how="left")


def station_metrics(stations: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every station with its zone's snapshot counts; NULL where there is none."""
    counts = snapshot.select("zone_id", "demand", "supply")
    return stations.select("station_id", "zone_id").join(counts, on="zone_id", how="left").select(
        "station_id", "zone_id", "demand", "supply"
    )


def imbalance_extent(panel: DataFrame) -> DataFrame:
    """Per hour, the most negative and most positive zone net supply."""
    return net_supply(panel).groupBy("time").agg(
        F.min("net_supply").alias("min_net_supply"), F.max("net_supply").alias("max_net_supply")
    )


def imbalance_score(panel: DataFrame) -> DataFrame:
    """Each zone-hour net supply on its hour's diverging scale, as 0 to 1.

    The hour's extremes come from a window partitioned by time; a partition
    holds one row per zone, so it is bounded by the zone table.
    """
    w = Window.partitionBy("time")
    ns = net_supply(panel)
    return ns.select(
        "zone_id",
        "time",
        "net_supply",
        diverging_score(F.col("net_supply"), F.min("net_supply").over(w), F.max("net_supply").over(w)).alias("score"),
    )


WEATHER_SUMMARY_COLUMNS = [
    "weather_main",
    "weather_description",
    "temp",
    "feels_like",
    "humidity",
    "wind_speed",
    "wind_deg",
    "visibility",
]


def weather_summary(panel: DataFrame) -> DataFrame:
    """Per hour, the city weather beside the map, taken from the lowest zone id's row."""
    pick = F.min_by(F.struct(*WEATHER_SUMMARY_COLUMNS), F.col("zone_id")).alias("_w")
    return panel.groupBy("time").agg(pick).select("time", *[F.col(f"_w.{c}").alias(c) for c in WEATHER_SUMMARY_COLUMNS])


def map_views(panel: DataFrame) -> DataFrame:
    """One row per panel hour with all that the map shows beside the zones: their number, the colour scale's ends, the weather."""
    weather = F.min_by(F.struct(*WEATHER_SUMMARY_COLUMNS), F.col("zone_id")).alias("_w")
    hours = net_supply(panel).groupBy("time").agg(
        F.count(F.lit(1)).alias("zones"), F.min("net_supply").alias("min_net_supply"), F.max("net_supply").alias("max_net_supply"), weather
    )
    return hours.select("time", "zones", "min_net_supply", "max_net_supply", "_w.*")


def answer_map_requests(requests: DataFrame, views: DataFrame) -> DataFrame:
    """Each request (``lookup_id``, ``instant``) with the view of exactly that time; 0 zones and NULLs where there is none."""
    found = requests.select("lookup_id", F.col("instant").alias("time")).join(views, "time", "left")
    return found.select("lookup_id", *views.columns).na.fill(0, ["zones"])


def snapshot_json(snapshot: DataFrame) -> DataFrame:
    """Each snapshot row as a JSON object of strings, keyed by zone."""
    rows = snapshot.select(*PANEL_COLUMNS)
    return rows.select("zone_id", rows_as_json(rows))
