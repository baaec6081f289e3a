"""The zone-by-hour panel: station counts, zone counts and the dense grid.

Plan shape at scale: trips are reduced to station-hour counts by partial
aggregation before anything is shuffled, so the shuffle carries at most
(stations x hours) rows per map task, and a station holding a large share of
all rides collapses map-side. Only those counts meet the station table, and
the grid of zones x weather hours (bounded by the zone table and the time
span, independent of ride volume) meets the zone-hour counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow import NEW_YORK
from zoneflow.functions.times import local_day
from zoneflow.sources.schemas import PANEL_COLUMNS


def station_demand(clean: DataFrame) -> DataFrame:
    """Departures per (start station, start hour); NULL ids form their own group."""
    return clean.groupBy("start_station_id", "started_at_full").agg(F.count(F.lit(1)).alias("station_demand"))


def station_supply(clean: DataFrame) -> DataFrame:
    """Arrivals per (end station, end hour); NULL ids form their own group."""
    return clean.groupBy("end_station_id", "ended_at_full").agg(F.count(F.lit(1)).alias("station_supply"))


def attach_zone(counts: DataFrame, stations: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of station counts to the station table on exact id text."""
    dim = stations.select(F.col("station_id").alias(key), "zone_id")
    return counts.join(dim, on=key, how="inner")


def zone_demand(station_counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures per (zone, hour) from station departures; NULL or unknown stations drop."""
    joined = attach_zone(station_counts, stations, "start_station_id")
    return joined.groupBy("zone_id", F.col("started_at_full").alias("time")).agg(
        F.sum("station_demand").cast("long").alias("demand")
    )


def zone_supply(station_counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Arrivals per (zone, end hour) from station arrivals; NULL or unknown stations drop."""
    joined = attach_zone(station_counts, stations, "end_station_id")
    return joined.groupBy("zone_id", F.col("ended_at_full").alias("time")).agg(
        F.sum("station_supply").cast("long").alias("supply")
    )


def select_panel(df: DataFrame) -> DataFrame:
    """Fix the 18 panel columns and their order."""
    return df.select(*PANEL_COLUMNS)


def zero_fill(df: DataFrame, cols: tuple[str, ...] = ("demand", "supply")) -> DataFrame:
    """NULL counts become 0; other NULLs (such as weather) stay."""
    return df.na.fill(0, subset=list(cols))


def trip_end_counts(clean: DataFrame) -> DataFrame:
    """Departures and arrivals per (station, hour) from one pass over the trips.

    Each trip yields its two ends (start station and start hour, end station
    and end hour) from a generator, and one partial aggregation counts both,
    so the trips are scanned once and shuffled as station-hour partial counts.
    """
    ends = F.explode(
        F.array(
            F.struct(
                F.col("start_station_id").alias("station_id"),
                F.col("started_at_full").alias("time"),
                F.lit(1).alias("departure"),
            ),
            F.struct(
                F.col("end_station_id").alias("station_id"),
                F.col("ended_at_full").alias("time"),
                F.lit(0).alias("departure"),
            ),
        )
    )
    e = clean.select(ends.alias("_e")).select("_e.*").filter(F.col("station_id").isNotNull())
    return e.groupBy("station_id", "time").agg(
        F.sum("departure").cast("long").alias("demand"),
        F.sum(1 - F.col("departure")).cast("long").alias("supply"),
    )


def zone_counts_from_stations(station_counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Station-hour departures and arrivals summed per (zone, hour); unknown stations drop."""
    joined = station_counts.join(stations.select("station_id", "zone_id"), on="station_id", how="inner")
    return joined.groupBy("zone_id", "time").agg(
        F.sum("demand").cast("long").alias("demand"), F.sum("supply").cast("long").alias("supply")
    )


def daily_bikes_needed(zone_counts: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Bikes and free docks that each zone needs at the start of a day so as not to run out of either.

    ``zone_counts`` has ``demand`` and ``supply`` per zone and hour. Days are
    those of ``tz`` and start anew at a balance of 0. The balance after each hour
    is arrivals minus departures so far; ``bikes_needed`` is its greatest fall
    below 0 and ``docks_needed`` its greatest rise above.
    """
    days = zone_counts.withColumn("day", local_day("time", tz))
    so_far = Window.partitionBy("zone_id", "day").orderBy("time")
    balance = days.withColumn("balance", F.sum(F.col("supply") - F.col("demand")).over(so_far))
    return balance.groupBy("zone_id", "day").agg(
        F.sum("demand").alias("departures"),
        F.sum("supply").alias("arrivals"),
        F.greatest(F.lit(0), -F.min("balance")).cast("long").alias("bikes_needed"),
        F.greatest(F.lit(0), F.max("balance")).cast("long").alias("docks_needed"),
    )


def panel_from_trips(grid: DataFrame, clean: DataFrame, stations: DataFrame) -> DataFrame:
    """The dense panel straight from clean trips: one trip scan, then the grid join.

    Grid rows without trips count zero. Trips in an hour without weather, or at
    an unknown station, count nowhere. Weather NULLs stay; the two counts are never NULL.
    """
    counts = zone_counts_from_stations(trip_end_counts(clean), stations)
    return select_panel(zero_fill(grid.join(counts, on=["zone_id", "time"], how="left")))


def zone_time_grid(zones: DataFrame, weather: DataFrame) -> DataFrame:
    """Every zone with every weather hour; the weather series sets the time axis.

    The panel is dense by definition, so its size is zones x hours, whatever
    the number of rides. Extra weather columns are carried along.
    """
    return zones.select("zone_id", "zone_lat", "zone_lng").crossJoin(weather)
