"""Structured Streaming jobs over arriving trips, weather and map requests.

Every job runs with a checkpoint folder, so it can be stopped and started
again without losing or repeating output:

* append jobs (clean trips, trips from files, weather hours, request
  answers) write through Spark's file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* running counts keep their totals in Spark's state store (no watermark:
  late rows still count in their own hour, and no hour is closed early) and
  hand each micro-batch's updated keys to a :class:`KeyedTable`, whose
  applied-batch log makes replays harmless.

``run`` drives a query to the end of the data available now and returns;
calling it again with the same checkpoint continues where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import NEW_YORK
from zoneflow.functions.times import instant_from_epoch
from zoneflow.operators import serving as sv
from zoneflow.operators import trips as tr
from zoneflow.sources.schemas import (
    CLEAN_TRIP_COLUMNS,
    CLEAN_WEATHER_COLUMNS,
    RAW_TRIP_SCHEMA,
    WEATHER_SCHEMA,
)
from zoneflow.streaming.tables import KeyedTable

LOOKUP_SCHEMA = (
    "lookup_id bigint, received_at timestamp, time_param string, "
    "pick_year int, pick_month int, pick_day int, pick_hour int"
)


@dataclass
class StreamSource:
    """A folder of arriving files, or a path pattern that matches files or folders."""

    folder: str
    max_files_per_trigger: int | None = None

    def options(self) -> dict[str, str]:
        return {"maxFilesPerTrigger": str(self.max_files_per_trigger)} if self.max_files_per_trigger else {}


def read_trip_stream(spark: SparkSession, source: StreamSource) -> DataFrame:
    """Arriving Parquet trip records as the 13 text fields."""
    return spark.readStream.schema(RAW_TRIP_SCHEMA).options(**source.options()).parquet(source.folder)


def read_trip_file_stream(spark: SparkSession, source: StreamSource) -> DataFrame:
    """Arriving headed trip CSV files below a folder; each file's first line is its header."""
    opts = source.options()
    opts.update(header="true", mode="DROPMALFORMED", recursiveFileLookup="true", enforceSchema="true", escape='"')
    return spark.readStream.schema(RAW_TRIP_SCHEMA).options(**opts).csv(source.folder)


def read_weather_stream(spark: SparkSession, source: StreamSource) -> DataFrame:
    return spark.readStream.schema(WEATHER_SCHEMA).options(**source.options()).parquet(source.folder)


def read_lookup_stream(spark: SparkSession, source: StreamSource) -> DataFrame:
    return spark.readStream.schema(LOOKUP_SCHEMA).options(**source.options()).parquet(source.folder)


def run(query) -> None:
    """Wait for a query started with an available-now trigger, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_table(stream: DataFrame, table: str, checkpoint: str, name: str):
    """Start an exactly-once append of ``stream`` to the Parquet table at ``table``."""
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(name)
        .start(table)
    )


def clean_trip_stream(records: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Streaming cleaning: the same narrow parse, filter and bucketing as the batch job."""
    return tr.clean_trips(tr.parse_trip_records(records, tz)).select(*CLEAN_TRIP_COLUMNS)


def stream_clean_trips(spark: SparkSession, source: StreamSource, table: str, checkpoint: str) -> None:
    """Clean trip records as they arrive and append them to the clean trip table."""
    run(append_to_table(clean_trip_stream(read_trip_stream(spark, source)), table, checkpoint, "clean_trips"))


def stream_trip_files(spark: SparkSession, source: StreamSource, table: str, checkpoint: str) -> None:
    """Pick up new trip export files, parse and clean them, append the trips.

    The file source remembers which files it has processed in its
    checkpoint, so a file is processed once even across restarts.
    """
    stream = clean_trip_stream(read_trip_file_stream(spark, source))
    run(append_to_table(stream, table, checkpoint, "trip_files"))


def _merge_updates(table: KeyedTable):
    def merge(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint numbers its batches from 0 again, but is a query with an id of its own.
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        table.replace_keys(batch, batch=f"{query_id}-{batch_id}")

    return merge


def running_counts(counts: DataFrame, table: KeyedTable, checkpoint: str, name: str):
    """Start a query that keeps ``table`` equal to the running ``counts`` aggregation."""
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_merge_updates(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )


def stream_station_hour_demand(spark: SparkSession, source: StreamSource, table_path: str, checkpoint: str) -> KeyedTable:
    """Running departures per (start station, start hour) as trips arrive."""
    clean = clean_trip_stream(read_trip_stream(spark, source))
    counts = clean.groupBy("start_station_id", "started_at_full").agg(F.count(F.lit(1)).alias("station_demand"))
    table = KeyedTable(
        spark, table_path, "start_station_id string, started_at_full timestamp, station_demand long",
        keys=["start_station_id", "started_at_full"], time="started_at_full",
    )
    run(running_counts(counts, table, checkpoint, "station_hour_demand"))
    return table


def zone_hour_increments(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """One (zone, hour, departures, arrivals) row per trip end at a known station.

    Both ends of a trip come out of one generator and meet the station table
    in a single join. The station table is a fixed dimension, one row per station.
    """
    ends = F.explode(
        F.array(
            F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at_full").alias("time"), F.lit(1).alias("demand"), F.lit(0).alias("supply")),
            F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at_full").alias("time"), F.lit(0).alias("demand"), F.lit(1).alias("supply")),
        )
    )
    e = clean.select(ends.alias("_e")).select("_e.*")
    return e.join(stations.select("station_id", "zone_id"), on="station_id", how="inner").select("zone_id", "time", "demand", "supply")


def zone_hour_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored departures and arrivals per (zone, hour) at ``path``."""
    return KeyedTable(spark, path, "zone_id int, time timestamp, demand long, supply long", keys=["zone_id", "time"], time="time")


def sum_zone_hours(increments: DataFrame) -> DataFrame:
    return increments.groupBy("zone_id", "time").agg(
        F.sum("demand").cast("long").alias("demand"), F.sum("supply").cast("long").alias("supply")
    )


def stream_zone_hour_counts(
    spark: SparkSession, source: StreamSource, stations: DataFrame, table_path: str, checkpoint: str
) -> KeyedTable:
    """Running departures and arrivals per (zone, hour) from arriving trips."""
    clean = clean_trip_stream(read_trip_stream(spark, source))
    counts = sum_zone_hours(zone_hour_increments(clean, stations))
    table = zone_hour_table(spark, table_path)
    run(running_counts(counts, table, checkpoint, "zone_hour_counts"))
    return table


def stream_panel_refresh(
    spark: SparkSession, source: StreamSource, stations: DataFrame, grid: DataFrame, path: str, checkpoint: str
) -> KeyedTable:
    """Keep the stored zone-hour panel fresh as trips arrive, in any order and any batches.

    ``grid`` has every zone with every weather hour (see
    :func:`zoneflow.operators.panel.zone_time_grid`). The panel starts with its
    rows and counts of 0. Each batch adds its departures and arrivals to the
    stored counts, and then renews the panel rows of just the zone-hours that it
    touched. Both steps are logged by batch, so one that is applied again, or
    was cut off between them, ends in the same panel.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in grid.schema)
    panel = KeyedTable(spark, f"{path}/panel", f"{schema}, demand long, supply long", keys=["zone_id", "time"], time="time")
    panel.replace_keys(grid.withColumn("demand", F.lit(0)).withColumn("supply", F.lit(0)), batch="start")
    counts = zone_hour_table(spark, f"{path}/counts")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        increments = f"{path}/increments/{name}"
        sum_zone_hours(zone_hour_increments(batch, stations)).write.mode("overwrite").parquet(increments)
        touched = spark.read.parquet(increments)
        counts.add_counts(touched, batch=name)
        rows = panel.rows_of(touched).drop("demand", "supply").join(counts.rows_of(touched), ["zone_id", "time"])
        panel.replace_keys(rows, batch=name)

    clean = clean_trip_stream(read_trip_stream(spark, source))
    query = clean.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    run(query.queryName("panel_refresh").start())
    return panel


def stream_weather_hours(spark: SparkSession, source: StreamSource, table: str, checkpoint: str) -> None:
    """Keep one weather row per hour as observations arrive; a repeated hour adds no row.

    De-duplication keeps the seen hours in the state store (one entry per
    hour of the series), so repeated and late deliveries are dropped.
    """
    obs = read_weather_stream(spark, source).dropDuplicates(["dt"])
    hours = obs.withColumn("time", instant_from_epoch("dt")).select(*CLEAN_WEATHER_COLUMNS)
    run(append_to_table(hours, table, checkpoint, "weather_hours"))


def stream_lookup_snapshots(
    spark: SparkSession, source: StreamSource, panel: DataFrame, table: str, checkpoint: str, salt_buckets: int = 32
) -> None:
    """Answer map requests as they arrive with the zone counts at each requested instant.

    The panel is fixed: it is grouped once into one row per hour holding that
    hour's zone counts, and checkpointed before the stream starts, so
    micro-batches read the stored table instead of regrouping the panel. In
    each micro-batch those rows are repeated for ``salt_buckets`` salts, so a
    hot hour's requests spread over tasks; each request meets its hour's row
    in a stream-static join and the zones are exploded map-side.
    """
    requests = sv.lookup_instants(read_lookup_stream(spark, source)).filter(F.col("instant").isNotNull())
    requests = requests.withColumn("_salt", F.pmod(F.xxhash64("lookup_id"), F.lit(salt_buckets)).cast("int"))
    per_hour = panel.groupBy("time").agg(F.collect_list(F.struct("zone_id", "demand", "supply")).alias("_zones")).checkpoint()
    salted = per_hour.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    answered = requests.join(
        salted, (requests["instant"] == salted["time"]) & (requests["_salt"] == salted["_salt"]), "inner"
    )
    rows = answered.select("lookup_id", F.explode("_zones").alias("_z"), "time").select(
        "lookup_id", "_z.zone_id", "time", "_z.demand", "_z.supply"
    )
    run(append_to_table(rows, table, checkpoint, "lookup_snapshots"))


def upsert_zone_counts_by_month(
    spark: SparkSession, clean_by_month: DataFrame, stations: DataFrame, table_path: str, months: list[str] | None = None
) -> KeyedTable:
    """Merge each month of clean trips (by start month) into the stored zone-hour counts.

    ``clean_by_month`` is a clean trip table partitioned by ``start_month``
    (see :func:`zoneflow.plans.jobs.clean_trips_job`), so each month's batch
    reads only its own partition. Each month is one batch: its trips are
    counted per zone and hour and added to the stored counts of the keys it
    touches. The applied-batch log makes a re-run of a month a no-op.
    Records whose start time does not parse belong to no month and count
    nowhere. ``months`` (``yyyy-MM``) defaults to every month present, in
    order.
    """
    table = zone_hour_table(spark, table_path)
    if months is None:
        months = [r[0] for r in clean_by_month.select("start_month").distinct().orderBy("start_month").collect() if r[0] is not None]
    for m in months:
        batch = clean_by_month.filter(F.col("start_month") == m).drop("start_month")
        table.add_counts(sum_zone_hours(zone_hour_increments(batch, stations)), batch=f"month-{m}")
    return table
