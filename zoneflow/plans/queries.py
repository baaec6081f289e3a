"""The catalogue of queries: each is a function of (spark, root) -> DataFrame.

``root`` is the folder holding the delivered tables (``rides.parquet``,
``weather_obs.parquet``, ``lookups.parquet``, ``ride_lines.parquet``). Each
query builds its plan from the raw tables with the operators of
:mod:`zoneflow.operators`; jobs that write tables do so under the session's
shared checkpoint folder and return what they wrote.

The raw trips are parsed once for a panel: their stations and hours are
written, and the station table and the counts both read what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.times import instant_from_epoch
from zoneflow.operators import exploration as ex
from zoneflow.operators import features as feat
from zoneflow.operators import panel as pn
from zoneflow.operators import serving as sv
from zoneflow.operators import stations as st
from zoneflow.operators import trips as tr
from zoneflow.operators import weather as wx
from zoneflow.plans import jobs
from zoneflow.streaming import jobs as sj
from zoneflow.sources.readers import (
    read_csv_inferred,
    read_csv_strings,
    read_parquet,
    read_table,
    read_trip_records,
    read_weather_csv,
    read_weather_obs,
)
from zoneflow.sources.schemas import CLEAN_TRIP_COLUMNS, PANEL_COLUMNS
from zoneflow.sources.storage import new_output_dir, shared_root

TRIP_END_COLUMNS = [
    *(f"{side}_{c}" for side in ("start", "end") for c in ("station_id", "station_name", "lat", "lng")),
    "started_at_full",
    "ended_at_full",
]


# ---------------------------------------------------------------- building blocks


def trip_records(spark: SparkSession, root: str) -> DataFrame:
    """Non-malformed trip records with typed times."""
    return tr.parse_trip_records(read_trip_records(spark, root))


def clean_trip_table(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips as a lazy plan: parsed, 0-24 h rides, hour buckets."""
    return tr.clean_trips(trip_records(spark, root))


def clean_weather_table(spark: SparkSession, root: str, legacy_shift: bool = False) -> DataFrame:
    """Clean hourly city weather as a lazy plan (true or doubly shifted hours)."""
    return wx.clean_weather(read_weather_obs(spark, root), legacy_shift=legacy_shift)


def grid_station_table(spark: SparkSession, root: str) -> DataFrame:
    """The grid station table, checkpointed to the shared folder."""
    shared_root(spark)
    return st.grid_zones(st.station_endpoints(clean_trip_table(spark, root))).checkpoint()


def stored_trip_ends(spark: SparkSession, root: str) -> DataFrame:
    """Stations and hours of the clean trips, parsed once and written."""
    out = new_output_dir(spark, "trip_ends")
    jobs.write_parquet(clean_trip_table(spark, root).select(*TRIP_END_COLUMNS), out)
    return read_parquet(spark, out)


def panel_stations(clean: DataFrame) -> DataFrame:
    """The grid station table of stored trips, checkpointed to the shared folder."""
    return st.grid_zones(st.station_endpoints(clean)).checkpoint()


def panel_from(spark: SparkSession, root: str, clean: DataFrame, stations: DataFrame, legacy_shift: bool = False) -> DataFrame:
    """The dense zone-by-hour panel of given trips and stations (zones from the stations)."""
    zones = st.zone_table(stations)
    weather = clean_weather_table(spark, root, legacy_shift=legacy_shift)
    return pn.panel_from_trips(pn.zone_time_grid(zones, weather), clean, stations)


def panel_table(spark: SparkSession, root: str, legacy_shift: bool = False) -> DataFrame:
    """The dense panel over grid zones, as a lazy plan."""
    clean = stored_trip_ends(spark, root)
    return panel_from(spark, root, clean, panel_stations(clean), legacy_shift)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The model-ready feature table over the grid-zone panel."""
    return feat.build_features(panel_table(spark, root))


# ---------------------------------------------------------------- cleaning


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Job: raw trip records -> clean trips, written; returns the written table."""
    out = new_output_dir(spark, "clean_trips")
    jobs.clean_trips_job(trip_records(spark, root), out)
    return read_parquet(spark, out).select(*CLEAN_TRIP_COLUMNS)


def clean_trip_files_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Job: every headed trip CSV below ``folder`` -> clean trips, written; returns them."""
    out = new_output_dir(spark, "clean_trip_files")
    jobs.clean_trip_files_job(spark, folder, out)
    return read_parquet(spark, out).select(*CLEAN_TRIP_COLUMNS)


def merge_trip_deliveries_from_folder(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Job: the trip records and the export files below ``folder`` as one table with each trip once."""
    out = new_output_dir(spark, "merge_trip_deliveries")
    jobs.merge_deliveries_job(read_trip_records(spark, root), folder, out)
    return read_parquet(spark, f"{out}/trips")


def trip_durations(spark: SparkSession, root: str) -> DataFrame:
    """Duration and validity flag of every parsed trip record, before the duration filter."""
    return tr.trip_durations(trip_records(spark, root))


def clean_trips_preview(spark: SparkSession, root: str) -> DataFrame:
    """The 20 earliest clean trips by start time: a quick look at the cleaning output."""
    return ex.preview(clean_trip_table(spark, root), 20, "started_at")


def clean_weather(spark: SparkSession, root: str) -> DataFrame:
    """Job: raw observations -> clean hourly weather, written; returns the written table."""
    out = new_output_dir(spark, "clean_weather")
    jobs.clean_weather_job(read_weather_obs(spark, root), out)
    return read_parquet(spark, out)


def clean_weather_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Job: headed weather files below ``folder`` -> clean hourly weather, written; returns the written table."""
    out = new_output_dir(spark, "clean_weather")
    jobs.clean_weather_job(read_weather_csv(spark, folder), out)
    return read_parquet(spark, out)


def weather_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One whole observation per hour: the row with the smallest condition code."""
    return wx.dedupe_weather(read_weather_obs(spark, root), key="dt").select(
        *read_weather_obs(spark, root).columns
    )


def weather_instants(spark: SparkSession, root: str) -> DataFrame:
    """Every raw observation with the true instant of its epoch seconds."""
    return wx.weather_instants(read_weather_obs(spark, root))


def weather_time_legacy(spark: SparkSession, root: str) -> DataFrame:
    """True and doubly shifted instant of each distinct observation hour, for comparing with older outputs."""
    return wx.legacy_weather_times(read_weather_obs(spark, root))


def visibility_forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Raw and forward-filled visibility over the whole hourly series."""
    return wx.visibility_fill(read_weather_obs(spark, root))


# ---------------------------------------------------------------- stations and zones


def station_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Both complete ends of every clean trip as station records."""
    return st.station_endpoints(clean_trip_table(spark, root))


def distinct_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (id, name, latitude text, longitude text) station record."""
    return st.distinct_endpoints(station_endpoints(spark, root))


def station_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One name and numeric position per station id, derived from the trips."""
    return st.station_dimension(distinct_endpoints(spark, root))


def grid_zones(spark: SparkSession, root: str) -> DataFrame:
    """Station table with deterministic 0.05-degree grid zones, for exact downstream results."""
    return st.grid_zones(station_endpoints(spark, root))


def list_stations(spark: SparkSession, root: str) -> DataFrame:
    """Serving: all stations with their zone and coordinates."""
    return sv.list_stations(grid_zones(spark, root))


def list_zones(spark: SparkSession, root: str) -> DataFrame:
    """Serving: all zones with their centre positions (mean of their stations)."""
    return sv.list_zones(st.zone_table(grid_zones(spark, root)))


def nearest_centroid_zones(spark: SparkSession, root: str) -> DataFrame:
    """Each station's nearest zone centre and the distance to it."""
    stations = grid_station_table(spark, root)
    return st.nearest_centre(stations, st.zone_table(stations))


def station_zone_links(spark: SparkSession, root: str) -> DataFrame:
    """Each station paired with its zone centre, for drawing links on the map."""
    stations = grid_station_table(spark, root)
    return st.station_zone_links(stations, st.zone_table(stations))


def build_zones(spark: SparkSession, root: str) -> DataFrame:
    """Job: stations of the clean trips clustered into 50 k-means zones; returns the station table."""
    base = new_output_dir(spark, "build_zones")
    jobs.kmeans_zones_job(clean_trip_table(spark, root), f"{base}/stations", f"{base}/zones")
    return read_parquet(spark, f"{base}/stations")


def choose_zone_count(spark: SparkSession, root: str) -> DataFrame:
    """Job: clusterings of the stations into 10 to 50 zones, to settle how many the panel should have."""
    out = new_output_dir(spark, "choose_zone_count")
    jobs.zone_count_job(grid_station_table(spark, root), out)
    return read_parquet(spark, out)


def zone_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Job: the zone table (k-means centres) of the clustering job."""
    base = new_output_dir(spark, "build_zones")
    jobs.kmeans_zones_job(clean_trip_table(spark, root), f"{base}/stations", f"{base}/zones")
    return read_parquet(spark, f"{base}/zones")


# ---------------------------------------------------------------- counts and panel


def station_demand(spark: SparkSession, root: str) -> DataFrame:
    """Departures per start station and start hour."""
    return pn.station_demand(clean_trip_table(spark, root))


def station_supply(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per end station and end hour."""
    return pn.station_supply(clean_trip_table(spark, root))


def zone_demand(spark: SparkSession, root: str) -> DataFrame:
    """Departures per grid zone and hour."""
    return pn.zone_demand(station_demand(spark, root), grid_zones(spark, root))


def zone_supply(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per grid zone and hour."""
    return pn.zone_supply(station_supply(spark, root), grid_zones(spark, root))


def zone_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Departures and arrivals per grid zone and hour, wherever either occurs."""
    clean = stored_trip_ends(spark, root)
    return pn.zone_counts_from_stations(pn.trip_end_counts(clean), panel_stations(clean))


def daily_bikes_needed(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and day, the bikes and free docks needed at its start so that neither runs out."""
    return pn.daily_bikes_needed(zone_hour_counts(spark, root))


def zone_time_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every zone crossed with every clean weather hour: the panel's skeleton."""
    zones = st.zone_table(grid_station_table(spark, root))
    weather = clean_weather_table(spark, root).select("time")
    return pn.zone_time_grid(zones, weather)


def zone_hour_panel(spark: SparkSession, root: str) -> DataFrame:
    """Job: grid stations and zones, then the dense panel; all written, panel returned."""
    base = new_output_dir(spark, "zone_hour_panel")
    clean = stored_trip_ends(spark, root)
    jobs.grid_stations_job(clean, f"{base}/stations", f"{base}/zones")
    stations = read_parquet(spark, f"{base}/stations")
    zones = read_parquet(spark, f"{base}/zones")
    weather = clean_weather_table(spark, root)
    jobs.panel_job(clean, weather, stations, zones, f"{base}/panel")
    return read_parquet(spark, f"{base}/panel").select(*PANEL_COLUMNS)


def legacy_time_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel rebuilt on doubly shifted weather hours, to reproduce outputs made before the correction."""
    return panel_table(spark, root, legacy_shift=True)


def build_zone_panel(spark: SparkSession, root: str) -> DataFrame:
    """Job: k-means stations and zones, the panel over them, and its CSV export, all written."""
    base = new_output_dir(spark, "build_zone_panel")
    clean = stored_trip_ends(spark, root)
    jobs.kmeans_zones_job(clean, f"{base}/stations", f"{base}/zones")
    stations = read_parquet(spark, f"{base}/stations")
    zones = read_parquet(spark, f"{base}/zones")
    jobs.clean_weather_job(read_weather_obs(spark, root), f"{base}/weather")
    weather = read_parquet(spark, f"{base}/weather")
    jobs.panel_job(clean, weather, stations, zones, f"{base}/panel")
    panel = read_parquet(spark, f"{base}/panel").select(*PANEL_COLUMNS)
    jobs.panel_csv_export_job(panel, f"{base}/export")
    return panel


def panel_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Job: the panel as headed CSV text, read back with every column as text."""
    out = new_output_dir(spark, "panel_csv_export")
    jobs.panel_csv_export_job(panel_table(spark, root), out)
    return read_csv_strings(spark, out)


def features_from_export(spark: SparkSession, root: str) -> DataFrame:
    """Job: the feature table as built from the panel's CSV export, whose column types are inferred."""
    out = new_output_dir(spark, "panel_csv_export")
    jobs.panel_csv_export_job(panel_table(spark, root), out)
    return feat.build_features(read_csv_inferred(spark, out))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of each preparation stage, from raw trips to the panel."""
    out = new_output_dir(spark, "clean_trips")
    trip_rows = jobs.clean_trips_job(trip_records(spark, root), out).figures
    clean = read_parquet(spark, out)
    stations = panel_stations(clean)
    zones = st.zone_table(stations)
    weather_hours = read_weather_obs(spark, root).select("dt").distinct()
    counts = ex.stage_counts(
        {
            "clean_weather": weather_hours,
            "stations": stations,
            "zones": zones,
            "panel": panel_from(spark, root, clean, stations),
        }
    )
    trip_counts = spark.createDataFrame(
        [("raw_trips", trip_rows["rows_before_filter"]), ("clean_trips", trip_rows["rows_after_filter"])], "stage string, row_count long"
    )
    grid = (
        counts.filter(F.col("stage").isin("zones", "clean_weather"))
        .agg(F.product("row_count").cast("long").alias("row_count"))
        .select(F.lit("zone_time_grid").alias("stage"), "row_count")
    )
    return trip_counts.unionByName(counts).unionByName(grid)


def trip_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What became of both ends of every raw trip record, from malformed to counted in the panel."""
    hours = read_weather_obs(spark, root).select(instant_from_epoch("dt").alias("time"))
    return ex.trip_reconciliation(tr.judge_trip_records(read_trip_records(spark, root)), grid_station_table(spark, root), hours)


# ---------------------------------------------------------------- features and forecasting


def net_demand(spark: SparkSession, root: str) -> DataFrame:
    """Net demand label per zone and hour: departures minus arrivals."""
    return feat.net_demand(panel_table(spark, root)).select("zone_id", "time", "label")


def net_supply(spark: SparkSession, root: str) -> DataFrame:
    """Net supply per zone and hour as the map shows it: arrivals minus departures."""
    return feat.net_supply(panel_table(spark, root)).select("zone_id", "time", "net_supply")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """UTC hour, weekday, month and weekend flag of each panel hour."""
    return feat.calendar_features(panel_table(spark, root)).select(
        "zone_id", "time", "hour", "day_of_week", "month", "is_weekend"
    )


def weather_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Numeric code of each weather condition, in alphabetical order."""
    return feat.encode_weather(read_weather_obs(spark, root))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Net demand 1, 24 and 168 rows earlier in the same zone."""
    labelled = feat.net_demand(panel_table(spark, root))
    return feat.lag_features(labelled).select("zone_id", "time", "label", "lag_1", "lag_24", "lag_168")


def rolling_mean_3h(spark: SparkSession, root: str) -> DataFrame:
    """Mean net demand over the current and two previous rows of the zone."""
    return feat.rolling_mean(feat.net_demand(panel_table(spark, root)), 3).select("zone_id", "time", "rolling_3h_mean")


def rolling_max_24h(spark: SparkSession, root: str) -> DataFrame:
    """Largest net demand over the current and 23 previous rows of the zone."""
    return feat.rolling_max(feat.net_demand(panel_table(spark, root)), 24).select("zone_id", "time", "rolling_24h_max")


def first_difference(spark: SparkSession, root: str) -> DataFrame:
    """Change of net demand from the zone's previous row."""
    return feat.first_difference(feat.net_demand(panel_table(spark, root))).select("zone_id", "time", "delta_1h")


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """The model-ready table: label, zone, calendar, lag and rolling features."""
    return feature_table(spark, root)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Each feature row tagged train (before 2023-10-01 UTC) or test."""
    return feat.time_split(feature_table(spark, root)).select("zone_id", "time", "split")


def split_time_ranges(spark: SparkSession, root: str) -> DataFrame:
    """First and last hour and row count of the train and test sets."""
    return feat.split_time_ranges(feat.time_split(feature_table(spark, root)))


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 13 model features of each row as one ordered array of doubles."""
    return feat.feature_arrays(feature_table(spark, root))


def _stored_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table, written once for the many passes of a fit."""
    out = new_output_dir(spark, "features")
    jobs.write_parquet(feature_table(spark, root), out)
    return read_parquet(spark, out)


def forecast_net_demand(spark: SparkSession, root: str) -> DataFrame:
    """Job: fit, save, score and measure the forecaster; one row of four error measures."""
    _, _, report = jobs.forecast_job(_stored_features(spark, root), f"{new_output_dir(spark, 'forecast')}/model")
    m = report.figures["metrics"]
    return spark.createDataFrame(
        [(float(m["rmse"]), float(m["mae"]), float(m["r2"]), float(m["median_ae"]))],
        "rmse double, mae double, r2 double, median_ae double",
    )


def forecast_day_ahead(spark: SparkSession, root: str) -> DataFrame:
    """Job: net demand of each zone-hour as forecast a day before, for the test period and the next 24 hours."""
    base = new_output_dir(spark, "forecast_day_ahead")
    jobs.day_ahead_job(zone_hour_panel(spark, root), f"{base}/model", f"{base}/forecasts")
    return read_parquet(spark, f"{base}/forecasts")


# ---------------------------------------------------------------- serving


def zone_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Serving: every zone's panel row at exactly the requested instant."""
    return sv.zone_snapshot(panel_table(spark, root))


def zone_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every zone with its counts at the requested instant (NULL when none)."""
    clean = stored_trip_ends(spark, root)
    stations = panel_stations(clean)
    snapshot = sv.zone_snapshot(panel_from(spark, root, clean, stations))
    return sv.zone_metrics(st.zone_table(stations), snapshot)


def station_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every station with its zone's counts at the requested instant."""
    clean = stored_trip_ends(spark, root)
    stations = panel_stations(clean)
    snapshot = sv.zone_snapshot(panel_from(spark, root, clean, stations))
    return sv.station_metrics(stations, snapshot)


def snapshot_json(spark: SparkSession, root: str) -> DataFrame:
    """Serving response: each zone's snapshot row as a JSON object of strings."""
    return sv.snapshot_json(sv.zone_snapshot(panel_table(spark, root)))


def lookup_instants(spark: SparkSession, root: str) -> DataFrame:
    """Each logged request's time text as an instant, repairing a '+' lost to URL decoding."""
    return sv.lookup_instants(read_table(spark, root, "lookups"))


def picker_instants(spark: SparkSession, root: str) -> DataFrame:
    """The map's New York date and hour pickers as the requested instant."""
    return sv.picker_instants(read_table(spark, root, "lookups"))


def batch_zone_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All logged requests answered at once: the zone counts at each request's instant."""
    requests = sv.lookup_instants(read_table(spark, root, "lookups"))
    return sv.snapshots_for_requests(requests, panel_table(spark, root))


def imbalance_extent(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, the most negative and most positive zone net supply."""
    return sv.imbalance_extent(panel_table(spark, root))


def imbalance_score(spark: SparkSession, root: str) -> DataFrame:
    """Each zone-hour net supply on its hour's diverging colour scale, from 0 to 1."""
    return sv.imbalance_score(panel_table(spark, root))


def weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, the city weather shown beside the map."""
    return sv.weather_summary(panel_table(spark, root))


def serve_map_views(spark: SparkSession, root: str) -> DataFrame:
    """Job: store stations, zones, panel and hourly views once, then answer every logged request from them."""
    out = new_output_dir(spark, "serving")
    jobs.serving_tables_job(stored_trip_ends(spark, root), clean_weather_table(spark, root), out)
    return sv.answer_map_requests(sv.lookup_instants(read_table(spark, root, "lookups")), read_parquet(spark, f"{out}/views"))


# ---------------------------------------------------------------- exploration


def weather_categories(spark: SparkSession, root: str) -> DataFrame:
    """The distinct weather conditions of the panel with their number of hours."""
    return ex.weather_categories(panel_table(spark, root))


def zone_month_slice(spark: SparkSession, root: str) -> DataFrame:
    """One zone's net demand, counts and condition for one UTC month, for plotting."""
    return ex.zone_month_slice(panel_table(spark, root))


def weather_demand_effect(spark: SparkSession, root: str) -> DataFrame:
    """Departures under each weather condition against the usual ones at that season and time of day."""
    return ex.weather_demand_effect(clean_trip_table(spark, root), read_weather_obs(spark, root))


def zone_flows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips, share and mean duration for every pair of start and end zone."""
    return ex.zone_flows(clean_trip_table(spark, root), grid_station_table(spark, root))


def weather_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's hourly weather collapsed into intervals of unchanged condition."""
    return ex.weather_runs(panel_table(spark, root)).select("zone_id", "weather_main", "start_time", "end_time")


def weather_run_colors(spark: SparkSession, root: str) -> DataFrame:
    """Weather runs tagged with their display colour."""
    runs = ex.weather_runs(panel_table(spark, root))
    return ex.weather_run_colors(runs).select("zone_id", "weather_main", "start_time", "end_time", "color")


def zone_month_weather_bands(spark: SparkSession, root: str) -> DataFrame:
    """Coloured weather bands of one zone-month, behind its net demand series."""
    return ex.zone_month_weather_bands(ex.zone_month_slice(panel_table(spark, root)))


# ---------------------------------------------------------------- streaming and incremental jobs


def _arriving(root: str, name: str) -> sj.StreamSource:
    """A table as a stream; the pattern matches it as one file and as a folder of part files."""
    return sj.StreamSource(f"{root}/{name}.parque[t]")


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_output_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def stream_clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Streaming job over the trip records; run, then restarted from its checkpoint."""
    table, checkpoint = _stream_dirs(spark, "stream_clean_trips")
    source = _arriving(root, "rides")
    for _ in range(2):
        sj.stream_clean_trips(spark, source, table, checkpoint)
    return read_parquet(spark, table).select(*CLEAN_TRIP_COLUMNS)


def stream_station_hour_demand(spark: SparkSession, root: str) -> DataFrame:
    """Streaming job: running departures per start station and hour; run, then restarted."""
    table, checkpoint = _stream_dirs(spark, "stream_station_hour_demand")
    source = _arriving(root, "rides")
    for _ in range(2):
        counts = sj.stream_station_hour_demand(spark, source, table, checkpoint)
    return counts.read().select("start_station_id", "started_at_full", "station_demand")


def _stored_grid_stations(spark: SparkSession, root: str) -> DataFrame:
    path = new_output_dir(spark, "grid_stations")
    st_path = f"{path}/stations"
    jobs.write_parquet(st.grid_zones(st.station_endpoints(clean_trip_table(spark, root))), st_path)
    return read_parquet(spark, st_path)


def stream_zone_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming job: running departures and arrivals per zone and hour; run, then restarted."""
    stations = _stored_grid_stations(spark, root)
    table, checkpoint = _stream_dirs(spark, "stream_zone_hour_counts")
    source = _arriving(root, "rides")
    for _ in range(2):
        counts = sj.stream_zone_hour_counts(spark, source, stations, table, checkpoint)
    return counts.read().select("zone_id", "time", "demand", "supply")


def stream_panel_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Streaming job: the stored zone-hour panel, renewed where arriving trips change it; run, then restarted."""
    clean = clean_trip_table(spark, root)
    base = new_output_dir(spark, "stream_panel_refresh")
    jobs.grid_stations_job(clean, f"{base}/stations", f"{base}/zones")
    jobs.clean_weather_job(read_weather_obs(spark, root), f"{base}/weather")
    grid = pn.zone_time_grid(read_parquet(spark, f"{base}/zones"), read_parquet(spark, f"{base}/weather"))
    for _ in range(2):
        panel = sj.stream_panel_refresh(
            spark, _arriving(root, "rides"), read_parquet(spark, f"{base}/stations"), grid, f"{base}/table", f"{base}/checkpoint"
        )
    return panel.read().select(*PANEL_COLUMNS)


def stream_weather_hours(spark: SparkSession, root: str) -> DataFrame:
    """Streaming job: one weather row per hour as observations arrive; run, then restarted."""
    table, checkpoint = _stream_dirs(spark, "stream_weather_hours")
    source = _arriving(root, "weather_obs")
    for _ in range(2):
        sj.stream_weather_hours(spark, source, table, checkpoint)
    return read_parquet(spark, table)


def stream_lookup_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Streaming request answering against the stored panel; run, then restarted."""
    panel_path = new_output_dir(spark, "panel")
    jobs.write_parquet(panel_table(spark, root), panel_path)
    panel = read_parquet(spark, panel_path)
    table, checkpoint = _stream_dirs(spark, "stream_lookup_snapshots")
    source = _arriving(root, "lookups")
    for _ in range(2):
        sj.stream_lookup_snapshots(spark, source, panel, table, checkpoint)
    return read_parquet(spark, table).select("lookup_id", "zone_id", "time", "demand", "supply")


def zone_counts_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Incremental job: merge each start month of trips into stored zone-hour counts.

    Every month is applied in order, then the first month is applied again,
    which the applied-batch log turns into a no-op.
    """
    stations = _stored_grid_stations(spark, root)
    base = new_output_dir(spark, "zone_counts_upsert")
    jobs.clean_trips_job(trip_records(spark, root), f"{base}/clean_trips", by_month=True)
    clean = read_parquet(spark, f"{base}/clean_trips")
    table = sj.upsert_zone_counts_by_month(spark, clean, stations, f"{base}/counts")
    first = table.applied().orderBy("seq").select("batch").first()
    if first is not None:
        sj.upsert_zone_counts_by_month(spark, clean, stations, f"{base}/counts", months=[first["batch"].removeprefix("month-")])
    return table.read()
