"""End-to-end batch jobs: each reads its inputs, writes its tables, and reports.

Jobs write whole tables with ``mode("overwrite")`` and hand back the written
table read from storage, which cuts the lineage: a lost executor afterwards
costs a re-read of Parquet, not a recomputation from raw records. Row counts
are gathered with ``observe`` during the write itself, so reporting costs no
extra pass over the data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zoneflow import NEW_YORK
from zoneflow.functions.times import local_month
from zoneflow.operators import exploration as ex
from zoneflow.operators import features as feat
from zoneflow.operators import forecast as fc
from zoneflow.operators import panel as pn
from zoneflow.operators import serving as sv
from zoneflow.operators import stations as st
from zoneflow.operators import trips as tr
from zoneflow.operators import weather as wx
from zoneflow.sources.readers import read_parquet, read_trips_csv, read_trips_csv_with_rejects
from zoneflow.sources.schemas import CLEAN_TRIP_COLUMNS
from zoneflow.sources.sinks import verify_export, write_csv, write_parquet

log = logging.getLogger("zoneflow")


@dataclass
class JobReport:
    """What a job wrote and the figures it reports."""

    name: str
    outputs: dict[str, str] = field(default_factory=dict)
    figures: dict[str, object] = field(default_factory=dict)

    def log(self) -> "JobReport":
        log.info("%s: %s %s", self.name, self.figures, self.outputs)
        return self


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def clean_trips_job(records: DataFrame, out: str, by_month: bool = False) -> JobReport:
    """Parsed trip records -> clean trips at ``out``; reports rows before and after the filter.

    ``records`` are the non-malformed parsed rows (see
    :func:`zoneflow.operators.trips.parse_trip_records`). The write consumes
    every column, so malformed-row detection of CSV sources sees full rows.
    With ``by_month`` the table is partitioned by the New York start month
    (``start_month=yyyy-MM`` folders), so monthly jobs read only their month.
    """
    parsed, before = _counted(records, "parsed_trips")
    clean, after = _counted(tr.clean_trips(parsed), "clean_trips")
    if by_month:
        write_parquet(clean.withColumn("start_month", local_month("started_at")), out, partition_by=["start_month"])
    else:
        write_parquet(clean, out)
    report = JobReport("clean_trips", {"clean_trips": out})
    report.figures = {"rows_before_filter": before.get["rows"], "rows_after_filter": after.get["rows"]}
    return report.log()


def clean_trip_files_job(spark: SparkSession, folder: str, out: str, tz: str = NEW_YORK) -> JobReport:
    """Every headed trip CSV below ``folder`` -> clean trips at ``out``."""
    records = tr.parse_trip_records(read_trips_csv(spark, folder), tz)
    report = clean_trips_job(records, out)
    report.name = "clean_trip_files"
    return report.log()


def clean_weather_job(obs: DataFrame, out: str, legacy_shift: bool = False) -> JobReport:
    """Raw weather observations -> clean hourly weather at ``out``; reports its row count."""
    weather, rows = _counted(wx.clean_weather(obs, legacy_shift=legacy_shift), "clean_weather")
    write_parquet(weather, out)
    return JobReport("clean_weather", {"clean_weather": out}, {"rows": rows.get["rows"]}).log()


def grid_stations_job(clean: DataFrame, stations_out: str, zones_out: str) -> JobReport:
    """Clean trips -> the grid station table and its zone table, both written."""
    stations = st.grid_zones(st.station_endpoints(clean))
    write_parquet(stations, stations_out)
    written = read_parquet(clean.sparkSession, stations_out)
    zones, nz = _counted(st.zone_table(written), "zones")
    write_parquet(zones, zones_out)
    report = JobReport("grid_stations", {"stations": stations_out, "zones": zones_out})
    report.figures = {"zones": nz.get["rows"]}
    return report.log()


def kmeans_zones_job(
    clean: DataFrame, stations_out: str, zones_out: str, k: int = st.DEFAULT_K, seed: int = st.DEFAULT_SEED
) -> JobReport:
    """Clean trips -> stations clustered into at most ``k`` k-means zones, both written.

    The station dimension is written first, so the iterative fit reads a
    small stored table instead of recomputing it from the trips each pass.
    """
    spark = clean.sparkSession
    dim_path = stations_out.rstrip("/") + "_dimension"
    write_parquet(st.station_dimension(st.distinct_endpoints(st.station_endpoints(clean))), dim_path)
    dim = read_parquet(spark, dim_path).cache()
    try:
        model = st.fit_zones(dim, k=k, seed=seed)
        assigned, n = _counted(st.assign_zones(dim, model), "stations")
        write_parquet(assigned.select("station_id", "station_name", "station_lat", "station_lng", "zone_id"), stations_out)
        write_parquet(st.zone_centroids(spark, model), zones_out)
    finally:
        dim.unpersist()
    report = JobReport("build_zones", {"stations": stations_out, "zones": zones_out})
    report.figures = {"stations": n.get["rows"], "zones": len(model.clusterCenters())}
    return report.log()


def panel_job(clean: DataFrame, weather: DataFrame, stations: DataFrame, zones: DataFrame, out: str) -> JobReport:
    """Clean trips, clean weather, stations and zones -> the dense panel at ``out``.

    Each file is sorted by time (a local sort, no shuffle), so the Parquet
    row-group statistics let a snapshot's pushed time filter skip most of
    the table.
    """
    grid = pn.zone_time_grid(zones, weather)
    panel, rows = _counted(pn.panel_from_trips(grid, clean, stations), "panel")
    write_parquet(ex.sort_by_time(panel, within_partitions=True), out)
    return JobReport("zone_hour_panel", {"panel": out}, {"rows": rows.get["rows"]}).log()


def panel_csv_export_job(panel: DataFrame, out: str, tz: str = NEW_YORK, single_file: bool = False) -> JobReport:
    """Write the panel as headed CSV text and re-read it as text; reports rows and columns."""
    write_csv(panel, out, tz=tz, single_file=single_file)
    found = verify_export(panel.sparkSession, out).first()
    figures = {"rows": found["row_count"], "columns": found["columns"]}
    return JobReport("panel_csv_export", {"export": out}, figures).log()


def forecast_job(
    features: DataFrame, model_out: str, split_at: str = feat.SPLIT_AT, **params
) -> tuple[object, DataFrame, JobReport]:
    """Split the feature rows, fit on train, save the model, score test, measure errors.

    Returns the fitted model, the scored test rows and a report with each
    split's time range and the four error measures.
    """
    split = feat.time_split(features, split_at)
    ranges = {r["split"]: (r["first_time"], r["last_time"], r["rows"]) for r in feat.split_time_ranges(split).collect()}
    train, test = feat.train_test(features, split_at)
    model = fc.train_forecaster(train, **params)
    fc.save_model(model, model_out)
    scored = fc.predict(model, test)
    metrics = fc.regression_metrics(scored).first().asDict()
    report = JobReport("forecast_net_demand", {"model": model_out}, {"splits": ranges, "metrics": metrics})
    return model, scored, report.log()


def day_ahead_job(panel: DataFrame, model_out: str, forecasts_out: str, split_at: str = feat.SPLIT_AT, **params) -> JobReport:
    """Forecast net demand a day ahead, from ``split_at`` to 24 hours after the panel's end.

    The model is fitted on the rows before ``split_at`` and saved. The
    forecasts (``zone_id``, ``time``, ``label``, ``prediction``) are written with
    NULL labels for the hours to come. The report has the error measures over
    the labelled ones. Zones without a label a day before the split are
    forecast from a mean of 0. A leaf of a tree holds at least a thousandth of
    the rows, as single hours are mostly chance.
    """
    known = feat.net_demand(panel).select("zone_id", "time", "label")
    rows = feat.day_ahead_features(known.unionByName(feat.next_hours(panel), allowMissingColumns=True))
    path = forecasts_out.rstrip("/") + "_features"
    write_parquet(rows, path)
    train, ahead = feat.train_test(read_parquet(panel.sparkSession, path), split_at)
    train = feat.drop_incomplete(train, ["label", *feat.DAY_AHEAD_COLUMNS])
    params.setdefault("min_instances", max(1, train.count() // 1000))
    model = fc.train_forecaster(train, features=feat.DAY_AHEAD_COLUMNS, **params)
    fc.save_model(model, model_out)
    scored = fc.predict(model, ahead.na.fill(0.0, feat.DAY_AHEAD_COLUMNS))
    write_parquet(scored.select("zone_id", "time", "label", "prediction"), forecasts_out)
    metrics = fc.regression_metrics(read_parquet(panel.sparkSession, forecasts_out).where("label IS NOT NULL")).first().asDict()
    return JobReport("forecast_day_ahead", {"model": model_out, "forecasts": forecasts_out}, {"metrics": metrics}).log()


def merge_deliveries_job(records: DataFrame, folder: str, out: str, tz: str = NEW_YORK) -> JobReport:
    """Raw trip records and the trip export files below ``folder`` -> one table with each trip once.

    Writes below ``out``:

    * ``trips``: the merged trips (see :func:`zoneflow.operators.trips.merge_versions`);
    * ``versions``: every version of the trips that have several;
    * ``records``: every delivered record with its ``delivery``, in one part each
      for ``state=clean``, ``state=no_id`` (clean, but without a ride id) and
      ``state=rejected``, whose ``reason`` is ``fields`` (a line with the wrong
      number of them, kept in ``line``), ``malformed`` or ``duration``.
    """
    spark = records.sparkSession
    files = read_trips_csv_with_rejects(spark, folder).withColumn("delivery", F.lit("files"))
    raw = records.withColumn("delivery", F.lit("records")).unionByName(files, allowMissingColumns=True)
    judged = tr.judge_trip_records(raw, tz).withColumn("reason", F.when(F.col("line").isNotNull(), "fields").otherwise(F.col("reason")))
    state = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("ride_id").isNull(), "no_id").otherwise("clean")
    counted, rows = _counted(judged.withColumn("state", state), "delivered_records")
    write_parquet(counted, f"{out}/records", partition_by=["state"])
    clean = read_parquet(spark, f"{out}/records").where("state = 'clean'").select(*CLEAN_TRIP_COLUMNS)
    several = tr.ids_with_versions(clean).cache()
    try:
        several.count()  # with its size known, a short list is broadcast and no trip shuffled
        write_parquet(clean.join(several, "ride_id", "left_semi").distinct(), f"{out}/versions")
    finally:
        several.unpersist()
    write_parquet(tr.merge_versions(clean, read_parquet(spark, f"{out}/versions")), f"{out}/trips")
    trips = read_parquet(spark, f"{out}/trips")
    outputs = {name: f"{out}/{name}" for name in ("trips", "versions", "records")}
    return JobReport("merge_trip_deliveries", outputs, {"records": rows.get["rows"], "trips": trips.count()}).log()


def zone_count_job(stations: DataFrame, out: str, **params) -> JobReport:
    """Clusterings into several numbers of zones at ``out``; reports the total cost of each."""
    write_parquet(st.compare_zone_counts(stations, **params), out)
    costs = read_parquet(stations.sparkSession, out).groupBy("k").agg(F.sum("cost").alias("cost")).collect()
    return JobReport("choose_zone_count", {"clusterings": out}, {"cost": {r["k"]: r["cost"] for r in costs}}).log()


def serving_tables_job(clean: DataFrame, weather: DataFrame, out: str) -> JobReport:
    """Clean trips and weather -> the tables that map requests are answered from.

    Writes ``stations``, ``zones``, ``panel`` and ``views`` (one summary row per
    panel hour) below ``out``, so that no request reads a trip.
    """
    spark = clean.sparkSession
    report = grid_stations_job(clean, f"{out}/stations", f"{out}/zones")
    panel = panel_job(clean, weather, read_parquet(spark, f"{out}/stations"), read_parquet(spark, f"{out}/zones"), f"{out}/panel")
    write_parquet(sv.map_views(read_parquet(spark, f"{out}/panel")), f"{out}/views")
    return JobReport("serving_tables", {**report.outputs, **panel.outputs, "views": f"{out}/views"}, {**report.figures, **panel.figures}).log()
