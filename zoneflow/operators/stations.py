"""Stations and zones: endpoints of trips, the station dimension, zone tables.

Stations come from the trips themselves. Every step that reads trips is a
projection or a partial aggregation keyed by the station record, so the
shuffle carries at most one row per distinct record and map task, however
many rides a popular station has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENDPOINT_COLUMNS = ["station_id", "station_name", "station_lat", "station_lng"]

# Grid zones: cells of 0.05 degrees anchored at latitude 40.60, longitude -74.10.
GRID_LAT0 = 40.60
GRID_LNG0 = -74.10
GRID_STEP = 0.05

# Cell sizes, in degrees, of the search for the nearest centre; the last grid is a single cell.
CELL_SIZES = [0.001 * 2**i for i in range(18)] + [float("inf")]

# Zoning by k-means: 50 zones, seed 42.
DEFAULT_K = 50
DEFAULT_SEED = 42

# A plain decimal number; the cast alone would also read type suffixes, as in 40.7f.
NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def station_endpoints(clean: DataFrame) -> DataFrame:
    """Both ends of every clean trip as station records; incomplete records drop.

    Both records come out of one generator per trip, so the trips are
    scanned once rather than once per side.
    """

    def side(name: str, prefix: str) -> Column:
        return F.struct(
            F.lit(name).alias("side"),
            F.col(f"{prefix}_station_id").alias("station_id"),
            F.col(f"{prefix}_station_name").alias("station_name"),
            F.col(f"{prefix}_lat").alias("station_lat"),
            F.col(f"{prefix}_lng").alias("station_lng"),
        )

    both = clean.select(F.inline(F.array(side("start", "start"), side("end", "end"))))
    return both.na.drop(subset=ENDPOINT_COLUMNS)


def distinct_endpoints(endpoints: DataFrame) -> DataFrame:
    """Each distinct (id, name, latitude text, longitude text) record once; text compared exactly."""
    return endpoints.select(*ENDPOINT_COLUMNS).distinct()


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def numeric_coordinates(df: DataFrame) -> DataFrame:
    """Coordinates text -> double; stations whose text is not a finite number drop."""
    number = lambda name: F.when(F.col(name).rlike(NUMBER), F.col(name).try_cast("double"))
    out = df.withColumns({name: number(name) for name in ("station_lat", "station_lng")})
    return out.filter(finite(F.col("station_lat")) & finite(F.col("station_lng")))


def station_dimension(records: DataFrame) -> DataFrame:
    """One name and numeric position per station id.

    The chosen record of an id is its smallest (name, lat, lng) text; a
    station whose chosen coordinates are not finite numbers drops.
    """
    chosen = records.groupBy("station_id").agg(
        F.min(F.struct("station_name", "station_lat", "station_lng")).alias("_r")
    )
    return numeric_coordinates(
        chosen.select("station_id", *[F.col(f"_r.{c}").alias(c) for c in ENDPOINT_COLUMNS[1:]])
    )


def grid_zone_id(lat: Column, lng: Column) -> Column:
    """Deterministic grid cell of a position: 100 * row + column of 0.05-degree cells; NULL where that is no int."""
    row = F.floor((lat - F.lit(GRID_LAT0)) / F.lit(GRID_STEP))
    col = F.floor((lng - F.lit(GRID_LNG0)) / F.lit(GRID_STEP))
    return (F.lit(100.0) * row + col).try_cast("int")


def grid_zones(endpoints: DataFrame) -> DataFrame:
    """Station table with grid zones, from each id's most frequent endpoint record.

    Repeats count; a tie goes to the record smallest in code-point order.
    Counting is a partial aggregation per record, then a min over
    (-count, name, lat, lng) per id. Stations too far off for a zone id drop.
    """
    counts = endpoints.groupBy(*ENDPOINT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("station_id").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), "station_name", "station_lat", "station_lng")).alias("_r")
    )
    stations = numeric_coordinates(
        best.select("station_id", *[F.col(f"_r.{c}").alias(c) for c in ENDPOINT_COLUMNS[1:]])
    )
    return stations.withColumn("zone_id", grid_zone_id(F.col("station_lat"), F.col("station_lng"))).where("zone_id IS NOT NULL")


def zone_table(stations: DataFrame) -> DataFrame:
    """One row per zone of a station table, centred on the mean station position."""
    return stations.groupBy("zone_id").agg(
        F.avg("station_lat").alias("zone_lat"), F.avg("station_lng").alias("zone_lng")
    )


def station_points(stations: DataFrame, cols: tuple[str, str] = ("station_lat", "station_lng")) -> DataFrame:
    """Pack (lat, lng) into an unscaled ``features`` vector."""
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(stations)


def fit_zones(stations: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> KMeansModel:
    """Euclidean k-means on raw degrees, one unweighted point per station.

    With fewer distinct points than ``k`` the model has fewer centres. The
    input is sorted by station id so that a fit is repeatable for a given
    partitioning.
    """
    points = station_points(stations.select("station_id", "station_lat", "station_lng").orderBy("station_id"))
    return KMeans(k=k, seed=seed, featuresCol="features", predictionCol="zone_id").fit(points)


def assign_zones(stations: DataFrame, model: KMeansModel) -> DataFrame:
    """Each station with the index of its nearest centre as ``zone_id``."""
    scored = model.transform(station_points(stations.drop("zone_id")))
    return scored.withColumn("zone_id", F.col("zone_id").cast("int")).drop("features")


def compare_zone_counts(
    stations: DataFrame, ks: tuple[int, ...] = (10, 20, 30, 40, 50), seed: int = DEFAULT_SEED, restarts: int = 3
) -> DataFrame:
    """Clusterings of the stations into each number of zones in ``ks``.

    One row per ``k`` and centre: its position, the ``stations`` nearest to it
    and the sum of their squared distances as ``cost``. K-means can get stuck in a
    bad start, so the cheapest of ``restarts`` fits with different seeds is taken.
    """
    points = station_points(stations.select("station_id", "station_lat", "station_lng").orderBy("station_id")).cache()
    parts = []
    try:
        for k in ks:
            fits = [KMeans(k=k, seed=seed + i, featuresCol="features", predictionCol="zone_id").fit(points) for i in range(restarts)]
            model = min(fits, key=lambda fit: fit.summary.trainingCost)
            centres = zone_centroids(stations.sparkSession, model)
            away = F.pow(F.col("station_lat") - F.col("zone_lat"), 2) + F.pow(F.col("station_lng") - F.col("zone_lng"), 2)
            sums = assign_zones(stations, model).join(centres, "zone_id").groupBy("zone_id").agg(F.count(F.lit(1)).alias("stations"), F.sum(away).alias("cost"))
            parts.append(centres.join(sums, "zone_id", "left").select(F.lit(k).alias("k"), "*").na.fill(0, ["stations", "cost"]))
    finally:
        points.unpersist()
    return reduce(DataFrame.unionByName, parts)


def zone_centroids(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """The model's centres as (zone_id, zone_lat, zone_lng), ids from 0."""
    rows = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    schema = T.StructType(
        [
            T.StructField("zone_id", T.IntegerType(), False),
            T.StructField("zone_lat", T.DoubleType(), False),
            T.StructField("zone_lng", T.DoubleType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _grid_cells(lat: str, lng: str) -> Column:
    """The cell of a position in each of the grids of ``CELL_SIZES``."""
    return F.array(
        *[
            F.struct(F.lit(size).alias("size"), *[F.floor(F.col(c) / F.lit(size)).cast("double").alias(name) for c, name in ((lat, "row"), (lng, "col"))])
            for size in CELL_SIZES
        ]
    )


def nearest_centre(stations: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign every station to the centre at the least Euclidean distance in degrees.

    A tie goes to the smaller zone id. A station's search starts from the smallest
    grid cell around it that holds a centre. The nearest one is then at most a
    cell's diagonal away, so only centres up to two cells off are compared, and
    not every station with every centre.
    """
    cell, station = ["size", "row", "col"], ["station_id", "grid_zone_id", "station_lat", "station_lng"]
    stations = stations.withColumnRenamed("zone_id", "grid_zone_id").select(*station)
    held = centres.select("zone_id", "zone_lat", "zone_lng", F.inline(_grid_cells("zone_lat", "zone_lng")))
    own = stations.select(*station, F.inline(_grid_cells("station_lat", "station_lng"))).join(held.select(*cell).distinct(), cell, "left_semi")
    start = own.groupBy(*station).agg(F.min(F.struct(*cell)).alias("cell"))
    offsets = F.array(*[F.struct(F.lit(float(i)).alias("up"), F.lit(float(j)).alias("right")) for i in range(-2, 3) for j in range(-2, 3)])
    around = start.select(*station, "cell", F.inline(offsets)).select(
        *station, "cell.size", (F.col("cell.row") + F.col("up")).alias("row"), (F.col("cell.col") + F.col("right")).alias("col")
    )
    distance = F.sqrt(F.pow(F.col("station_lat") - F.col("zone_lat"), 2) + F.pow(F.col("station_lng") - F.col("zone_lng"), 2))
    best = around.join(held, cell).groupBy("station_id", "grid_zone_id").agg(F.min(F.struct(distance.alias("distance"), "zone_id")).alias("best"))
    return best.select("station_id", "grid_zone_id", F.col("best.zone_id").alias("assigned_zone_id"), F.col("best.distance").alias("distance"))


def station_zone_links(stations: DataFrame, zones: DataFrame) -> DataFrame:
    """Each station paired with its zone centre; stations of unknown zones drop."""
    return stations.join(zones, on="zone_id", how="inner").select(
        "station_id", "zone_id", "station_lat", "station_lng", "zone_lat", "zone_lng"
    )
