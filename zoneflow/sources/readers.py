"""Sources: the raw tables, headed CSV exports and processed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.sources.schemas import RAW_TRIP_SCHEMA, TRIP_FIELDS, WEATHER_SCHEMA

# How exports hold text: quotes are doubled, and a field may have line breaks.
EXPORT_TEXT = {"escape": '"', "multiLine": True}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A processed table from any Hadoop filesystem URI."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the delivered tables (``rides``, ``weather_obs``, ...) below ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_trip_records(spark: SparkSession, root: str) -> DataFrame:
    """The raw trip records as the 13 text fields of the export."""
    rides = read_table(spark, root, "rides")
    return rides.select(*[F.col(c).cast("string").alias(c) for c in TRIP_FIELDS])


def read_weather_obs(spark: SparkSession, root: str) -> DataFrame:
    """The raw weather observations with the declared 28-column types.

    A field that does not convert to its declared type becomes NULL and the
    row stays, as in the permissive CSV read.
    """
    obs = read_table(spark, root, "weather_obs")
    return obs.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in WEATHER_SCHEMA.fields])


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every headed trip CSV below ``path``, recursively, as the 13 text fields.

    Each file's first line is its header and is skipped whatever it holds;
    empty lines are skipped; lines with other than 13 fields are malformed and
    dropped. Fields stay text so that parsing the times (and rejecting bad
    ones) is done by :func:`zoneflow.operators.trips.parse_trip_records`.

    Malformed-line detection only sees the columns a query reads, so callers
    must consume all 13 fields (as the cleaning job does when it writes its
    full-width output) before counting or projecting.
    """
    return (
        spark.read.schema(RAW_TRIP_SCHEMA)
        .options(header=True, recursiveFileLookup=True, mode="DROPMALFORMED", enforceSchema=True, escape='"')
        .csv(path)
    )


def read_trips_csv_with_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The same files as :func:`read_trips_csv`, with malformed lines kept as text in ``line``.

    ``line`` is NULL in well-formed records.
    """
    schema = T.StructType([*RAW_TRIP_SCHEMA.fields, T.StructField("line", T.StringType())])
    options = dict(header=True, recursiveFileLookup=True, mode="PERMISSIVE", columnNameOfCorruptRecord="line", enforceSchema=True, escape='"')
    return spark.read.schema(schema).options(**options).csv(path)


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every headed weather CSV below ``path`` with the 28-column schema.

    Permissive: a field that does not parse as its type becomes NULL and the
    row stays.
    """
    return spark.read.schema(WEATHER_SCHEMA).options(header=True, recursiveFileLookup=True).csv(path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV export with column names from the header and every column as text."""
    return spark.read.options(header=True, **EXPORT_TEXT).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV export with inferred column types (an extra pass over the data)."""
    return spark.read.options(header=True, inferSchema=True, **EXPORT_TEXT).csv(path)
