"""Forecasting features over the panel: label, calendar, lags and rolling frames.

All per-zone features share one window specification, partitioned by zone
and ordered by time, so Spark shuffles the panel once and computes every
lag and frame in the same sort. A zone's partition holds one row per
weather hour, so its size is set by the time span, not by ride volume.
Offsets and frames count rows, not hours: a missing weather hour stretches
them.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.times import utc_calendar
from zoneflow.sources.schemas import FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS

LAGS = (1, 24, 168)
DAY_AHEAD_COLUMNS = [
    "zone_id", "hour", "day_of_week", "month", "is_weekend",
    "day_before", "week_before", "recent_mean", "usual", "usual_lately", "usual_on_weekday",
]

# Train/test boundary: rows at or after this instant are test rows.
SPLIT_AT = "2023-10-01T00:00:00Z"


def zone_order() -> Window:
    return Window.partitionBy("zone_id").orderBy("time")


def net_demand(panel: DataFrame) -> DataFrame:
    """Add ``label = demand - supply`` (departures minus arrivals)."""
    return panel.withColumn("label", (F.col("demand") - F.col("supply")).cast("long"))


def net_supply(panel: DataFrame) -> DataFrame:
    """Add ``net_supply = supply - demand``, the sign the map shows."""
    return panel.withColumn("net_supply", (F.col("supply") - F.col("demand")).cast("long"))


def calendar_features(df: DataFrame) -> DataFrame:
    """Add hour, day_of_week (Monday 0), month and is_weekend of ``time``, in UTC."""
    cal = utc_calendar("time")
    out = df
    for name, expr in cal.items():
        out = out.withColumn(name, expr)
    return out.withColumn("is_weekend", F.when(F.col("day_of_week") >= 5, 1).otherwise(0))


def lag_features(df: DataFrame, lags: tuple[int, ...] = LAGS, col: str = "label") -> DataFrame:
    """Add ``lag_n``: the label n rows earlier in the zone (NULL for its first n rows)."""
    w = zone_order()
    out = df
    for n in lags:
        out = out.withColumn(f"lag_{n}", F.lag(col, n).over(w))
    return out


def rolling_mean(df: DataFrame, n: int = 3, col: str = "label", name: str | None = None) -> DataFrame:
    """Mean label over this row and up to ``n - 1`` rows before it in the zone."""
    frame = zone_order().rowsBetween(-(n - 1), 0)
    return df.withColumn(name or f"rolling_{n}h_mean", F.avg(col).over(frame))


def rolling_max(df: DataFrame, n: int = 24, col: str = "label", name: str | None = None) -> DataFrame:
    """Largest label over this row and up to ``n - 1`` rows before it in the zone."""
    frame = zone_order().rowsBetween(-(n - 1), 0)
    return df.withColumn(name or f"rolling_{n}h_max", F.max(col).over(frame))


def first_difference(df: DataFrame, col: str = "label") -> DataFrame:
    """Add ``delta_1h``: label minus the previous row's label in the zone."""
    return df.withColumn("delta_1h", F.col(col) - F.lag(col, 1).over(zone_order()))


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``subset`` (all columns by default)."""
    return df.na.drop(subset=subset)


def select_features(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Keep time, label and the 13 features (plus ``extra`` columns such as weather)."""
    return df.select(*FEATURE_TABLE_COLUMNS, *extra)


def build_features(panel: DataFrame, causal: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """The model-ready table: label plus the 13 features; rows with any NULL drop.

    By default the rolling frames and the difference include the current
    row's label, as the forecaster was originally trained. ``causal=True``
    shifts those three features by one row, so no feature of a row uses its
    own label. Weather columns are not features; ``extra`` carries panel
    columns (such as ``temp`` or ``humidity``) along without making their
    NULLs drop rows. Each zone loses its first 168 rows.
    """
    df = calendar_features(net_demand(panel))
    df = lag_features(df)
    df = rolling_mean(df, 3)
    df = rolling_max(df, 24)
    df = first_difference(df)
    if causal:
        w = zone_order()
        for c in ("rolling_3h_mean", "rolling_24h_max", "delta_1h"):
            df = df.withColumn(c, F.lag(c, 1).over(w))
    return drop_incomplete(select_features(df, extra), FEATURE_TABLE_COLUMNS)


def next_hours(panel: DataFrame, hours: int = 24) -> DataFrame:
    """The ``hours`` hours after the panel's last one, for every zone: ``zone_id`` and ``time``."""
    last = panel.agg(F.max("time").alias("last"))
    ahead = F.expr(f"sequence(last + INTERVAL 1 HOUR, last + INTERVAL {hours} HOURS, INTERVAL 1 HOUR)")
    return panel.select("zone_id").distinct().crossJoin(last.where("last IS NOT NULL").select(F.explode(ahead).alias("time")))


def day_ahead_features(rows: DataFrame, horizon: int = 24) -> DataFrame:
    """Add what is known of each zone-hour ``horizon`` hours before: ``DAY_AHEAD_COLUMNS``.

    ``rows`` has ``zone_id``, ``time`` and ``label``, which is NULL for hours to
    come. Apart from zone and calendar, features are means of labels at least
    ``horizon`` hours older: of the hours one day (or the horizon) and one week
    before, of the zone's last week, and of the same hour of day on like days.
    Frames go by time, so a missing hour shifts nothing. Where a mean has no
    label, the next more general one stands in; NULL is left only where the
    zone has no label that old.
    """
    hour_no = F.unix_timestamp("time") / 3600
    df = calendar_features(rows.repartition("zone_id")).withColumn("_hour", hour_no.cast("long"))
    like = {"_zone": ["zone_id"], "_days": ["zone_id", "hour", "is_weekend"], "_weekday": ["zone_id", "hour", "day_of_week"]}
    by = {name: Window.partitionBy(*keys).orderBy("_hour") for name, keys in like.items()}
    mean = lambda frame, first, last: F.avg("label").over(by[frame].rangeBetween(first, -last))
    always = Window.unboundedPreceding
    df = df.select(
        "*",
        mean("_zone", -horizon, horizon).alias("_day_before"),
        mean("_zone", -max(168, horizon), max(168, horizon)).alias("_week_before"),
        mean("_zone", -horizon - 167, horizon).alias("_recent"),
        mean("_zone", always, horizon).alias("_ever"),
        mean("_days", always, horizon).alias("_usual"),
        mean("_days", -horizon - 28 * 24, horizon).alias("_lately"),
        mean("_weekday", always, horizon).alias("_on_weekday"),
    )
    usual = F.coalesce("_usual", "_ever")
    return df.select(
        *rows.columns, "hour", "day_of_week", "month", "is_weekend",
        F.coalesce("_day_before", usual).alias("day_before"), F.coalesce("_week_before", usual).alias("week_before"),
        F.coalesce("_recent", "_ever").alias("recent_mean"), usual.alias("usual"),
        F.coalesce("_lately", usual).alias("usual_lately"), F.coalesce("_on_weekday", usual).alias("usual_on_weekday"),
    )


def encode_weather(values: DataFrame, col: str = "weather_main") -> DataFrame:
    """Code of each distinct condition: its 0-based rank in code-point order; NULL stays NULL.

    The distinct set of conditions is tiny, so the ranking window over it is
    cheap; the input scan is reduced by a partial aggregation first.
    """
    distinct = values.select(col).distinct()
    ranked = distinct.filter(F.col(col).isNotNull()).withColumn(
        f"{col}_index", (F.dense_rank().over(Window.orderBy(col)) - 1).cast("int")
    )
    nulls = distinct.filter(F.col(col).isNull()).withColumn(f"{col}_index", F.lit(None).cast("int"))
    return ranked.unionByName(nulls)


def time_split(features: DataFrame, at: str = SPLIT_AT) -> DataFrame:
    """Add ``split``: 'train' before the instant ``at``, 'test' at or after it."""
    boundary = F.to_timestamp(F.lit(at))
    return features.withColumn("split", F.when(F.col("time") < boundary, "train").otherwise("test"))


def train_test(features: DataFrame, at: str = SPLIT_AT) -> tuple[DataFrame, DataFrame]:
    """The train and test rows as two filters on time (no shuffling)."""
    boundary = F.to_timestamp(F.lit(at))
    return features.filter(F.col("time") < boundary), features.filter(F.col("time") >= boundary)


def split_time_ranges(split: DataFrame) -> DataFrame:
    """First and last time and row count of each split."""
    return split.groupBy("split").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.count(F.lit(1)).alias("rows")
    )


def assemble_features(df: DataFrame, cols: list[str] | None = None, out: str = "features") -> DataFrame:
    """Pack the feature columns, unscaled and in order, into one vector column."""
    return VectorAssembler(inputCols=cols or FEATURE_COLUMNS, outputCol=out).transform(df)


def feature_arrays(features: DataFrame) -> DataFrame:
    """The 13 features of each row as an ordered array of doubles, label carried along."""
    packed = assemble_features(features)
    return packed.select("zone_id", "time", "label", vector_to_array("features").alias("features"))
