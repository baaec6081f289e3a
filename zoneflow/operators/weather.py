"""Weather cleaning: instants, one row per hour, pruning and forward fill.

Weather is one city-wide series of about 9,000 hourly rows per year; it grows
with time, not with ride volume. The operators still avoid single-task plans:
de-duplication is a partial (map-side) aggregation and the forward fill runs
in time buckets, so neither depends on the series fitting one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow import NEW_YORK
from zoneflow.functions.times import instant_from_epoch, legacy_shifted_instant
from zoneflow.sources.schemas import CLEAN_WEATHER_COLUMNS, WEATHER_COLUMNS

# Width of the time buckets of the forward fill (one week).
FILL_BUCKET_SECONDS = 7 * 24 * 3600


def weather_time(obs: DataFrame, legacy_shift: bool = False, tz: str = NEW_YORK) -> DataFrame:
    """Add ``time``: the instant ``dt`` seconds after the epoch.

    ``legacy_shift`` reproduces older outputs that applied the zone offset a
    second time, stamping observations four or five hours early.
    """
    t = legacy_shifted_instant("dt", tz) if legacy_shift else instant_from_epoch("dt")
    return obs.withColumn("time", t)


def weather_instants(obs: DataFrame) -> DataFrame:
    """Every observation (copies included) with its true instant."""
    return obs.select("dt", instant_from_epoch("dt").alias("time"), "weather_main")


def legacy_weather_times(obs: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """One row per distinct ``dt`` with its true and its doubly shifted instant."""
    return (
        obs.select("dt")
        .distinct()
        .select("dt", instant_from_epoch("dt").alias("true_time"), legacy_shifted_instant("dt", tz).alias("legacy_time"))
    )


def dedupe_weather(obs: DataFrame, key: str = "dt", columns: list[str] | None = None) -> DataFrame:
    """Keep one whole observation per ``key``: the one with the smallest ``weather_id``.

    Ties on the code go to the smallest remaining row, so the pick is
    deterministic. Implemented as a min over a struct, a partial aggregation
    that combines map-side, so a key with very many copies never gathers
    them in one task.
    """
    cols = columns or [c for c in obs.columns if c != key]
    order = ["weather_id"] + [c for c in cols if c != "weather_id"]
    best = F.min(F.struct(*[F.col(c) for c in order])).alias("_best")
    return obs.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in cols])


def prune_weather(weather: DataFrame) -> DataFrame:
    """Keep ``time`` and the twelve attributes that the panel uses."""
    return weather.select(*CLEAN_WEATHER_COLUMNS)


def forward_fill(
    df: DataFrame,
    cols: tuple[str, ...] = ("visibility",),
    order: str = "time",
    by: tuple[str, ...] = (),
    bucket_seconds: int = FILL_BUCKET_SECONDS,
    suffix: str = "",
) -> DataFrame:
    """Carry the last non-NULL value of each of ``cols`` forward in ``order``.

    Equals one ordered pass over the whole series (per ``by`` key), with no
    limit on gap length; leading NULLs stay NULL. ``order`` must be unique
    within a key. The series is cut into time buckets that are filled in
    parallel; each bucket's last non-NULL value is carried across the small
    bucket table and joined back, so no task has to hold the whole series.
    The result column is ``c + suffix`` (replacing ``c`` when suffix is empty).
    """
    keys = list(by)
    bucket = F.floor(F.unix_seconds(F.col(order)) / bucket_seconds)
    data = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        data = data.withColumn(f"_in_{c}", F.last(F.col(c), ignorenulls=True).over(within))

    # Last non-NULL value of each bucket: max of (time, value) over non-NULL rows.
    lasts = data.groupBy(*keys, "_bucket").agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(order), F.col(c)))).alias(f"_last_{c}") for c in cols]
    )
    # The bucket table has one row per (key, week); it is small next to the series.
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.select(
        *keys,
        "_bucket",
        *[F.last(F.col(f"_last_{c}").getField(c), ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in cols],
    )
    joined = data.join(F.broadcast(carry), on=[*keys, "_bucket"], how="left")
    out_cols = []
    for c in df.columns:
        if c in cols and not suffix:
            out_cols.append(F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")).alias(c))
        else:
            out_cols.append(F.col(c))
    if suffix:
        out_cols += [F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")).alias(c + suffix) for c in cols]
    return joined.select(*out_cols)


def clean_weather(obs: DataFrame, legacy_shift: bool = False, tz: str = NEW_YORK) -> DataFrame:
    """Raw observations -> one city-wide row per hour with visibility filled forward.

    De-duplication comes before pruning and filling, so the kept row is
    chosen among whole observations. With ``legacy_shift`` the hours are the
    doubly shifted times, and observations whose shifted times collide are
    de-duplicated the same way.
    """
    timed = weather_time(obs.select(*WEATHER_COLUMNS), legacy_shift, tz)
    one_per_time = dedupe_weather(timed.drop("dt"), key="time")
    return forward_fill(prune_weather(one_per_time), cols=("visibility",), order="time")


def visibility_fill(obs: DataFrame) -> DataFrame:
    """Raw and forward-filled visibility of the de-duplicated hourly series."""
    hourly = weather_time(dedupe_weather(obs.select(*WEATHER_COLUMNS), key="dt"))
    filled = forward_fill(
        hourly.select("time", F.col("visibility").alias("visibility_raw")),
        cols=("visibility_raw",),
        order="time",
        suffix="_filled",
    )
    return filled.select("time", "visibility_raw", F.col("visibility_raw_filled").alias("visibility_filled"))
