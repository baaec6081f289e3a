"""Column functions for the map and the plots: colour scale, colours, JSON rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow import NEW_YORK

# Display colour of each weather condition; any other value is white.
WEATHER_COLORS = {
    "Rain": "dodgerblue",
    "Drizzle": "lightskyblue",
    "Thunderstorm": "darkblue",
    "Clear": "gold",
    "Clouds": "lightgrey",
    "Mist": "gainsboro",
    "Haze": "beige",
    "Snow": "aliceblue",
    "Smoke": "silver",
    "Fog": "lavender",
}
DEFAULT_COLOR = "white"

# Padding of the diverging colour scale around an hour's extremes.
SCALE_PAD = 5


def map_category(c: Column, mapping: dict[str, str], default: str) -> Column:
    """Exact lookup of ``c`` in ``mapping``; missing values and NULL get ``default``."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), F.lit(default))


def diverging_score(x: Column, lo: Column, hi: Column, pad: int = SCALE_PAD) -> Column:
    """Place ``x`` on the scale (lo - pad, 0, hi + pad) as a number from 0 to 1."""
    x = x.cast("double")
    return F.when(x >= 0, 0.5 + 0.5 * x / (hi + pad)).otherwise(0.5 + 0.5 * x / (F.lit(pad) - lo))


def local_iso_text(ts: Column, tz: str = NEW_YORK) -> Column:
    """An instant as local ISO text with milliseconds and offset, e.g. 2023-08-01T08:00:00.000-04:00.

    Independent of the session time zone: the wall clock and the offset are
    derived from the instant's epoch with explicit zones.
    """
    micros = F.unix_micros(ts)
    utc_wall = F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType()))
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    offset_min = F.timestamp_diff("MINUTE", utc_wall, local_wall)
    sign = F.when(offset_min < 0, "-").otherwise("+")
    a = F.abs(offset_min)
    offset = F.when(offset_min == 0, F.lit("Z")).otherwise(
        F.concat(sign, F.lpad((a / 60).cast("int").cast("string"), 2, "0"), F.lit(":"), F.lpad((a % 60).cast("string"), 2, "0"))
    )
    return F.concat(F.date_format(local_wall, "yyyy-MM-dd'T'HH:mm:ss.SSS"), offset)


def rows_as_json(df: DataFrame, tz: str = NEW_YORK, key: str = "json") -> Column:
    """Each row as one JSON object of strings; NULL becomes the string "null".

    Times are rendered as local ISO text in ``tz``; numbers as Spark's text.
    """
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        text = local_iso_text(c, tz) if isinstance(f.dataType, T.TimestampType) else c.cast("string")
        fields.append(F.coalesce(text, F.lit("null")).alias(f.name))
    return F.to_json(F.struct(*fields)).alias(key)
