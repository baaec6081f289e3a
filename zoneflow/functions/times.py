"""Time conversions as built-in column expressions.

Every function here returns an instant (``TimestampType``) or epoch seconds
computed from explicit time zones, so results do not depend on the session
time zone. All of them stay inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zoneflow import NEW_YORK

# Text of a strict local wall-clock time: yyyy-MM-dd HH:mm:ss and nothing else.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# ISO-8601 date-time with offset: date, 'T', HH:mm, optional :ss with an
# optional 1-9 digit fraction, then Z or +HH:MM / -HH:MM.
ISO_OFFSET_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(:(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock_instant(c, tz: str = NEW_YORK) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` local text in ``tz`` -> instant.

    Anything else (fractional seconds, other layouts, impossible dates) gives
    NULL. A repeated autumn hour resolves to its first (daylight) occurrence;
    a time inside the skipped spring hour moves forward by the gap. The text
    is parsed on the UTC axis (an explicit +00:00 offset, so the session time
    zone plays no part) and then read as ``tz`` local time. The expression is
    deliberately small: the optimizer may copy it into later filters.
    """
    s = _col(c)
    guarded = F.when(s.rlike(WALL_CLOCK_PATTERN), s)
    utc_wall = F.try_to_timestamp(F.concat(guarded, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))
    return F.to_utc_timestamp(utc_wall, tz)


def is_bad_time_text(text, parsed) -> Column:
    """True when a time field holds text that did not parse (a malformed record)."""
    return _col(text).isNotNull() & _col(parsed).isNull()


def epoch_seconds(c) -> Column:
    return F.unix_seconds(_col(c))


def hour_floor(c) -> Column:
    """Truncate an instant to the start of its hour.

    Done on epoch seconds, which equals truncation in any zone whose offsets
    are whole hours (such as New York), and keeps the two repeated autumn
    hours apart.
    """
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(c)) / 3600) * 3600)


def instant_from_epoch(c) -> Column:
    """Epoch seconds -> the instant that many seconds after 1970-01-01 UTC."""
    return F.timestamp_seconds(_col(c))


def legacy_shifted_instant(c, tz: str = NEW_YORK) -> Column:
    """Epoch seconds -> instant shifted by the zone's UTC offset at that instant.

    Reproduces timestamps that were rendered in local time and then shifted
    by the offset a second time: observations land four or five hours early
    in New York, and two instants can collide in the repeated autumn hour.
    """
    return F.from_utc_timestamp(F.timestamp_seconds(_col(c)), tz)


def iso_offset_instant(c) -> Column:
    """Whole ISO-8601 date-time text with Z or +HH:MM/-HH:MM -> instant.

    Text that is not exactly that form, impossible dates and offsets outside
    +-18:00 give NULL. Fractions beyond microseconds are truncated.
    """
    s = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(s, ISO_OFFSET_PATTERN, i)

    seconds_text = F.when(part(7) == "", F.lit("00")).otherwise(part(7))
    fraction = F.substring(part(8), 1, 7)
    seconds = F.concat(seconds_text, fraction).try_cast("decimal(8,6)")
    utc_wall = F.try_make_timestamp(
        part(1).try_cast("int"),
        part(2).try_cast("int"),
        part(3).try_cast("int"),
        part(4).try_cast("int"),
        part(5).try_cast("int"),
        seconds,
        F.lit("UTC"),
    )
    zone = part(9)
    off_h = F.substring(zone, 2, 2).try_cast("int")
    off_m = F.substring(zone, 5, 2).try_cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = F.when(zone == "Z", F.lit(0)).otherwise(sign * (off_h * 3600 + off_m * 60))
    valid = (
        s.rlike(ISO_OFFSET_PATTERN)
        & (seconds_text.try_cast("int") < 60)
        & ((zone == "Z") | ((off_m < 60) & (off_h * 60 + off_m <= 18 * 60)))
    )
    instant = F.timestamp_micros(F.unix_micros(utc_wall) - offset_seconds.cast("long") * 1_000_000)
    return F.when(valid & utc_wall.isNotNull(), instant)


def repaired_request_instant(c) -> Column:
    """Request time text -> instant, after turning every space back into '+'.

    URL decoding turns a '+' of an offset into a space; no other trimming.
    """
    return iso_offset_instant(F.translate(_col(c), " ", "+"))


def local_hour_instant(year, month, day, hour, tz: str = NEW_YORK) -> Column:
    """Local calendar pickers (year, month, day, hour) in ``tz`` -> instant.

    NULL when any part is NULL or the date or hour does not exist. A repeated
    autumn hour means its first occurrence; a skipped spring hour moves forward.
    """
    return F.try_make_timestamp(_col(year), _col(month), _col(day), _col(hour), F.lit(0), F.lit(0), F.lit(tz))


def utc_calendar(c) -> dict:
    """Hour, weekday (Monday 0 .. Sunday 6) and month of an instant, read in UTC.

    Computed from epoch seconds and the epoch day, so the session time zone
    plays no part. 1970-01-01 was a Thursday (weekday 3).
    """
    e = F.unix_seconds(_col(c))
    day = F.floor(e / 86400)
    return {
        "hour": F.floor(F.pmod(e, F.lit(86400)) / 3600).cast("int"),
        "day_of_week": F.pmod(day + 3, F.lit(7)).cast("int"),
        "month": F.month(F.date_from_unix_date(day.cast("int"))),
    }


def _local_wall_clock(c, tz: str) -> Column:
    """An instant as wall clock of ``tz``, independent of the session zone."""
    utc_wall = F.timestamp_add("SECOND", F.unix_seconds(_col(c)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_month(c, tz: str = NEW_YORK) -> Column:
    """The calendar month (``yyyy-MM``) of an instant in ``tz``, independent of the session zone."""
    return F.date_format(_local_wall_clock(c, tz), "yyyy-MM")


def local_day(c, tz: str = NEW_YORK) -> Column:
    """The calendar day of an instant in ``tz``, independent of the session zone."""
    return _local_wall_clock(c, tz).cast("date")
