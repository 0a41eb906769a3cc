"""Time expressions: parsing, local time, slots, periods and granularity.

Every park reports in UTC and is shown in a fixed local offset (UTC+9 by default).
All expressions here work on TIMESTAMP_NTZ with interval arithmetic and date
casts, which Spark evaluates without the session time zone, and stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Hours added to UTC to get the parks' local wall-clock time.
LOCAL_OFFSET_HOURS = 9

#: Text layout of the stored ``fetched_at`` column.
FETCHED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss"

SECONDS_PER_DAY = 86_400

#: Period length (inclusive days) to trend bucket: (max days, width in seconds, caption).
#: Up to one day the readings are shown as they are.
GRANULARITY_STEPS = [
    (1, None, "raw"),
    (3, 1_800, "30 min"),
    (7, 3_600, "1 h"),
    (30, 10_800, "3 h"),
]
LONGEST_GRANULARITY = (86_400, "1 day")

#: Slot widths offered by the timetable, in minutes.
SLOT_WIDTHS_MINUTES = (5, 10, 15, 30, 60)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_fetched_at(text) -> Column:
    """Stored poll time text to a UTC wall-clock TIMESTAMP_NTZ; unreadable text gives NULL.

    The stored layout is ISO 8601 with a space, which a plain cast reads
    several times faster than a pattern-based parser.
    """
    return _col(text).try_cast("timestamp_ntz")


#: ISO 8601 date and time with its zone: the wall clock, then Z or sign, hours and minutes of the offset.
ZONED = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(?:Z|([+-]\d{2})(?::?(\d{2}))?)$"


def parse_zoned(text) -> Column:
    """ISO 8601 text with a zone to a UTC wall-clock TIMESTAMP_NTZ; text without a zone, or unreadable, gives NULL."""
    wall, hours, minutes = (F.regexp_extract(_col(text), ZONED, group) for group in (1, 2, 3))
    size = F.coalesce(F.abs(hours.try_cast("int")), F.lit(0)) * 60 + F.coalesce(minutes.try_cast("int"), F.lit(0))
    ahead = F.when(hours.startswith("-"), -size).otherwise(size)
    return wall.try_cast("timestamp_ntz") - F.make_dt_interval(F.lit(0), F.lit(0), ahead, F.lit(0))


def shift_hours(ts, hours: int) -> Column:
    """Add a fixed number of hours to a TIMESTAMP_NTZ."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(0), F.lit(0))


def to_local(ts, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """UTC wall clock to local wall clock (a fixed offset; no daylight saving)."""
    return shift_hours(ts, offset_hours)


def date_of(ts) -> Column:
    """Calendar date of a TIMESTAMP_NTZ."""
    return _col(ts).cast("date")


def local_date(ts, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local calendar date of a UTC TIMESTAMP_NTZ."""
    return date_of(to_local(ts, offset_hours))


def local_hour(local_ts) -> Column:
    """Hour of day, 0-23, of a local timestamp."""
    return F.hour(_col(local_ts))


def iso_weekday(day) -> Column:
    """ISO day of week of a date: 1 = Monday ... 7 = Sunday."""
    return F.weekday(_col(day)) + F.lit(1)


def floor_to_width(ts, width_seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``width_seconds`` after its midnight.

    The width must divide a day (5, 10, 15, 30, 60 minutes, 3 hours, 1 day ...), so
    slots of consecutive days line up and no slot straddles midnight.
    """
    if SECONDS_PER_DAY % width_seconds:
        raise ValueError(f"width of {width_seconds} s does not divide a day")
    t = _col(ts)
    second_of_day = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    floored = F.floor(second_of_day / F.lit(width_seconds)) * F.lit(width_seconds)
    return date_of(t).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), floored.cast("decimal(18,6)"))


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ wall clock, as BIGINT (no time zone)."""
    t = _col(ts)
    days = F.datediff(date_of(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86_400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def floor_to_minutes(ts, minutes: int) -> Column:
    """Floor a timestamp to an N-minute slot aligned to midnight."""
    return floor_to_width(ts, minutes * 60)


def truncate_to_second(ts) -> Column:
    """Drop the fraction of a second from a TIMESTAMP_NTZ."""
    t = _col(ts)
    fraction = F.extract(F.lit("SECOND"), t) - F.floor(F.extract(F.lit("SECOND"), t))
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction.cast("decimal(18,6)"))


def slot_caption(ts) -> Column:
    """``HH:mm`` caption of a slot start."""
    t = _col(ts)
    return F.concat(F.lpad(F.hour(t).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(F.minute(t).cast("string"), 2, "0"))


def minute_caption(ts) -> Column:
    """``yyyy-MM-dd HH:mm`` caption of a timestamp (report time to the minute)."""
    t = _col(ts)
    return F.concat(date_of(t).cast("string"), F.lit(" "), slot_caption(t))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (TIMESTAMP_NTZ), as BIGINT."""
    return F.timestamp_diff("SECOND", _col(earlier), _col(later)).cast("bigint")


def local_day_bounds_utc(first_day: dt.date, last_day: dt.date,
                         offset_hours: int = LOCAL_OFFSET_HOURS) -> tuple[dt.datetime, dt.datetime]:
    """UTC half-open range [start, end) covering local dates first_day..last_day inclusive."""
    if last_day < first_day:
        raise ValueError("last_day precedes first_day")
    start = dt.datetime.combine(first_day, dt.time()) - dt.timedelta(hours=offset_hours)
    end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time()) - dt.timedelta(hours=offset_hours)
    return start, end


def relative_local_day(now_utc: dt.datetime, days_back: int,
                       offset_hours: int = LOCAL_OFFSET_HOURS) -> dt.date:
    """Local today (0), yesterday (1) or the day before (2), as seen at ``now_utc``."""
    if days_back not in (0, 1, 2):
        raise ValueError("days_back must be 0, 1 or 2")
    return (now_utc + dt.timedelta(hours=offset_hours)).date() - dt.timedelta(days=days_back)


def choose_granularity(days: int) -> tuple[int | None, str]:
    """Bucket width in seconds (None = raw readings) and caption for a period of ``days``."""
    if days < 1:
        raise ValueError("a period covers at least one day")
    for max_days, width, caption in GRANULARITY_STEPS:
        if days <= max_days:
            return width, caption
    return LONGEST_GRANULARITY


def as_text_bound(value: dt.datetime) -> str:
    """A datetime in the stored ``fetched_at`` text layout, whole seconds."""
    return value.strftime("%Y-%m-%d %H:%M:%S")
