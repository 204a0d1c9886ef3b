"""Parsing hour stamps and deriving calendar and cyclical parts from them."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_TEXT_FORMAT = "yyyyMMdd HH"


def parse_hour_text(col: Column | str, fmt: str = HOUR_TEXT_FORMAT) -> Column:
    """Zone-free timestamp from text such as ``20240601 13``; unparsable text gives null."""
    return F.try_to_timestamp(F.col(col) if isinstance(col, str) else col, F.lit(fmt)).cast("timestamp_ntz")


def parse_compact_hour(col: Column | str) -> Column:
    """Read ``yyyyMMddHH`` after dropping every non-digit character, else an 8-digit date."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.coalesce(
        F.try_to_timestamp(F.substring(digits, 1, 10), F.lit("yyyyMMddHH")),
        F.try_to_timestamp(F.substring(digits, 1, 8), F.lit("yyyyMMdd")),
    ).cast("timestamp_ntz")


def weekday(ts: Column) -> Column:
    """Monday = 0 .. Sunday = 6."""
    return F.weekday(ts)


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day, hour, minute, weekday (Monday 0), English day name and day of year."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "weekday": F.weekday(ts),
        "day_name": F.date_format(ts, "EEEE"),
        "day_of_year": F.dayofyear(ts),
    }


def cyclical(value: Column, period: Column | float) -> tuple[Column, Column]:
    """``sin`` and ``cos`` of ``2*pi*value/period``."""
    angle = F.lit(2 * math.pi) * value / (period if isinstance(period, Column) else F.lit(float(period)))
    return F.sin(angle), F.cos(angle)


def days_in_month(ts: Column) -> Column:
    return F.dayofmonth(F.last_day(F.to_date(ts)))


def season_phase(ts: Column, start_md: str = "06-01", end_md: str = "09-01") -> tuple[Column, Column]:
    """Sine and cosine of the elapsed share of ``[start, end)`` of the timestamp's year; null outside."""
    year = F.year(ts)
    sm, sd = (int(x) for x in start_md.split("-"))
    em, ed = (int(x) for x in end_md.split("-"))
    start = F.make_timestamp_ntz(year, F.lit(sm), F.lit(sd), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(year, F.lit(em), F.lit(ed), F.lit(0), F.lit(0), F.lit(0))
    elapsed = F.unix_micros(ts.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    length = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    inside = (ts >= start) & (ts < end)
    share = elapsed.cast("double") / length.cast("double")
    angle = F.lit(2 * math.pi) * share
    return F.when(inside, F.sin(angle)), F.when(inside, F.cos(angle))


def week_chunk(ts: str | Column) -> Column:
    """Weeks since 1970-01-05 (a Monday): a chunk id that rises with time, for chunked series windows."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.datediff(F.to_date(c), F.lit("1970-01-05").cast("date")) / 7)
