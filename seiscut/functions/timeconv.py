"""Exact time arithmetic as Spark column expressions.

Times travel through the library as epoch nanoseconds in a LongType column.
Spark timestamps stop at microseconds and ``/`` returns a double, so every
conversion here is integer arithmetic (``div``/``pmod``) on the parsed
fields: nothing passes through floating point and nothing depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_SECOND = 1_000_000_000
NS_PER_DAY = 86_400 * NS_PER_SECOND
NS_PER_MINUTE = 60 * NS_PER_SECOND

# Index and summary times: date, 'T' or ' ', time to the second, 0-9 fraction digits.
_ISO_TEXT = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?$"

# Selection times: a date alone, or date 'T' time with 0-6 fraction digits;
# month, day, hour, minute and second may be written with one digit.
_SELECTION_TEXT = (
    r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:T(\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d{1,6}))?)?$"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward negative infinity, exact for longs."""
    b_lit = F.lit(b).cast("long")
    return F.call_function("div", a - F.pmod(a, b_lit), b_lit)


def days_from_civil(y: Column, m: Column, d: Column) -> Column:
    """Days since 1970-01-01 of a proleptic Gregorian date, in integer math."""
    y2 = y - F.when(m <= 2, 1).otherwise(0)
    era = floor_div(y2, 400)
    yoe = y2 - era * 400
    mp = F.pmod(m + 9, F.lit(12))
    doy = F.call_function("div", mp * 153 + 2, F.lit(5)) + d - 1
    doe = yoe * 365 + F.call_function("div", yoe, F.lit(4)) - F.call_function(
        "div", yoe, F.lit(100)
    ) + doy
    return (era * 146097 + doe - 719468).cast("long")


def _days_in_month(y: Column, m: Column) -> Column:
    leap = ((F.pmod(y, F.lit(4)) == 0) & (F.pmod(y, F.lit(100)) != 0)) | (
        F.pmod(y, F.lit(400)) == 0
    )
    return (
        F.when(m == 2, F.when(leap, 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def _fields_to_ns(parts: list[Column], frac: Column) -> Column:
    y, mo, d, h, mi, s = parts
    secs = days_from_civil(y, mo, d) * 86_400 + h * 3600 + mi * 60 + s
    frac_ns = F.when(frac == "", F.lit(0)).otherwise(F.rpad(frac, 9, "0").try_cast("long"))
    return (secs.cast("long") * NS_PER_SECOND + frac_ns).cast("long")


def _valid_fields(parts: list[Column]) -> Column:
    y, mo, d, h, mi, s = parts
    return (
        (mo >= 1)
        & (mo <= 12)
        & (d >= 1)
        & (d <= _days_in_month(y, mo))
        & (h <= 23)
        & (mi <= 59)
        & (s <= 59)
    )


def iso_to_ns(col: Column | str) -> Column:
    """ISO text ``YYYY-MM-DDTHH:MM:SS[.f]`` (1-9 digits, 'T' or space) to epoch ns.

    Missing fraction digits are zeros, so one instant written with 0, 6 or 9
    digits gives one value. Text of any other shape, or an impossible date,
    gives NULL.
    """
    s = _c(col)
    parts = [F.regexp_extract(s, _ISO_TEXT, i).try_cast("int") for i in range(1, 7)]
    frac = F.regexp_extract(s, _ISO_TEXT, 7)
    return F.when(s.rlike(_ISO_TEXT) & _valid_fields(parts), _fields_to_ns(parts, frac))


def selection_time_valid(col: Column | str) -> Column:
    """True when a selection time field is a valid date or date-time (not '*')."""
    s = _c(col)
    parts = [
        F.coalesce(F.regexp_extract(s, _SELECTION_TEXT, i).try_cast("int"), F.lit(0))
        for i in range(1, 7)
    ]
    return s.rlike(_SELECTION_TEXT) & _valid_fields(parts)


def selection_time_to_ns(col: Column | str) -> Column:
    """Selection time text to epoch ns; '*' (open bound) and invalid text give NULL."""
    s = _c(col)
    parts = [
        F.coalesce(F.regexp_extract(s, _SELECTION_TEXT, i).try_cast("int"), F.lit(0))
        for i in range(1, 7)
    ]
    frac = F.regexp_extract(s, _SELECTION_TEXT, 7)
    return F.when(
        (s != "*") & s.rlike(_SELECTION_TEXT) & _valid_fields(parts),
        _fields_to_ns(parts, frac),
    )


def epoch_seconds_text_to_ns(col: Column | str) -> Column:
    """Decimal epoch seconds text (``1709563008.000026``) to ns, exactly."""
    return (_c(col).try_cast("decimal(30,9)") * F.lit(NS_PER_SECOND)).try_cast("long")


def ns_to_date(col: Column | str) -> Column:
    """UTC calendar date of an epoch-ns instant."""
    return F.date_from_unix_date(floor_div(_c(col), NS_PER_DAY).cast("int"))


def ts_to_date(col: Column | str) -> Column:
    """UTC date of a Spark timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(_c(col)), 86_400_000_000).cast("int")
    )


def sample_time_ns(start_ns: Column, i: Column, rate: Column) -> Column:
    """Time of sample ``i`` of a record: start + floor(i / rate * 1e9 + 0.5)."""
    return start_ns + F.floor(F.try_divide(i.cast("double"), rate) * 1e9 + 0.5).cast("long")


def iso_text(ns: Column) -> Column:
    """Epoch ns as ``YYYY-MM-DDTHH:MM:SS.fffffffff``, the form that :func:`iso_to_ns` reads."""
    second = F.timestamp_seconds(floor_div(ns, NS_PER_SECOND))
    return F.concat(F.rtrim(utc_text(second), F.lit("Z")), F.lit("."), F.lpad(F.pmod(ns, F.lit(NS_PER_SECOND)).cast("string"), 9, "0"))


def utc_text(ts: Column) -> Column:
    """A timestamp as ``YYYY-MM-DDTHH:MM:SSZ`` in UTC, whatever the session's time zone."""
    seconds = F.unix_seconds(ts)
    day = F.date_add(F.lit("1970-01-01").cast("date"), floor_div(seconds, 86400).cast("int")).cast("string")
    of_day = F.pmod(seconds, F.lit(86400))
    clock = [floor_div(of_day, 3600), floor_div(of_day, 60) % 60, of_day % 60]
    return F.format_string("%sT%02d:%02d:%02dZ", day, *(c.cast("int") for c in clock))
