"""Column-level building blocks shared by every job.

All functions take and return ``pyspark.sql.Column`` objects built from
Spark's own expressions, so they run inside whole-stage code generation and
never call into Python per row.

Time handling never depends on the session time zone: calendar fields are
derived from epoch seconds with integer arithmetic (``date_from_unix_date``,
``pmod``) or from ``TIMESTAMP_NTZ`` values, so a job gives the same UTC answer
whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as an integer: optional sign, then ASCII digits only.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# First and last second that a Spark timestamp can hold (years 1 to 9999, UTC).
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600
SECONDS_PER_MINUTE = 60


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- typing ---

def int_text(c: str | Column, dtype: str = "int") -> Column:
    """Integer typed from text, or NULL.

    Text that is an optional sign and digits, with surrounding spaces
    ignored, becomes an integer of ``dtype`` ('int' or 'bigint'); anything
    else (empty, '-', fractions, exponents, out of range) is NULL. Unlike a
    plain cast this never raises under ANSI mode and never truncates '1.5'.
    """
    t = F.trim(col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(dtype))


def lower_ascii(c: str | Column) -> Column:
    """Lower-cases ASCII letters only, leaving other characters untouched."""
    return F.translate(col(c), string.ascii_uppercase, string.ascii_lowercase)


def status_class(response: str | Column) -> Column:
    """'2xx' .. '5xx' for an integer status in 200-599, else 'other' (NULL too)."""
    r = col(response)
    return (
        F.when(r.between(200, 599), F.concat(F.floor(r / 100).cast("string"), F.lit("xx")))
        .otherwise(F.lit("other"))
    )


def is_success(response: str | Column) -> Column:
    """200 <= status < 300; a NULL status is not a success (never NULL itself)."""
    r = col(response)
    return F.coalesce((r >= 200) & (r < 300), F.lit(False))


# ------------------------------------------------------------------ time ---

def in_timestamp_range(epoch: str | Column) -> Column:
    e = col(epoch)
    return e.between(MIN_EPOCH, MAX_EPOCH)


def epoch_to_timestamp(epoch: str | Column) -> Column:
    """The instant of an epoch second; NULL outside years 1-9999 instead of an error."""
    e = col(epoch)
    return F.when(in_timestamp_range(e), F.timestamp_seconds(e))


def floor_epoch(epoch: str | Column, seconds: int) -> Column:
    """Epoch truncated down to a multiple of ``seconds`` (works for negatives); NULL below the 64-bit range."""
    e = col(epoch)
    return F.try_subtract(e, F.pmod(e, F.lit(seconds)))


def utc_date(epoch: str | Column) -> Column:
    """UTC calendar date of an epoch second, as a DATE."""
    e = col(epoch)
    days = (floor_epoch(e, SECONDS_PER_DAY) / SECONDS_PER_DAY).cast("int")
    return F.when(in_timestamp_range(e), F.date_from_unix_date(days))


def utc_hour(epoch: str | Column) -> Column:
    """UTC hour of day 0-23 of an epoch second, whatever its year."""
    return (F.pmod(col(epoch), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def utc_date_text(epoch: str | Column) -> Column:
    """'yyyy-MM-dd' of an epoch second in UTC."""
    return F.date_format(utc_date(epoch), "yyyy-MM-dd")


def utc_time_text(epoch: str | Column) -> Column:
    """'HH:mm:ss' (24-hour clock, zero-padded) of an epoch second in UTC."""
    e = col(epoch)
    sod = F.pmod(e, F.lit(SECONDS_PER_DAY))
    parts = (sod / SECONDS_PER_HOUR, F.pmod(sod, F.lit(SECONDS_PER_HOUR)) / SECONDS_PER_MINUTE,
             F.pmod(sod, F.lit(SECONDS_PER_MINUTE)))
    hour, minute, second = (F.lpad(p.cast("int").cast("string"), 2, "0") for p in parts)
    return F.when(in_timestamp_range(e), F.concat(hour, F.lit(":"), minute, F.lit(":"), second))


def utc_datetime_text(epoch: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of an epoch second in UTC."""
    return F.concat(utc_date_text(epoch), F.lit(" "), utc_time_text(epoch))


def epoch_to_ntz(epoch: str | Column) -> Column:
    """The UTC wall-clock time of an epoch second as TIMESTAMP_NTZ, built from calendar parts."""
    e = col(epoch)
    d = utc_date(e)
    sod = F.pmod(e, F.lit(SECONDS_PER_DAY))
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d),
        (sod / SECONDS_PER_HOUR).cast("int"),
        (F.pmod(sod, F.lit(SECONDS_PER_HOUR)) / SECONDS_PER_MINUTE).cast("int"),
        F.pmod(sod, F.lit(SECONDS_PER_MINUTE)).cast("int"),
    )


def ntz_to_epoch(ntz: str | Column) -> Column:
    """Epoch seconds of a UTC wall-clock TIMESTAMP_NTZ, from its date and time of day."""
    t = col(ntz)
    return (F.unix_date(F.to_date(t)).cast("bigint") * SECONDS_PER_DAY
            + F.hour(t) * SECONDS_PER_HOUR + F.minute(t) * SECONDS_PER_MINUTE + F.second(t))


def text_to_epoch(text: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Reads date-time text as UTC wall-clock time and returns epoch seconds; NULL if unparsable.

    The text is parsed straight to TIMESTAMP_NTZ, so a wall time that falls in
    a daylight-saving gap of the session zone is not shifted; the tolerant
    parse only guards against text that does not fit the format.
    """
    t, f = col(text), F.lit(fmt)
    return ntz_to_epoch(F.when(F.try_to_timestamp(t, f).isNotNull(), F.to_timestamp_ntz(t, f)))


def local_wall_time(epoch: str | Column, zone: str) -> Column:
    """Wall-clock time of an epoch second in a named zone (daylight saving applied), as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_to_ntz(epoch))


# ---------------------------------------------------------------- energy ---

def unmetered_wh(active_power_kw: str | Column, sub1: str | Column, sub2: str | Column,
                 sub3: str | Column) -> Column:
    """Active energy of one minute in Wh that no sub-meter sees.

    ``active_power * 1000 / 60 - sub1 - sub2 - sub3``, left to right in double
    precision; NULL when any input is NULL; not clamped at zero.
    """
    return col(active_power_kw) * 1000 / 60 - col(sub1) - col(sub2) - col(sub3)


def minute_energy_wh(active_power_kw: str | Column) -> Column:
    """Energy in Wh of one minute at a given average active power in kW."""
    return col(active_power_kw) * 1000 / 60


def minute_energy_kwh(active_power_kw: str | Column) -> Column:
    """Energy in kWh of one minute at a given average active power in kW."""
    return col(active_power_kw) / 60
