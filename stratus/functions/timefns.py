"""Time expressions that give the same answer in every session time zone.

Poll times (``fetched_at``) and event times are zoneless wall times
(``TIMESTAMP_NTZ``); markers such as ``processed_at`` are instants
(``TIMESTAMP``). Spark's ``date_format`` and ``date_trunc`` route zoneless
values through the session zone, so these helpers work from the calendar
fields and from microsecond arithmetic instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event-time text accepted from the provider: 'YYYY-MM-DD', a space, a one- or
# two-digit hour, ':MM' and optionally ':SS'. Anything else has no event time.
EVENT_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?\z"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text) -> Column:
    """Parse provider wall-time text into ``TIMESTAMP_NTZ``; null when the
    text is not a valid calendar time in the accepted form."""
    s = _col(text)
    clock = F.split(F.substring(s, 12, 8), ":")
    hour = clock.getItem(0).cast("int")
    minute = clock.getItem(1).cast("int")
    second = F.coalesce(F.try_element_at(clock, F.lit(3)).cast("int"), F.lit(0))
    stamp = F.try_make_timestamp_ntz(
        F.substring(s, 1, 4).cast("int"),
        F.substring(s, 6, 2).cast("int"),
        F.substring(s, 9, 2).cast("int"),
        hour,
        minute,
        second,
    )
    valid = s.rlike(EVENT_TIME_PATTERN) & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(valid, stamp)


def event_date_prefix_filter(text, cutoff: dt.datetime) -> Column:
    """A necessary condition for ``event_time(text) >= cutoff`` that Parquet
    can evaluate from row-group statistics: parseable text starts with its
    ISO date, so it sorts at or after the cutoff's date string."""
    return _col(text) >= F.lit(cutoff.strftime("%Y-%m-%d"))


def hour_floor(ts) -> Column:
    """Zoneless timestamp with minutes, seconds and fractions set to zero."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def day_floor(ts) -> Column:
    """Zoneless midnight starting the day of ``ts``."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.lit(0), F.lit(0), F.lit(0))


def local_to_utc(ts, source_tz: str) -> Column:
    """UTC wall time of a local wall time in ``source_tz``. A repeated autumn
    hour maps to the earlier instant; a skipped spring time keeps the offset
    in force before the change."""
    return F.convert_timezone(F.lit(source_tz), F.lit("UTC"), _col(ts))


def ntz_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zoneless time, read as UTC.

    Built from the calendar fields, which never depend on the session
    zone; ``timestamp_diff`` would route the value through the session zone
    and shift wall times that fall in a daylight-saving gap."""
    t = _col(ts)
    day_micros = F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86_400_000_000)
    clock = (F.hour(t).cast("bigint") * F.lit(3_600) + F.minute(t).cast("bigint") * F.lit(60)) * F.lit(1_000_000)
    second_micros = (F.extract(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("bigint")
    return day_micros + clock + second_micros


def instant_to_utc_wall(ts) -> Column:
    """The UTC wall time (``TIMESTAMP_NTZ``) of an instant (``TIMESTAMP``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))


def utc_wall_to_instant(ts) -> Column:
    """The instant (``TIMESTAMP``) of a zoneless time read as UTC."""
    return F.timestamp_micros(ntz_micros(ts))


def format_micros(ts) -> Column:
    """Zoneless time as 'yyyy-MM-dd HH:mm:ss.SSSSSS', independent of the
    session zone."""
    t = _col(ts)
    frac = F.pmod(ntz_micros(t), F.lit(1_000_000)).cast("int")
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d.%06d",
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t), frac,
    )


def seconds_between(later_micros: Column, earlier_micros: Column) -> Column:
    """Difference of two microsecond counts in (fractional) seconds."""
    return (later_micros - earlier_micros).cast("double") / F.lit(1_000_000.0)


def ntz_literal(value: dt.datetime) -> Column:
    """A zoneless timestamp literal, never shifted by any zone."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")


def instant_literal(value: dt.datetime) -> Column:
    """An instant literal; a naive ``value`` is read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = (value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def as_utc(value) -> dt.datetime:
    """Normalise a run time (text or datetime) to a naive UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace(" UTC", "").replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value
