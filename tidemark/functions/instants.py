"""Instants, high-water marks and time arithmetic that ignore the session time zone.

A high-water mark is an instant. It travels between Spark and Python as epoch
microseconds or as a time-zone-aware UTC ``datetime``, never as zone-less
text, so a load selects the same rows whatever ``spark.sql.session.timeZone``
is set to. Calendar helpers (UTC date, UTC hour) are built from epoch
arithmetic for the same reason.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UTC = timezone.utc

# The default mark of an entity that was never loaded, or whose stored mark is NULL.
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_MICROS_PER_DAY = 86_400_000_000


def exact_column(name: str) -> Column:
    """A column by its exact name, even one containing dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_instant(value) -> datetime | None:
    """Normalise a mark to an aware UTC ``datetime``.

    Accepts an aware or naive ``datetime`` (naive means UTC), a ``date``
    (midnight UTC), epoch microseconds as ``int``, ISO-8601 text (a trailing
    ``Z`` or offset is honoured, none means UTC) or ``None``.
    """
    if value is None:
        return None
    if isinstance(value, datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    if isinstance(value, int):
        return micros_to_instant(value)
    if isinstance(value, str):
        text = value.strip()
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        return to_instant(datetime.fromisoformat(text))
    raise TypeError(f"cannot use {type(value).__name__} as an instant")


def micros_to_instant(micros: int | None) -> datetime | None:
    if micros is None:
        return None
    return EPOCH + timedelta(microseconds=int(micros))


def instant_to_micros(value) -> int | None:
    inst = to_instant(value)
    if inst is None:
        return None
    delta = inst - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_lit(value) -> Column:
    """A ``timestamp`` literal for an instant; NULL stays a typed NULL."""
    inst = to_instant(value)
    if inst is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(instant_to_micros(inst)))


def micros_of(col: Column | str, dtype: T.DataType) -> Column:
    """Epoch microseconds of a time column. Dates are midnight UTC and
    ``timestamp_ntz`` values are read as UTC wall time."""
    c = exact_column(col) if isinstance(col, str) else col
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestampdiff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long") * F.lit(_MICROS_PER_DAY)
    raise TypeError(f"{dtype.simpleString()} is not a time type")


def is_time_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType))


def later_than(col_name: str, dtype: T.DataType, mark) -> Column:
    """``col > mark`` written so that Parquet can push it down: the column is
    compared bare against a literal of its own type. NULL never passes."""
    inst = to_instant(mark)
    c = exact_column(col_name)
    if isinstance(dtype, T.TimestampType):
        return c > instant_lit(inst)
    if isinstance(dtype, T.TimestampNTZType):
        wall = inst.replace(tzinfo=None).isoformat(sep=" ")
        return c > F.lit(wall).cast("timestamp_ntz")
    if isinstance(dtype, T.DateType):
        # d (midnight UTC) > mark  <=>  d > floor(mark / 1 day)
        floor_day = (inst - EPOCH).days
        return c > F.lit((EPOCH + timedelta(days=floor_day)).date())
    raise TypeError(f"column {col_name} of type {dtype.simpleString()} cannot carry a mark")


def earlier_than(col_name: str, dtype: T.DataType, bound) -> Column:
    """``col < bound`` with the same push-down shape as :func:`later_than`."""
    inst = to_instant(bound)
    c = exact_column(col_name)
    if isinstance(dtype, T.TimestampType):
        return c < instant_lit(inst)
    if isinstance(dtype, T.TimestampNTZType):
        return c < F.lit(inst.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(dtype, T.DateType):
        # d < bound  <=>  d < ceil(bound / 1 day)
        micros = instant_to_micros(inst)
        ceil_day = -((-micros) // _MICROS_PER_DAY)
        return c < F.lit((EPOCH + timedelta(days=ceil_day)).date())
    raise TypeError(f"column {col_name} of type {dtype.simpleString()} cannot carry a mark")


def utc_date(col: Column | str) -> Column:
    """Calendar date of a ``timestamp`` in UTC."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """A ``timestamp`` truncated to its UTC hour."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / F.lit(3600)) * F.lit(3600))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.floor((F.unix_micros(e) - F.unix_micros(s)) / F.lit(1_000_000)).cast("long")


def utc_slot_time(year: Column, month: Column, day: Column, hhmm: Column) -> Column:
    """UTC instant of an export slot given as folder-name parts; NULL if they name no real time."""
    hh = F.substring(hhmm, 1, 2).cast("int")
    mm = F.substring(hhmm, 3, 2).cast("int")
    return F.try_make_timestamp(
        year.cast("int"), month.cast("int"), day.cast("int"), hh, mm, F.lit(0).cast("decimal(16,6)"), F.lit("UTC")
    )
