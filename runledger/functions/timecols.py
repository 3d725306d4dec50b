"""Zone-less timestamp helpers.

All stored instants are ``TIMESTAMP_NTZ`` holding UTC. Literals are built
from text so that the session time zone never shifts them, and differences,
truncation and shifts are computed from date and time fields as wall-clock
microseconds, which no session time zone can change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.columns import col

MICROS_PER_MINUTE = 60_000_000


def ts_lit(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def to_local(c, tz: str) -> Column:
    """Wall-clock time in ``tz`` of a UTC zone-less timestamp (null stays null)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col(c))


def _epoch_date() -> Column:
    return F.lit("1970-01-01").cast("date")


def wall_micros(c) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp's wall-clock
    reading, computed from its date and time fields.

    Spark's ``timestamp_diff``, ``date_trunc`` and ``date_format`` read
    zone-less values through the session time zone around daylight-saving
    changes; field extraction does not, so all arithmetic goes through this.
    """
    c = col(c)
    days = F.datediff(F.to_date(c), _epoch_date()).cast("long")
    seconds = F.date_part(F.lit("SECOND"), c)
    return (days * F.lit(86_400_000_000) + F.hour(c).cast("long") * F.lit(3_600_000_000)
            + F.minute(c).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))


def from_wall_micros(us: Column) -> Column:
    """The zone-less timestamp whose wall-clock reading is ``us`` after 1970-01-01."""
    days = floor_div(us, 86_400_000_000)
    rest = us - days * F.lit(86_400_000_000)
    hours = floor_div(rest, 3_600_000_000)
    rest = rest - hours * F.lit(3_600_000_000)
    minutes = floor_div(rest, 60_000_000)
    rest = rest - minutes * F.lit(60_000_000)
    day = F.date_add(_epoch_date(), days.cast("int"))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                hours.cast("int"), minutes.cast("int"),
                                (rest / F.lit(1_000_000)).cast("decimal(8,6)"))


def add_micros(c, micros) -> Column:
    """``c`` moved by ``micros`` microseconds of wall-clock time."""
    amount = micros if isinstance(micros, Column) else F.lit(int(micros))
    return from_wall_micros(wall_micros(c) + amount)


def micros_between(start, end) -> Column:
    return wall_micros(end) - wall_micros(start)


_UNIT_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000}


def boundaries_crossed(unit: str, start, end) -> Column:
    """Number of ``unit`` boundaries between two instants (both truncated first)."""
    size = _UNIT_MICROS[unit.lower()]
    return floor_div(wall_micros(end), size) - floor_div(wall_micros(start), size)


def round_half_up_seconds(c) -> Column:
    """Round to the whole second, half a second rounding up."""
    c = col(c) + F.expr("INTERVAL '0.5' SECOND")
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.day(c), F.hour(c), F.minute(c),
                                F.second(c).cast("decimal(8,6)"))


def floor_div(a: Column, b: int) -> Column:
    """Integer floor division for longs of either sign.

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the division is exact
    for magnitudes below 2**53 (285 years in microseconds).
    """
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def ceil_div(a: Column, b: int) -> Column:
    """Exact integer ceiling division for longs of either sign."""
    return F.lit(0) - floor_div(F.lit(0) - a, b)


def previous_day_at(now, hour: int) -> Column:
    """``hour``:00 on the calendar day before the date of ``now``."""
    day_before = F.date_sub(F.to_date(ts_lit(now)), 1)
    return F.make_timestamp_ntz(F.year(day_before), F.month(day_before),
                                F.dayofmonth(day_before), F.lit(hour), F.lit(0), F.lit(0))
