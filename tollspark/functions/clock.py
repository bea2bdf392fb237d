"""Panama wall-clock time and batch labels.

Panama keeps UTC-5 all year, so local time is a fixed shift. The conversion
works on epoch microseconds, which makes it independent of the session time
zone: the same job gives the same labels on any cluster.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PANAMA_OFFSET_HOURS = 5
PANAMA_SUFFIX = "-05:00"
_MICROS_PER_DAY = 86_400_000_000


def truncate_millis(ts: Column) -> Column:
    """Epoch microseconds of a UTC instant, truncated to whole milliseconds."""
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(1000))


def micros_to_ntz(micros: Column) -> Column:
    """Zone-less timestamp whose wall-clock digits are the given epoch micros."""
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    rest = micros - days * F.lit(_MICROS_PER_DAY)
    midnight = F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(
        secs=(rest.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)"))


def to_local_time(ts: Column) -> Column:
    """UTC instant to Panama wall-clock time, millisecond precision."""
    shift = PANAMA_OFFSET_HOURS * 3_600_000_000
    return micros_to_ntz(truncate_millis(ts) - F.lit(shift))


def hhmm_label(local: Column) -> Column:
    """Zero-padded 24-hour HH:MM of a wall-clock time, seconds dropped."""
    return F.date_format(local, "HH:mm")


def iso_local_text(local: Column) -> Column:
    """Wall-clock time as ISO text with the Panama offset."""
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit(PANAMA_SUFFIX))


def panama_now() -> Column:
    """The current Panama wall-clock time as one literal for the whole run."""
    now = _dt.datetime.now(_dt.timezone.utc) - _dt.timedelta(hours=PANAMA_OFFSET_HOURS)
    return panama_literal(now.replace(tzinfo=None))


def panama_literal(value: _dt.datetime | str) -> Column:
    """A zone-less timestamp literal, parsed without the session zone."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(text))
