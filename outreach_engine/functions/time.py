"""Time helpers for TIMESTAMP_NTZ columns; none depends on the session zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def ntz(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def week_start(ts: Column) -> Column:
    """Monday 00:00 of the week holding ``ts``, as TIMESTAMP_NTZ."""
    d = F.to_date(ts)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time, zone-free."""
    micros_of_day = (F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000
                     + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long"))
    return F.unix_date(F.to_date(ts)).cast("long") * 86_400_000_000 + micros_of_day


def newest_first(ts: Column) -> Column:
    """An ascending sort key that puts later times first (NULL stays NULL)."""
    return -epoch_micros(ts)
