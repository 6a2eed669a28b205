"""Calendar keys and time coarsening on ``timestamp_ntz`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.geo import col


def seconds_between(start, end) -> Column:
    """``end - start`` in (fractional) seconds, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)).cast("double") / 1e6


def micros_between(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def calendar_keys(ts) -> dict[str, Column]:
    """year, yday (from 1), dhour, yhour = dhour + 24*yday, dweek (Monday 0),
    whour = dhour + 24*dweek and ISO calweek of a timestamp."""
    t = col(ts)
    dhour = F.hour(t)
    yday = F.dayofyear(t)
    dweek = F.weekday(t)
    return {
        "year": F.year(t),
        "yday": yday,
        "dhour": dhour,
        "yhour": dhour + 24 * yday,
        "dweek": dweek,
        "whour": dhour + 24 * dweek,
        "calweek": F.weekofyear(t),
    }


def floor_minutes(ts, minutes: int = 15) -> Column:
    """Floor to a multiple of ``minutes`` within the hour; seconds become 0; NULL stays NULL."""
    t = col(ts)
    m = F.minute(t)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                m - F.pmod(m, F.lit(minutes)), F.lit(0))


def hour_floor(ts) -> Column:
    """Truncate to the clock hour, keeping ``timestamp_ntz``."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def day_hour_index(ts) -> Column:
    """Hours since 1970-01-01 of the wall-clock time (monotonic in ``ts``)."""
    t = col(ts)
    return F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(t)


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive ``datetime``, free of any time zone.

    Built from its text, so neither the Python process's zone nor the session
    zone shifts the wall-clock value.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
