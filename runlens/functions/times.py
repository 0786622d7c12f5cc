"""Arithmetic on `timestamp_ntz` columns that is independent of the session time zone.

`date_trunc` and `timestampdiff` convert to the session time zone first, which shifts timestamps
that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    expr,
    hour,
    inline,
    lit,
    make_dt_interval,
    pmod,
    struct,
    trunc,
)

GRAINS = ("day", "week", "month")

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def start_of_day(dt: datetime) -> datetime:
    """Truncate `dt` to midnight UTC."""
    return datetime.combine(to_naive_utc(dt).date(), datetime.min.time())


def timestamp_literal(dt: datetime) -> Column:
    """Return a `timestamp_ntz` literal, which allows predicate pushdown to the Parquet scan."""
    return expr(timestamp_literal_sql(dt))


def timestamp_literal_sql(dt: datetime) -> str:
    """Return a `timestamp_ntz` literal as a SQL string."""
    return f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat()}'"


def start_of_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def period_start(timestamp: Column, grain: str) -> Column:
    """Return the start date of the day, week or month of `timestamp`. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; choose from {GRAINS}")
    day = timestamp.cast("date")
    return day if grain == "day" else trunc(day, grain)


def explode_periods(timestamp: Column, grains: tuple[str, ...] = GRAINS) -> Column:
    """Explode `timestamp` into one (`grain`, `period_start`) row per grain."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start(timestamp, grain).alias("period_start"),
        )
        for grain in grains
    ]
    return inline(array(*periods))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional seconds."""
    return _interval_to_micros(end - start) / 1_000_000


def epoch_micros(timestamp: Column) -> Column:
    """Convert `timestamp` to microseconds since the Unix epoch."""
    return _interval_to_micros(timestamp - timestamp_literal(_EPOCH))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to `timestamp_ntz`."""
    return timestamp_literal(_EPOCH) + expr(_MICROSECOND) * micros


def ceil_to_interval_micros(timestamp: Column, interval: timedelta) -> Column:
    """Round `timestamp` up to a multiple of `interval`, in microseconds since the Unix epoch."""
    micros = epoch_micros(timestamp)
    return micros + pmod(-micros, lit(interval // timedelta(microseconds=1)))


def _interval_to_micros(interval: Column) -> Column:
    return call_function("div", interval, expr(_MICROSECOND))
