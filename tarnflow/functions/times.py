"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    hour,
    lit,
    make_dt_interval,
    to_date,
    unix_seconds,
)

_SECONDS_PER_DAY = 86400


def year_month(day: Column | str) -> Column:
    """Format a date or `timestamp_ntz` as `yyyy-MM`."""
    return date_format(to_date(day), "yyyy-MM")


def utc_year_month(instant: Column) -> Column:
    """Format a timestamp as `yyyy-MM` in UTC."""
    epoch_days = floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    return year_month(date_from_unix_date(epoch_days))


def hour_start(time: Column | str) -> Column:
    """Truncate a `timestamp_ntz` to the hour.

    `date_trunc` would convert through the session time zone and shift hours that fall in a DST gap.
    """
    return to_date(time).cast("timestamp_ntz") + make_dt_interval(lit(0), hour(time))
