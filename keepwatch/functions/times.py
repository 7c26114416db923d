"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def utc_date(timestamp_col: str) -> Column:
    """Convert a timestamp column to its UTC date."""
    micros = f"unix_micros({timestamp_col})"
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}))"
    )


def utc_month(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its UTC month."""
    return F.trunc(utc_date(timestamp_col), "month")


def delayed_beyond(hours: int) -> Column:
    """Return whether an update arrived more than ``hours`` after ``changed_at``. Null if either timestamp is null."""
    return F.expr(
        f"unix_micros(received_at) - unix_micros(changed_at) > {hours * _MICROS_PER_HOUR}"
    )
