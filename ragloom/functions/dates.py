"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _micros_to_date(F.unix_micros(instant))


def next_run_date(instant: Column, run_hour: int) -> Column:
    """Return the UTC date of the first run strictly after ``instant`` for a job scheduled daily at ``run_hour``."""
    return _micros_to_date(F.unix_micros(instant) + (24 - run_hour) * _MICROS_PER_HOUR)


def _micros_to_date(micros: Column) -> Column:
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))
