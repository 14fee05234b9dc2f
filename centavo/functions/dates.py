"""Date arithmetic on timezone-naive timestamps.

Payment timestamps have no time zone. These helpers never convert them to instants, so results are independent of
the session time zone and its daylight saving transitions.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from centavo.functions.columns import ColumnOrName, as_column

DAYS_PER_YEAR = 365.25
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def start_of_day(day: date) -> Column:
    """Return 00:00 on ``day`` as a timestamp literal. Filters against it are pushed down to the Parquet scan."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(day) * 12 + F.month(day)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    return (
        seconds_between(start_of_day(date(1970, 1, 1)), timestamp) * MICROS_PER_SECOND
    ).cast("bigint")


def period_index(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the tumbling window of length ``seconds`` that contains the timestamp."""
    seconds_of_day = (
        as_column(timestamp) - truncate_to_day(timestamp).cast("timestamp_ntz")
    ).cast("bigint")
    return F.floor(
        (
            F.unix_date(truncate_to_day(timestamp)).cast("bigint") * SECONDS_PER_DAY
            + seconds_of_day
        )
        / seconds
    )


def age_in_years(birth_date: ColumnOrName, as_of: Column) -> Column:
    """Return the age in 365.25-day years, which can reach a whole number one day before or after the birthday."""
    return F.datediff(as_of, as_column(birth_date)) / DAYS_PER_YEAR
