"""Date and time helpers. Timestamps are naive UTC and independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, trunc

from payledger.functions import ColumnOrName, as_column

TimeLike = datetime | date | str


def parse_time(value: TimeLike) -> datetime:
    """Convert a date, datetime or ISO 8601 string to naive UTC. Raise `ValueError` otherwise."""
    try:
        parsed = datetime.fromisoformat(
            value.isoformat() if isinstance(value, date) else value
        )
    except (TypeError, ValueError):
        raise ValueError(f"{value!r} is not a date or time") from None
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def time_literal(value: TimeLike | None) -> Column:
    """Build a `timestamp_ntz` literal, avoiding a column cast that blocks predicate pushdown."""
    return lit(None if value is None else parse_time(value).isoformat()).cast(
        "timestamp_ntz"
    )


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(timestamp), "month")


def days_until(start: ColumnOrName, end: TimeLike) -> Column:
    """Return the number of calendar days from `start` to `end`; negative if `start` is later."""
    return datediff(day_of(time_literal(end)), day_of(start))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (as_column(timestamp) - time_literal("1970-01-01")).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")
