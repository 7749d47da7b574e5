"""Arithmetic on ``timestamp_ntz`` values that represent UTC.

Spark's ``unix_millis``, ``timestampdiff`` and ``date_trunc`` depend on the session time zone. These functions use only
interval arithmetic, so their results are unaffected by time zones and daylight saving transitions.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.functions import Expression, as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)

# About 285,000 years: the largest offset that does not overflow a timestamp.
MAX_MILLIS = 9 * 10**15

# Years 1 to 9999, the timestamp range supported by databases and most other consumers.
EPOCH_MILLIS_RANGE = tuple(
    (bound - EPOCH) // MILLISECOND for bound in (datetime.min, datetime.max)
)


def timestamp_lit(value: datetime | None) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    if value is None:
        return F.expr("CAST(NULL AS timestamp_ntz)")
    if value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_lit(duration: timedelta) -> Column:
    """Create an interval literal."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECOND")


def micros_between(start: Expression, end: Expression) -> Column:
    """Return the microseconds from ``start`` to ``end`` as an integer, so that sums are exact."""
    return F.call_function(
        "div", as_column(end) - as_column(start), interval_lit(MICROSECOND)
    )


def seconds_between(start: Expression, end: Expression) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def time_bucket_index(
    origin: datetime, ts: Expression, bucket_size: timedelta
) -> Column:
    """Return the index of the time bucket containing ``ts``: zero at ``origin`` and negative before it."""
    micros = micros_between(timestamp_lit(origin), ts)
    bucket_micros = F.lit(bucket_size // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def time_bucket_start(
    origin: datetime, bucket_index: Expression, bucket_size: timedelta
) -> Column:
    """Return the start timestamp of the time bucket at ``bucket_index``, counting from ``origin``."""
    return timestamp_lit(origin) + interval_lit(bucket_size) * as_column(bucket_index)


def floor_timestamp(ts: Expression, bucket_size: timedelta) -> Column:
    """Round ``ts`` down to the start of its minute, day or other time bucket."""
    return as_column(ts) - interval_lit(MICROSECOND) * F.pmod(
        epoch_micros(ts), F.lit(bucket_size // MICROSECOND)
    )


def epoch_micros(ts: Expression) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_lit(EPOCH), ts)


def from_epoch_micros(micros: Expression) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`epoch_micros`."""
    return time_bucket_start(EPOCH, micros, MICROSECOND)


def epoch_millis(ts: Expression) -> Column:
    """Convert a timestamp to milliseconds since the Unix epoch, rounding down."""
    return time_bucket_index(EPOCH, ts, MILLISECOND)


def from_epoch_millis(millis: Expression) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range. Inverse of :func:`epoch_millis`."""
    return F.when(
        as_column(millis).between(-MAX_MILLIS, MAX_MILLIS),
        time_bucket_start(EPOCH, millis, MILLISECOND),
    )


def is_deadline_in_range(ts: Expression, millis: Expression) -> Column:
    """Check whether ``ts`` plus ``millis`` falls within years 1 to 9999, without overflowing on large offsets."""
    return as_column(millis).between(
        *(F.lit(bound) - epoch_millis(ts) for bound in EPOCH_MILLIS_RANGE)
    )


def add_millis(ts: Expression, millis: Expression) -> Column:
    """Add milliseconds to a timestamp. Filter out offsets beyond ``MAX_MILLIS`` first, or they will fail the job."""
    return as_column(ts) + interval_lit(MILLISECOND) * as_column(millis)
