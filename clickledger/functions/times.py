"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, pmod, timestamp_micros, unix_micros

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def _floored_micros(time_col: str, bucket_seconds: int) -> str:
    if bucket_seconds <= 0:
        raise ValueError(
            f"A time slot must last at least a second, not {bucket_seconds}"
        )
    return f"(unix_micros({time_col}) - pmod(unix_micros({time_col}), {bucket_seconds * MICROS_PER_SECOND}))"


def _time_bucket_index_sql(time_col: str, bucket_seconds: int) -> str:
    return f"({_floored_micros(time_col, bucket_seconds)} div {bucket_seconds * MICROS_PER_SECOND})"


def time_bucket_index(time_col: str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's time bucket, counted from the Unix epoch."""
    return expr(_time_bucket_index_sql(time_col, bucket_seconds))


def time_bucket_start(time_col: str, bucket_seconds: int) -> Column:
    """Return the start of the epoch-aligned bucket ``[start, end)`` containing the timestamp."""
    return expr(f"timestamp_micros({_floored_micros(time_col, bucket_seconds)})")


def utc_date(time_col: str) -> Column:
    return expr(
        f"date_from_unix_date(CAST({_time_bucket_index_sql(time_col, DAY)} AS int))"
    )


def utc_hour(time_col: str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return expr(f"CAST(pmod({_time_bucket_index_sql(time_col, HOUR)}, 24) AS int)")


def round_to_second(time_col: Column) -> Column:
    """Round a timestamp to the nearest second, with ties rounded up."""
    shifted_micros = unix_micros(time_col) + MICROS_PER_SECOND // 2
    return timestamp_micros(shifted_micros - pmod(shifted_micros, MICROS_PER_SECOND))
