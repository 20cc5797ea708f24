"""Parse numbers and epoch times from untrusted text. Invalid input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from clickledger.schemas import PRICE_TYPE

# A decimal number with optional sign and exponent, and no surrounding characters.
DECIMAL_NUMBER_PATTERN = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

# Fast path for the common case: few digits and no exponent.
SHORT_NUMBER_PATTERN = r"\A[0-9.]{1,20}+\z"

# Epoch seconds at the start of the year 10000. Timestamps sent in milliseconds exceed this limit.
EPOCH_SECONDS_LIMIT = 253_402_300_800

WHOLE_SECONDS_TYPE = "decimal(12,0)"
EXACT_SECONDS_TYPE = "decimal(18,6)"


def parse_decimal(text: str, decimal_type: str) -> Column:
    """Parse a decimal, rounding to the type's scale. Return null on invalid input or overflow.

    Extreme values bypass the cast, which would spend minutes expanding ``1e-400000000``
    and would fail on ``1e2147483647`` even with ``try_cast``.
    """
    return expr(f"""
        CASE WHEN {text} RLIKE r'{SHORT_NUMBER_PATTERN}' THEN try_cast({text} AS {decimal_type})
             WHEN {text} NOT RLIKE r'{DECIMAL_NUMBER_PATTERN}' THEN NULL
             WHEN abs(try_cast({text} AS double)) < 1e-20 THEN CAST(0 AS {decimal_type})
             WHEN abs(try_cast({text} AS double)) < 1e20 THEN try_cast({text} AS {decimal_type})
        END
    """)


def price(text: str) -> Column:
    return parse_decimal(text, PRICE_TYPE)


def is_valid_epoch_seconds(seconds: str) -> str:
    """Return a SQL predicate checking that epoch seconds fall in the years 1970 to 9999."""
    return f"{seconds} >= 0 AND {seconds} < {EPOCH_SECONDS_LIMIT}"


def epoch_seconds(time_col: str) -> Column:
    """Convert a timestamp to decimal epoch seconds with microsecond precision."""
    return expr(f"unix_micros({time_col}) * 0.000001BD")
