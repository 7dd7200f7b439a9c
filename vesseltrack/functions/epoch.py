"""Epoch normalisation: position lines carry seconds, milliseconds, fractions and exponents.

Values are read as exact decimals so that a fraction of a second or an exponent form never
picks up binary rounding before truncation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal wide enough for 20 integer digits with 18 fraction digits.
EPOCH_DECIMAL = "decimal(38,18)"
# First and last millisecond of the years 0001 to 9999, the range of a timestamp.
FIRST_TIMESTAMP_MS, LAST_TIMESTAMP_MS = -62_135_596_800_000, 253_402_300_799_999


def to_decimal(text: Column) -> Column:
    """Exact decimal value of a validated decimal literal, NULL when it does not fit."""
    return text.try_cast(EPOCH_DECIMAL)


def truncated_integer(dec: Column) -> Column:
    """Truncate toward zero to a 64-bit integer, NULL when out of range."""
    return dec.try_cast("bigint")


def nearest_integer(text: Column) -> Column:
    """Decimal text truncated toward zero, or the nearest 64-bit integer where it is beyond them."""
    near = text.try_cast("double")
    return F.coalesce(truncated_integer(to_decimal(text)),
                      F.when(near >= 2.0 ** 63, (1 << 63) - 1).when(near <= -(2.0 ** 63), -(1 << 63)).otherwise(near.try_cast("bigint")))


def guessed_millis(n: Column) -> Column:
    """Classic unit rule: an integer that prints as exactly 10 characters is seconds, anything
    else (13-digit milliseconds, faulty 9-digit clocks) is taken as milliseconds."""
    return F.when(F.length(n.cast("string")) == 10, n * 1000).otherwise(n)


def explicit_millis(dec: Column, unit: str) -> Column:
    """Milliseconds for a declared unit, truncated toward zero; NULL outside 64 bits."""
    factors = {"seconds": 1000, "s": 1000, "milliseconds": 1, "millis": 1, "ms": 1,
               "microseconds": None, "us": None}
    if unit not in factors:
        raise ValueError(f"unknown epoch unit {unit!r}")
    factor = factors[unit]
    if factor is None:
        scaled = F.try_divide(dec, F.lit(1000))
    else:
        scaled = F.try_multiply(dec, F.lit(factor).cast("decimal(4,0)"))
    return scaled.try_cast("bigint")


def to_timestamp(ts_ms: Column) -> Column:
    """Timestamp of epoch milliseconds, NULL outside the years 0001 to 9999."""
    return F.when(ts_ms.between(FIRST_TIMESTAMP_MS, LAST_TIMESTAMP_MS), F.timestamp_millis(ts_ms))


def elapsed_ms(earlier: Column, later: Column) -> Column:
    """Milliseconds between two epochs, NULL where the difference does not fit 64 bits."""
    return F.try_subtract(later, earlier)


def is_longer(earlier: Column, later: Column, limit_ms: int) -> Column:
    """Whether more than ``limit_ms`` lie between two ordered epochs; true without an earlier or
    later one, and for steps too long for 64 bits."""
    return F.coalesce(elapsed_ms(earlier, later) > limit_ms, F.lit(True))
