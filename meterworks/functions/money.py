"""Exact arithmetic on monetary amounts.

Amounts are summed as integer cents, so totals are deterministic regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles retain cent precision below this magnitude.
_MAX_EXACT_AMOUNT = 1e13
# Nine trillion amounts below this magnitude can be summed as cents without overflowing a bigint.
_FAST_PATH_LIMIT = 1e4


def round_to_cents(amount: Column) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero.

    Nearly all amounts are already whole cents and skip the much slower decimal conversion.
    """
    return F.when(F.rint(amount * 100) / 100 == amount, amount).otherwise(
        F.round(amount, 2)
    )


def cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding to the nearest cent."""
    rounded_cents = F.rint(amount * 100)
    is_exact = (rounded_cents / 100 == amount) & (F.abs(amount) < _MAX_EXACT_AMOUNT)
    return F.when(is_exact, rounded_cents.cast("bigint")).otherwise(
        (amount.cast("decimal(19,2)") * 100).cast("bigint")
    )


def exact_sum(amount: Column, times: Column | int = 1) -> Column:
    """Return the decimal sum of amounts rounded to cents and weighted by ``times``, or 0 if there are none.

    Typical amounts are summed as integer cents. Rare large amounts are summed as decimals to avoid overflow.
    """
    is_small = F.abs(amount) < _FAST_PATH_LIMIT
    small_sum = (
        F.sum(F.when(is_small, cents(amount)) * times).cast("decimal(19,0)") / 100
    )
    large_sum = F.sum(F.when(~is_small, amount.cast("decimal(28,2)") * times))
    return (
        F.coalesce(small_sum, F.lit(0)).cast("decimal(28,2)")
        + F.coalesce(large_sum, F.lit(0))
    ).cast("decimal(28,2)")


def exact_mean(total_cents: Column, count: Column) -> Column:
    """Return the mean amount rounded to four decimal places (ties away from zero), or null if there are none."""
    numerator = F.abs(total_cents).cast("decimal(19,0)") * 200 + count
    magnitude = F.call_function("div", numerator, count * 2)
    scaled_mean = F.when(total_cents < 0, -magnitude).when(count > 0, magnitude)
    return (scaled_mean.cast("decimal(19,0)") / 10_000).cast("decimal(18,4)")


def amount_text(amount: Column) -> Column:
    """Format an amount rounded to cents, without trailing zeros: ``7``, ``7.5`` or ``7.25``."""
    return F.rtrim(
        F.rtrim(amount.try_cast("decimal(38,2)").cast("string"), F.lit("0")), F.lit(".")
    )
