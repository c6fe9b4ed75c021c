"""Exact arithmetic on amounts stored as 64-bit integers in minor currency units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.functions.literals import as_column


def exact_sum(amount: str) -> Column:
    """Sum a bigint column or SQL expression as decimal(38,0), returning null if there are no non-null values.

    A bigint sum can overflow, and a decimal sum allocates objects for every row. Instead, each amount is split into
    four 16-bit limbs, which are summed as bigints (safe for 10^14 rows) and recombined once per group.
    """
    limbs = {
        shift: f"({amount}) >> {shift}" + (" & 65535" if shift < 48 else "")
        for shift in (48, 32, 16, 0)
    }
    total = " + ".join(
        f"CAST(sum({limb}) AS decimal(19,0)) * {1 << shift}"
        for shift, limb in limbs.items()
    )
    return F.expr(f"CAST({total} AS decimal(38,0))")


def exact_sum_or_zero(amount: str) -> Column:
    """Like :func:`exact_sum`, but return 0 instead of null."""
    return coalesce_zero(exact_sum(amount))


def coalesce_zero(column: Column | str) -> Column:
    """Replace null with 0 of the same type."""
    return F.coalesce(column, F.lit(0))


def unit_rate() -> Column:
    """Return an exchange rate of 1, with the same decimal type as quoted rates."""
    return F.expr("CAST(1 AS decimal(10,6))")


def rate_or_one(rate: Column | str) -> Column:
    """Default a null exchange rate to 1, so amounts without a quote are left unconverted."""
    return F.coalesce(rate, unit_rate())


def convert_amount(amount: Column | str, rate: Column | str) -> Column:
    """Multiply an amount or a sum of amounts by a rate with six decimal places, without loss of precision."""
    return (as_column(amount) * as_column(rate)).cast("decimal(38,6)")


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )
