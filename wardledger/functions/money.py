"""Exact money arithmetic.

Amounts become decimals before they are added, so a total doesn't depend on how rows are partitioned.
They turn back into doubles only in finished results.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardledger.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(24,2)"
MONEY_TOTAL_TYPE = "decimal(34,2)"
_OVERFLOW_THRESHOLD = 1e22

_DECIMAL_PATTERN = r"\A[+-]?[0-9]{1,12}(\.[0-9]+)?\z"


def to_money(amount: ColumnOrName) -> Column:
    """Cast to a two-place decimal. NaN and infinities become null; finite magnitudes of 1e22 or more fail the job."""
    amount = as_column(amount)
    error_message = F.concat(
        F.lit("too large for exact money arithmetic: "), amount.cast("string")
    )
    return F.when(F.abs(amount) < _OVERFLOW_THRESHOLD, amount.cast(MONEY_TYPE)).when(
        F.abs(amount) < inf, F.raise_error(error_message)
    )


def text_money(text: ColumnOrName) -> Column:
    """Parse a plain numeric string as a two-place decimal. Values such as '$12.00' and '1,250.00' become null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL_PATTERN), trimmed.try_cast("decimal(18,2)"))


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return or_zero(F.sum(value))


def as_doubles(*col_names: str) -> list[Column]:
    """Cast the named columns to doubles for final output."""
    return [F.col(name).cast("double").alias(name) for name in col_names]


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null where the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def decimal_divide_by_count(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return `value / count` as a two-place decimal, rounded half away from zero, or null where the count is 0.

    Uses integer division because floating-point error could round ties the wrong way.
    """
    value = as_column(value).cast("decimal(32,2)")
    count = as_column(count)
    half_cents = (value * 200 + F.when(value < 0, -count).otherwise(count)).cast(
        "decimal(34,0)"
    )
    return F.when(
        count > 0,
        ((half_cents - half_cents % (count * 2)) / (count * 200)).cast("decimal(30,2)"),
    )


def divide_by_count(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the result of `decimal_divide_by_count` as a double for final output."""
    return decimal_divide_by_count(value, count).cast("double")


def percentage(count: ColumnOrName, total_count: ColumnOrName) -> Column:
    """Return `count` as a percentage of `total_count`, rounded to two decimal places."""
    return divide_by_count(as_column(count) * 100, total_count)
