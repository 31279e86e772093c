"""Exact decimal arithmetic. Sums don't depend on partitioning; rounding is half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column, total

MONEY_TYPE = "decimal(18,2)"
CENT = Decimal("0.01")


def to_money(amount: ColumnOrName) -> Column:
    return as_column(amount).cast(MONEY_TYPE)


def multiply_money(factor: ColumnOrName, amount: ColumnOrName) -> Column:
    """Multiply ``amount`` by ``factor`` and round to the cent; null if either is null."""
    return to_money(as_column(factor) * as_column(amount))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return to_money(F.sum(_to_cents(amount)) * CENT)


def sum_money(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return to_money(total(_to_cents(amount)) * CENT)


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2
) -> Column:
    """Divide and round to ``scale`` decimal places; null if the denominator is 0 or null.

    Narrowing both operands first makes Spark keep 20 decimal places in the quotient. Wider
    decimals keep as few as 6, which causes double rounding of values just below a midpoint.
    """
    quotient = F.try_divide(to_money(numerator), to_money(denominator))
    return quotient.cast(f"decimal(18,{scale})")


def safe_pct(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2
) -> Column:
    """Return the ratio as a percentage; null if the denominator is 0 or null."""
    return (safe_ratio(numerator, denominator, scale + 2) * 100).cast(
        f"decimal(18,{scale})"
    )


def pct_change(current: ColumnOrName, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``, to one decimal place."""
    return safe_pct(as_column(current) - previous, previous, scale=1)


def exceeds_tolerance(
    a: ColumnOrName, b: ColumnOrName, tolerance: Decimal = CENT
) -> Column:
    """Check whether two amounts differ by more than ``tolerance``; null if either is null."""
    return F.abs(as_column(a) - as_column(b)) > F.lit(tolerance)


def _to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents.

    Integers sum as exactly as decimals, in half the time and a third of the space.
    """
    return (to_money(amount) * 100).cast("long")
