"""Monetary sums and ratios that are accurate to the cent regardless of partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, column


def to_cents(amount: ColumnOrName) -> Column:
    """Cast an amount to ``decimal(18,2)``, rounding half away from zero. Returns null if non-finite or on overflow."""
    return column(amount).try_cast("decimal(18,2)")


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum floating-point amounts of any magnitude, returning a double that is rounded only once.

    Floating-point sums depend on row order and can drift by whole cents over billions of rows. To avoid
    this, amounts are summed as decimals and only the residual is summed as doubles: amounts of 1e16 or
    more, and digits beyond the eighth decimal place. Non-finite amounts are skipped.
    """
    decimal_part = column(amount).try_cast("decimal(24,8)")
    residual = F.when(
        F.abs(amount) < float("inf"),
        column(amount) - F.zeroifnull(decimal_part).cast("double"),
    )
    return F.zeroifnull(F.sum(decimal_part)).cast("double") + F.sum(residual)


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    scale: int = 2,
    precision: int = 18,
) -> Column:
    """Divide two integers or two-decimal amounts, rounding half away from zero. Null if undefined or on overflow.

    Uses integer division to avoid double rounding, since decimal division rounds before ``round`` is applied.
    """
    dividend = column(numerator).cast("decimal(30,2)")
    divisor = F.nullif(column(denominator).cast("decimal(30,2)"), F.lit(0))
    unscaled = F.call_function(
        "div", F.abs(dividend) * (2 * 10**scale) + F.abs(divisor), F.abs(divisor) * 2
    )
    sign = F.when((dividend < 0) != (divisor < 0), -1).otherwise(1)
    in_range = F.abs(dividend.cast("double") / divisor.cast("double")) < 10.0 ** (
        precision - scale
    )
    return F.when(
        in_range, unscaled * sign * F.lit(Decimal(1).scaleb(-scale))
    ).try_cast(f"decimal({precision},{scale})")


def percentage(part: ColumnOrName, total: ColumnOrName, precision: int = 18) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(column(part) * 100, total, precision=precision)
