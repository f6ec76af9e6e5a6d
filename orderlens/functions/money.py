"""Money arithmetic: exact sums, half-to-even rounding and guarded division.

Amounts arrive as doubles. Summing doubles depends on the order of the additions, which can
move a total from just below a half cent to just above it. So money is summed and divided as
``decimal(38,10)``: each double converts through its shortest text form (19.9 becomes exactly
19.9), sums are then exact, and rounding happens once, half to even, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,10)"


def exact(amount: Column | str) -> Column:
    """An amount as an exact decimal, for sums and ratios."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return c.cast(MONEY)


def round_money(x: Column, digits: int = 2) -> Column:
    """Round half to even ("banker's rounding") to ``digits`` decimals, as a double."""
    return F.bround(x, digits).cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when the denominator is zero or null."""
    return F.try_divide(numerator, denominator)


def scale_money(price: Column, factor: float, digits: int = 2) -> Column:
    """``price * factor`` rounded half-to-even, computed exactly in decimal arithmetic.

    A double product can land just above or below a half cent (89.45 * 0.9 is
    80.50500000000001 in binary), which would flip the rounding; the decimal product is
    exactly 80.505 and rounds to 80.50. The result is returned as a double.
    """
    product = price.cast("decimal(38,12)") * F.lit(str(factor)).cast("decimal(20,12)")
    return F.bround(product, digits).cast("double")
