"""Money arithmetic on exact decimals.

Line revenue is ``unit_price * quantity * (1 - discount)``. With a
``decimal(19,4)`` price, a ``smallint`` quantity and a ``decimal(5,4)``
discount the product is ``decimal(32,8)``: every digit is kept, and a sum of
lines is ``decimal(38,8)``, still exact. Totals are rounded once, after
summing, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _one() -> Column:
    # The literal one must be a narrow decimal: an integer literal would widen
    # the product beyond 38 digits and Spark would then drop scale.
    return F.lit(1).cast("decimal(1,0)")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(price="unit_price", quantity="quantity", discount="discount") -> Column:
    """Exact discounted revenue of one order line; null when the price is null."""
    return _col(price) * _col(quantity).cast("decimal(5,0)") * (_one() - _col(discount))


def gross_revenue(price="unit_price", quantity="quantity") -> Column:
    """Exact undiscounted revenue of one order line."""
    return _col(price) * _col(quantity).cast("decimal(5,0)")


def to_money(total, precision: int = 12, scale: int = 2, what: str = "amount") -> Column:
    """Round an exact total half away from zero to ``decimal(precision, scale)``.

    A value that does not fit makes the job fail rather than return a wrong or
    null number, whatever the session's ANSI setting.
    """
    total = _col(total)
    rounded = F.round(total, scale)
    limit = F.lit(10 ** (precision - scale)).cast(f"decimal({precision - scale + 1},0)")
    checked = F.when(F.abs(rounded) < limit, rounded).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} does not fit decimal({precision},{scale}): "),
                               rounded.cast("string"))))
    return F.when(total.isNull(), F.lit(None)).otherwise(checked).cast(f"decimal({precision},{scale})")
