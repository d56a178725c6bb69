"""Rate arithmetic, significance flag and number rendering.

Rates and percent changes are binary doubles. Rounding follows the exact
binary value with ties to even, the way Python's ``round`` does, which
``format_number`` with a fixed pattern reproduces (Spark's ``round`` and
``bround`` work on a decimal rendering instead and disagree on values whose
next digit is a final 5). Adding ``0.0`` turns ``-0.0`` into ``0.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNIFICANCE_THRESHOLD = 0.5  # percent; a move is significant when |change| is above it
RATE_PLACES = 6
CHANGE_PLACES = 4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_change(today, yesterday) -> Column:
    """``(today - yesterday) / yesterday * 100``; 0.0 when yesterday is zero."""
    t, y = _col(today), _col(yesterday)
    return F.when(y == 0, F.lit(0.0)).otherwise((t - y) / y * F.lit(100.0))


def is_significant(change, threshold: float = SIGNIFICANCE_THRESHOLD) -> Column:
    """True when the unrounded change is strictly above the threshold in absolute value."""
    return F.abs(_col(change)) > F.lit(float(threshold))


def yes_no(flag) -> Column:
    return F.when(_col(flag), F.lit("Yes")).otherwise(F.lit("No"))


def round_exact(x, places: int) -> Column:
    """Round a double to ``places`` decimals on its exact binary value, ties to even."""
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", _col(x), F.lit(pattern)).cast("double") + F.lit(0.0)


def plain_number(x, max_places: int) -> Column:
    """Render a double without exponent or grouping, with one to ``max_places``
    decimals: 1 -> '1.0', 0.00005 -> '0.00005', 93.43 -> '93.43'."""
    pattern = "0.0" + "#" * (max_places - 1)
    return F.call_function("format_number", _col(x) + F.lit(0.0), F.lit(pattern))
