"""Small lookup tables attached to every row without a join.

A configuration table such as the tracked currency list is collected once,
by a scalar subquery, into an array value that Spark ships with the plan. Its
rows are the columns of every report, so it doesn't grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def tracked_list(tracked: DataFrame) -> Column:
    """Tracked currencies as an array of ``struct(currency, position, peg_rate)``."""
    return tracked.agg(F.collect_list(F.struct("currency", "position", "peg_rate"))).scalar()
