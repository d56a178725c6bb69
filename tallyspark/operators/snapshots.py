"""Latest-per-key choice, date spans and the backward as-of lookup.

Spark has no as-of join. Here the lookup runs over *distinct dates only*:
wanted dates and snapshot dates are stacked, sorted once, and each wanted
date takes the last snapshot date seen so far. The sort covers one row per
calendar day of the history (a few thousand rows for decades of data), so it
stays small whatever the number of landed fetches, and its result joins back
to the data on an equality key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   columns: list[str]) -> DataFrame:
    """For each key, the ``columns`` of the row with the largest ``order`` tuple.

    Planned as a hash aggregate with a partial stage: each partition keeps only
    its best row per key before the shuffle, so a key holding a large share of
    the rows costs no more than any other.
    """
    best = F.max_by(F.struct(*columns), F.struct(*order)).alias("best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"best.{c}").alias(c)
                                                       for c in columns if c not in keys])


def date_span(dates: DataFrame, column: str, name: str = "day",
              skip_first: bool = False) -> DataFrame:
    """Every calendar date from the smallest to the largest value of ``column``.

    With ``skip_first`` the smallest date itself is left out.
    """
    bounds = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    start = F.date_add("lo", 1) if skip_first else F.col("lo")
    return (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence(start, F.col("hi"))).alias(name))
            .where(F.col(name).isNotNull()))


def as_of_dates(wanted: DataFrame, wanted_col: str, snapshot_dates: DataFrame,
                snapshot_col: str, out_col: str = "snapshot_date",
                offsets: dict[str, int] | None = None) -> DataFrame:
    """For each distinct wanted date, the latest snapshot date on or before it.

    ``offsets`` maps output columns to a number of days to look back first:
    ``{"today": 0, "yesterday": 1}`` gives the latest snapshot on or before the
    date and on or before the day before, in the same single pass. Without it
    the one output column is ``out_col``. A result is null when no snapshot
    date precedes. Snapshot content is not looked at; callers decide what a
    failed snapshot means.
    """
    offsets = offsets or {out_col: 0}
    marks = (wanted.select(F.col(wanted_col).alias("_day"),
                           F.lit(None).cast("date").alias("_snap"))
             .unionByName(snapshot_dates.select(F.col(snapshot_col).alias("_day"),
                                                F.col(snapshot_col).alias("_snap")))
             .distinct()
             .withColumn("_n", F.unix_date("_day")))
    # One ordered pass over distinct dates. Range frames make every row of one
    # day a peer, so a wanted date with its own snapshot resolves to itself.
    found = {name: F.last("_snap", ignorenulls=True).over(
        Window.orderBy("_n").rangeBetween(Window.unboundedPreceding, -back))
        for name, back in offsets.items()}
    resolved = marks.select("_day", "_snap", *[col.alias(name) for name, col in found.items()])
    return (resolved.where(F.col("_snap").isNull())
            .select(F.col("_day").alias(wanted_col), *offsets))
