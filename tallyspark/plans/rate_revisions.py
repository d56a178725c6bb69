"""Daily rate reports as they were known at a past moment.

A report depends on two times: the date that a rate is for, and the time when the
response with it landed. Both lookups are made ahead of the responses' content:

- A rate_date is *visible* to every report date from some day on: the first, not before
  the rate_date, whose publishing hour comes after the date's first response. The
  newest visible date is then a running maximum over the calendar.
- Among the responses for that date, those landed before the report's publishing hour
  compete, and the latest wins.

So the work beyond the scan follows the calendar, and only responses that some
report uses are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.lookup import tracked_list
from tallyspark.operators.storage import stored_once
from tallyspark.plans.rates import RateBook, chosen_payloads, daily_moves_from, format_report, history_dates, snapshot_rates
from tallyspark.sources.tables import load_tables

#: Reports are published at this hour of the day after their date.
PUBLISHING_HOUR = 7


def known_before(fetches: DataFrame, moment) -> DataFrame:
    """The responses that had landed before ``moment``: any report over them is as it was then."""
    return fetches.where(F.col("fetched_at") < F.lit(moment).cast("timestamp_ntz"))


def _first_report(landed: Column, hour: int) -> Column:
    """The first report date that is published after the response landed."""
    return F.to_date(landed - F.make_dt_interval(F.lit(0), F.lit(hour)))


def _published_fetches(fetches: DataFrame, dates: DataFrame, hour: int) -> DataFrame:
    """For each report date, the fetches that stood for the day and the day before when it was published.

    Columns: report_date, today_id, yesterday_id and their rate dates, null where none was known.
    """
    # The last response of each date and publishing day: refetches within a day collapse map-side.
    versions = stored_once(fetches.groupBy("rate_date", _first_report(F.col("fetched_at"), hour).alias("known_from"))
                           .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("version")))
    firsts = versions.groupBy("rate_date").agg(F.min("known_from").alias("known_from"))
    found = dates.select("report_date")
    for side, back in (("today", 0), ("yesterday", 1)):
        visible = firsts.select(F.greatest("known_from", F.date_add("rate_date", back)).alias("day"), "rate_date")
        marks = visible.withColumn("wanted", F.lit(False)).unionByName(dates.select(
            F.col("report_date").alias("day"), F.lit(None).cast("date").alias("rate_date"), F.lit(True).alias("wanted")))
        newest = F.max("rate_date").over(Window.orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, 0))
        picked = marks.select("day", newest.alias("rate_date"), "wanted").where("wanted").drop("wanted")
        known = (picked.join(versions, "rate_date").where("known_from <= day")
                 .groupBy("day", "rate_date").agg(F.max("version").alias("version"))
                 .select(F.col("day").alias("report_date"), F.col("rate_date").alias(f"{side}_date"),
                         F.col("version.fetch_id").alias(f"{side}_id")))
        found = found.join(known, "report_date", "left")
    return found


def published_moves(fetches: DataFrame, tracked: DataFrame, dates: DataFrame,
                    hour: int = PUBLISHING_HOUR) -> DataFrame:
    """The moves of each report date from the responses landed before it was published."""
    days = stored_once(_published_fetches(fetches, dates, hour))
    used = days.select(F.col("today_date").alias("rate_date"), F.col("today_id").alias("fetch_id")).union(
        days.select("yesterday_date", "yesterday_id")).distinct()
    rates = stored_once(snapshot_rates(chosen_payloads(fetches, used), tracked))
    side = lambda prefix, name: rates.select(F.col("fetch_id").alias(f"{prefix}_id"), "currency", F.col("rate").alias(name))
    # A failed response has no rates, so its report has no rows.
    grid = (days.select("report_date", "today_id", "yesterday_id", F.inline(tracked_list(tracked)))
            .join(side("today", "t"), ["today_id", "currency"]).join(side("yesterday", "y"), ["yesterday_id", "currency"]))
    return daily_moves_from(grid)


def rate_report_revisions(fetches: DataFrame, tracked: DataFrame, hour: int = PUBLISHING_HOUR) -> DataFrame:
    """Every daily report as published beside what it says now.

    Published figures rest on the responses landed before ``hour`` o'clock of the next day. One row per
    report date and tracked currency that either report has; the other's figures are null if it
    lacks the row. ``revised`` tells whether any figure differs.
    """
    book = RateBook(fetches, tracked)
    dates = history_dates(book.snaps)
    report = lambda moves, name: format_report(moves).select(
        "report_date", F.col("Currency").alias("currency"), F.col("Today_Rate_USD").alias(f"{name}_rate"),
        F.col("Pct_Change").alias(f"{name}_change"))
    both = report(published_moves(fetches, tracked, dates, hour), "published").join(
        report(book.moves, "current"), ["report_date", "currency"], "full")
    same = (F.col("published_rate").eqNullSafe(F.col("current_rate"))
            & F.col("published_change").eqNullSafe(F.col("current_change")))
    return both.select("report_date", "currency", "published_rate", "current_rate", "published_change",
                       "current_change", (~same).alias("revised")).orderBy("report_date", "currency")


def rate_report_revisions_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return rate_report_revisions(t.rate_fetches, t.tracked_currencies)
