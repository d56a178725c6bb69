"""Day-over-day USD exchange-rate reports.

Inputs are the landed responses (``rate_fetches``) and the tracked currency
list (``tracked_currencies``: code, report position, optional peg).

Definitions shared by every report here:

- The *snapshot* of a date is its landed row with the latest ``fetched_at``
  (ties to the larger ``fetch_id``), whether or not it failed.
- Its *rates* are the finite numeric entries of its ``rates`` object with the
  tracked pegs overriding received values; untracked codes are dropped.
- ``asof(d)`` is the snapshot of the latest date on or before ``d``. A failed
  snapshot is kept: an older one never stands in for it.
- For report date ``D``: today = ``asof(D)``, yesterday = ``asof(D - 1)``. If
  either is missing or failed the date is *aborted* and has no rows;
  otherwise each tracked currency with a rate on both days gets a row.

Scale: the only work that grows with the data is a scan of the landed rows' dates
and times, with an aggregate that keeps the latest fetch per date (partial aggregation,
so refetches and copies collapse map-side), and a second scan that picks the bodies of
those fetches. Everything after that has one row per calendar day and tracked currency.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.rates import (CHANGE_PLACES, RATE_PLACES, SIGNIFICANCE_THRESHOLD, is_significant,
                                        pct_change, plain_number, round_exact, yes_no)
from tallyspark.operators.lookup import tracked_list
from tallyspark.operators.storage import stored_once
from tallyspark.operators.snapshots import as_of_dates, date_span, latest_per_key
from tallyspark.sources.payloads import finite_number, with_payload
from tallyspark.sources.tables import load_tables

REPORT_COLUMNS = ["Currency", "Today_Rate_USD", "Yesterday_Rate_USD", "Pct_Change", "Significant"]


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


# ---------------------------------------------------------------------------
# Snapshots and the as-of calendar
# ---------------------------------------------------------------------------

def chosen_payloads(fetches: DataFrame, chosen: DataFrame) -> DataFrame:
    """The payload of each response in ``chosen`` (rate_date, fetch_id), whatever the number of its copies.

    Only chosen bodies are shuffled and parsed, each once. Columns: rate_date,
    fetch_id, fetched_at, error, entries, failed, reason.
    """
    landed = F.struct("fetched_at", "body", "error")
    one_copy = (fetches.join(chosen.select("rate_date", "fetch_id"), ["rate_date", "fetch_id"])
                .groupBy("rate_date", "fetch_id").agg(F.any_value(landed).alias("landed")))
    return with_payload(one_copy.select("rate_date", "fetch_id", "landed.*"))


def snapshots(fetches: DataFrame) -> DataFrame:
    """One row per rate_date: the chosen fetch, its payload and whether it failed.

    Dates and times alone decide which response stands for a date; then the bodies of those
    are read. Columns: rate_date, fetch_id, fetched_at, error, entries, failed, reason.
    """
    return chosen_payloads(fetches, latest_per_key(fetches, ["rate_date"], ["fetched_at", "fetch_id"], ["fetch_id"]))


def snapshot_rates(snaps: DataFrame, tracked: DataFrame) -> DataFrame:
    """Tracked rates of every readable snapshot, pegs applied.

    Columns: rate_date, currency, position, rate, fetch_id. A currency absent,
    null or non-finite in the snapshot has no row (unless pegged).
    """
    grid = (snaps.where(~F.col("failed"))
            .select("rate_date", "fetch_id", "entries", F.inline(tracked_list(tracked))))
    received = finite_number(F.try_element_at(F.col("entries"), F.col("currency")))
    return (grid.select("rate_date", "currency", "position",
                        F.coalesce(F.col("peg_rate"), received).alias("rate"), "fetch_id")
            .where(F.col("rate").isNotNull()))


def daily_snapshots(fetches: DataFrame, tracked: DataFrame) -> DataFrame:
    """One rate per date and tracked currency from each date's chosen snapshot."""
    return snapshot_rates(snapshots(fetches), tracked).select(
        "rate_date", "currency", "rate", "fetch_id")


def rates_as_of(fetches: DataFrame) -> DataFrame:
    """For every calendar day of the history, the snapshot date and fetch standing for it."""
    snaps = stored_once(snapshots(fetches))
    days = date_span(snaps, "rate_date", "calendar_date")
    found = as_of_dates(days, "calendar_date", snaps, "rate_date")
    info = snaps.select(F.col("rate_date").alias("snapshot_date"), "fetch_id", "failed")
    return found.join(info, "snapshot_date", "left").select(
        "calendar_date", "snapshot_date", "fetch_id", "failed")


def history_dates(snaps: DataFrame) -> DataFrame:
    """Report dates of a history: each date after the earliest rate_date through the latest."""
    return date_span(snaps, "rate_date", "report_date", skip_first=True)


def report_days(snaps: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Today's and yesterday's snapshot for each report date and whether it can run.

    Columns: report_date, today_date, today_fetch_id, today_failed, today_error,
    yesterday_date, yesterday_fetch_id, yesterday_failed, yesterday_error, ok.
    """
    dates = report_dates.select("report_date").distinct()
    found = as_of_dates(dates, "report_date", snaps.select("rate_date"), "rate_date",
                        offsets={"today_date": 0, "yesterday_date": 1})
    info = snaps.select("rate_date", "fetch_id", "failed", "error")

    def side(prefix: str) -> DataFrame:
        return info.select(F.col("rate_date").alias(f"{prefix}_date"),
                           F.col("fetch_id").alias(f"{prefix}_fetch_id"),
                           F.col("failed").alias(f"{prefix}_failed"),
                           F.col("error").alias(f"{prefix}_error"))

    days = (found.join(side("today"), "today_date", "left")
            .join(side("yesterday"), "yesterday_date", "left"))
    ok = (F.col("today_date").isNotNull() & ~F.col("today_failed")
          & F.col("yesterday_date").isNotNull() & ~F.col("yesterday_failed"))
    return days.withColumn("ok", F.coalesce(ok, F.lit(False)))


def currency_grid(days: DataFrame, rates: DataFrame, tracked: DataFrame) -> DataFrame:
    """Every tracked currency of every runnable report date with both days' rates.

    Columns: report_date, currency, position, t, y (either may be null).
    """
    grid = (days.where(F.col("ok"))
            .select("report_date", "today_date", "yesterday_date",
                    F.inline(tracked_list(tracked)))
            .drop("peg_rate"))
    t = rates.select(F.col("rate_date").alias("today_date"), "currency", F.col("rate").alias("t"))
    y = rates.select(F.col("rate_date").alias("yesterday_date"), "currency",
                     F.col("rate").alias("y"))
    return (grid.join(t, ["today_date", "currency"], "left")
            .join(y, ["yesterday_date", "currency"], "left")
            .select("report_date", "currency", "position", "t", "y"))


def daily_moves_from(grid: DataFrame, threshold: float = SIGNIFICANCE_THRESHOLD) -> DataFrame:
    """Rows of the grid with both rates: the unrounded change and its flag."""
    change = pct_change("t", "y")
    return (grid.where(F.col("t").isNotNull() & F.col("y").isNotNull())
            .withColumn("change", change)
            .withColumn("significant", is_significant("change", threshold)))


class RateBook:
    """The shared intermediate tables of the rate reports, built once per input.

    The per-date snapshot table (one row per rate_date) feeds every other
    table here, so it is computed once and stored with a reliable checkpoint
    in the shared folder: the landed rows are scanned a single time, and a
    lost executor re-reads the stored table instead of re-running the scan.
    """

    def __init__(self, fetches: DataFrame, tracked: DataFrame,
                 report_dates: DataFrame | None = None, threshold: float = SIGNIFICANCE_THRESHOLD):
        self.fetches = fetches
        self.tracked = tracked
        self.snaps = stored_once(snapshots(fetches))
        self.rates = snapshot_rates(self.snaps, tracked)
        dates = history_dates(self.snaps) if report_dates is None else report_dates
        self.days = report_days(self.snaps, dates)
        self.grid = currency_grid(self.days, self.rates, tracked)
        self.moves = daily_moves_from(self.grid, threshold)


def format_report(moves: DataFrame, with_date: bool = True) -> DataFrame:
    """Report rows: rates rounded to 6 places, change to 4, flag from the unrounded change."""
    cols = [F.col("currency").alias("Currency"),
            round_exact("t", RATE_PLACES).alias("Today_Rate_USD"),
            round_exact("y", RATE_PLACES).alias("Yesterday_Rate_USD"),
            round_exact("change", CHANGE_PLACES).alias("Pct_Change"),
            yes_no("significant").alias("Significant")]
    if with_date:
        return moves.select("report_date", *cols, "position")
    return moves.select(*cols, "position")


def history_book(fetches: DataFrame, tracked: DataFrame, start=None, end=None,
                 threshold: float = SIGNIFICANCE_THRESHOLD) -> RateBook:
    """The tables behind the reports of the whole history or of the dates ``start`` .. ``end``.

    A range needs the responses of its own dates and of the last rate_date before it, which
    serves as the first date's yesterday. That date is found from ``rate_date`` alone, and
    the filter on it reaches the Parquet scan, so that no other response is read.
    """
    if start is None and end is None:
        return RateBook(fetches, tracked, threshold=threshold)
    day = F.col("rate_date")
    start, end = _date(start or dt.date.min), _date(end or dt.date.max)
    earliest, latest, before, first, last = fetches.agg(
        F.min(day), F.max(day), F.max(F.when(day < start, day)), F.greatest(F.date_add(F.min(day), 1), start),
        F.least(F.max(day), end)).first()
    dates = [] if latest is None or first > last else [(first, last)]
    report_dates = fetches.sparkSession.createDataFrame(dates, "first date, last date").select(
        F.explode(F.sequence("first", "last")).alias("report_date"))
    needed = fetches.where((day >= F.lit(before or earliest)) & (day <= F.lit(last)))
    return RateBook(needed, tracked, report_dates, threshold=threshold)


def rate_history(fetches: DataFrame, tracked: DataFrame, start=None, end=None,
                 threshold: float = SIGNIFICANCE_THRESHOLD) -> DataFrame:
    """The daily report of every date of the history, in date and position order.

    ``start`` and ``end`` limit the report dates; the day before ``start``
    still serves as the first date's yesterday.
    """
    book = history_book(fetches, tracked, start, end, threshold)
    return (format_report(book.moves).orderBy("report_date", "position").drop("position"))


def rate_history_as_of_range(fetches: DataFrame, tracked: DataFrame, start, end=None,
                             threshold: float = SIGNIFICANCE_THRESHOLD) -> DataFrame:
    """The rate history from ``start`` through ``end`` (default: today), never past the latest rate_date."""
    return rate_history(fetches, tracked, start, end or dt.date.today(), threshold)


def significant_moves(fetches: DataFrame, tracked: DataFrame, start=None, end=None,
                      threshold: float = SIGNIFICANCE_THRESHOLD) -> DataFrame:
    """Report rows whose unrounded move is above the threshold."""
    book = history_book(fetches, tracked, start, end, threshold)
    return (format_report(book.moves.where(F.col("significant")))
            .orderBy("report_date", "position").drop("position"))


def _single_date(fetches: DataFrame, report_date) -> DataFrame:
    """A one-row table of the report date.

    It is a local relation rather than a literal column, so the optimizer keeps
    the later joins on it as equality joins instead of folding them into
    nested-loop joins.
    """
    if isinstance(report_date, str):
        report_date = dt.date.fromisoformat(report_date)
    return fetches.sparkSession.createDataFrame([(report_date,)], "report_date date")


def report_fetches(fetches: DataFrame, report_date) -> DataFrame:
    """The landed rows that one date's report needs: those of its two snapshot dates.

    The dates are found from ``rate_date`` alone; the filter on them reaches the
    Parquet scan, so that no other response is read.
    """
    day = F.col("rate_date")
    found = fetches.where(day <= _date(report_date)).agg(
        F.max(day), F.max(F.when(day < _date(report_date), day))).first()
    return fetches.where(day.isin([d for d in found if d is not None]))


def rate_report(fetches: DataFrame, tracked: DataFrame, report_date=None,
                threshold: float = SIGNIFICANCE_THRESHOLD) -> DataFrame:
    """The report of one date (default: today), in tracked position order; no rows when aborted."""
    report_date = report_date or dt.date.today()
    book = RateBook(report_fetches(fetches, report_date), tracked, _single_date(fetches, report_date),
                    threshold=threshold)
    return format_report(book.moves, with_date=False).orderBy("position").drop("position")


def _latest_book(fetches: DataFrame, tracked: DataFrame, threshold: float = SIGNIFICANCE_THRESHOLD) -> RateBook:
    latest = fetches.agg(F.max("rate_date")).first()[0]
    if latest is None:
        return RateBook(fetches, tracked, threshold=threshold)
    return RateBook(report_fetches(fetches, latest), tracked, _single_date(fetches, latest), threshold=threshold)


def rate_report_latest(fetches: DataFrame, tracked: DataFrame,
                       threshold: float = SIGNIFICANCE_THRESHOLD) -> DataFrame:
    """The daily run's report: the latest rate_date on file against the day before."""
    book = _latest_book(fetches, tracked, threshold)
    return format_report(book.moves, with_date=False).orderBy("position").drop("position")


# ---------------------------------------------------------------------------
# Errors and run summary
# ---------------------------------------------------------------------------

def error_rows(book: RateBook) -> DataFrame:
    """Error records with an ordering key ``seq`` (today, yesterday, then position)."""
    days = book.days

    def fetch_side(prefix: str, kind: str, label: str, seq: int) -> DataFrame:
        bad = F.col(f"{prefix}_date").isNull() | F.col(f"{prefix}_failed")
        detail = F.coalesce(F.col(f"{prefix}_error"),
                            F.when(F.col(f"{prefix}_date").isNull(), F.lit("no snapshot"))
                            .otherwise(F.lit("unreadable body")))
        return days.where(bad).select(
            "report_date", F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("currency"),
            F.concat(F.lit(label), detail).alias("message"), F.lit(seq).alias("seq"))

    missing = (book.grid.where(F.col("t").isNull() | F.col("y").isNull())
               .select("report_date", F.lit("missing").alias("kind"), "currency",
                       F.concat(F.lit("Missing data for "), F.col("currency")).alias("message"),
                       (F.col("position") + F.lit(2)).alias("seq")))
    return (fetch_side("today", "today_fetch", "Today fetch error: ", 0)
            .unionByName(fetch_side("yesterday", "yesterday_fetch", "Yesterday fetch error: ", 1))
            .unionByName(missing))


def rate_errors(fetches: DataFrame, tracked: DataFrame, start=None, end=None) -> DataFrame:
    """Error records of every report date of the history (or of start .. end)."""
    book = history_book(fetches, tracked, start, end)
    return error_rows(book).orderBy("report_date", "seq").drop("seq")


def _joined_list(items: Column) -> Column:
    return F.when(F.size(items) == 0, F.lit("None")).otherwise(F.array_join(items, ", "))


def _ordered(key: str, value: str) -> Column:
    """Values of a group in key order (groups hold at most one row per tracked code)."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), F.col(value).alias("v"))))
    return F.transform(pairs, lambda p: p["v"])


def run_summary(fetches: DataFrame, tracked: DataFrame, start=None, end=None,
                threshold: float = SIGNIFICANCE_THRESHOLD) -> DataFrame:
    """One status line per report date of the history (or of start .. end).

    Moves above ``threshold`` percent are listed as significant.
    """
    return _summary(history_book(fetches, tracked, start, end, threshold))


def run_summary_latest(fetches: DataFrame, tracked: DataFrame,
                       threshold: float = SIGNIFICANCE_THRESHOLD) -> DataFrame:
    """The daily run's status line: the latest rate_date on file against the day before.

    Same columns as :func:`run_summary`, one row.
    """
    return _summary(_latest_book(fetches, tracked, threshold))


def _summary(book: "RateBook") -> DataFrame:
    written = _written(book.moves)
    errors = (error_rows(book).groupBy("report_date")
              .agg(_ordered("seq", "message").alias("messages")))
    days = book.days.select("report_date", "ok")
    out = days.join(written, "report_date", "left").join(errors, "report_date", "left")
    empty = F.array().cast("array<string>")
    return out.select(
        "report_date",
        F.when(F.col("ok"), F.lit("ok")).otherwise(F.lit("aborted")).alias("status"),
        F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint")).alias("n_rows"),
        _joined_list(F.coalesce(F.col("codes"), empty)).alias("currencies"),
        _joined_list(F.coalesce(F.col("flagged"), empty)).alias("significant"),
        _joined_list(F.coalesce(F.col("messages"), empty)).alias("errors"),
    ).orderBy("report_date")


def _written(moves: DataFrame) -> DataFrame:
    flagged = F.when(F.col("significant"), F.col("currency"))
    return (moves.withColumn("flagged", flagged).groupBy("report_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 _ordered("position", "currency").alias("codes"),
                 F.filter(_ordered("position", "flagged"), lambda c: c.isNotNull())
                 .alias("flagged")))


# ---------------------------------------------------------------------------
# Rendering for CSV files
# ---------------------------------------------------------------------------

def render_report(report: DataFrame) -> DataFrame:
    """Report numbers as plain text: one to 6 decimals for rates, 4 for the change."""
    keep = [c for c in report.columns if c not in REPORT_COLUMNS]
    return report.select(
        *[c for c in keep if c == "report_date"],
        "Currency",
        plain_number("Today_Rate_USD", RATE_PLACES).alias("Today_Rate_USD"),
        plain_number("Yesterday_Rate_USD", RATE_PLACES).alias("Yesterday_Rate_USD"),
        plain_number("Pct_Change", CHANGE_PLACES).alias("Pct_Change"),
        "Significant",
        *[c for c in keep if c != "report_date"])


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

DEFAULT_REPORT_DATE = "2025-06-16"


def daily_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return daily_snapshots(t.rate_fetches, t.tracked_currencies)


def rates_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return rates_as_of(load_tables(spark, root).rate_fetches)


def rate_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return rate_report(t.rate_fetches, t.tracked_currencies, DEFAULT_REPORT_DATE)


def rate_report_latest_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return rate_report_latest(t.rate_fetches, t.tracked_currencies)


def rate_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return rate_history(t.rate_fetches, t.tracked_currencies)


def rate_history_as_of_range_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return rate_history_as_of_range(t.rate_fetches, t.tracked_currencies, "2024-07-01", "2025-06-30")


def significant_moves_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return significant_moves(t.rate_fetches, t.tracked_currencies)


def rate_errors_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return rate_errors(t.rate_fetches, t.tracked_currencies)


def run_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return run_summary(t.rate_fetches, t.tracked_currencies)


def run_summary_latest_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return run_summary_latest(t.rate_fetches, t.tracked_currencies)
