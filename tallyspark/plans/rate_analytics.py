"""Analyses of the rate history and of the landed responses themselves.

The *daily rows* used here are the rows of the rate history: per report date
and tracked currency, today's and yesterday's snapshot rate and the unrounded
percent change. They number one per calendar day and tracked currency, so the
windows over them are small; windows are partitioned by currency wherever the
analysis allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_start
from tallyspark.functions.money import line_revenue, to_money
from tallyspark.functions.rates import CHANGE_PLACES, round_exact
from tallyspark.operators.lookup import tracked_list
from tallyspark.operators.snapshots import as_of_dates, latest_per_key
from tallyspark.operators.storage import stored_once
from tallyspark.plans.rates import RateBook, history_dates, report_days, snapshots
from tallyspark.sources.payloads import (distinct_fetches, fetch_rates, finite_number,
                                         parsed_fetches)
from tallyspark.sources.tables import load_tables


def daily_rows(fetches: DataFrame, tracked: DataFrame) -> DataFrame:
    """report_date, currency, position, t, y, change, significant."""
    return RateBook(fetches, tracked).moves


def monthly_rate_summary(fetches: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per month and tracked currency: snapshot days and low, high, mean, first, last rate."""
    rates = RateBook(fetches, tracked).rates
    return (rates.groupBy(month_start("rate_date").alias("month"), "currency")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"),
                 F.avg("rate").alias("avg_rate"),
                 F.min_by("rate", "rate_date").alias("first_rate"),
                 F.max_by("rate", "rate_date").alias("last_rate"))
            .orderBy("month", "currency"))


def rolling_7day_volatility(fetches: DataFrame, tracked: DataFrame) -> DataFrame:
    """Sample standard deviation of each currency's change over the last seven days."""
    moves = daily_rows(fetches, tracked).withColumn("day_number", F.unix_date("report_date"))
    window = Window.partitionBy("currency").orderBy("day_number").rangeBetween(-6, 0)
    n_days = F.count(F.lit(1)).over(window)
    spread = F.stddev_samp("change").over(window)
    return (moves.select("report_date", "currency", n_days.cast("int").alias("n_days"),
                         F.when(n_days >= 2, spread).alias("volatility"))
            .orderBy("currency", "report_date"))


def largest_daily_moves(fetches: DataFrame, tracked: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest day-over-day moves of each tracked currency."""
    order = Window.partitionBy("currency").orderBy(F.abs("change").desc(), "report_date")
    return (daily_rows(fetches, tracked)
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= n)
            .select("currency", "rank", "report_date",
                    round_exact("change", CHANGE_PLACES).alias("pct_change"))
            .orderBy("currency", "rank"))


def significant_move_streaks(fetches: DataFrame, tracked: DataFrame) -> DataFrame:
    """Runs of consecutive report days on which a currency moved significantly.

    Consecutive dates minus their rank within the currency give one constant
    per run (gaps and islands), so each run is one group.
    """
    sig = daily_rows(fetches, tracked).where(F.col("significant"))
    order = Window.partitionBy("currency").orderBy("report_date")
    island = F.unix_date("report_date") - F.row_number().over(order)
    return (sig.select("currency", "report_date", island.alias("island"))
            .groupBy("currency", "island")
            .agg(F.min("report_date").alias("start_date"), F.max("report_date").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("n_days"))
            .drop("island").orderBy("currency", "start_date"))


def cross_rates(fetches: DataFrame, tracked: DataFrame) -> DataFrame:
    """Rates between every ordered pair of tracked currencies for each snapshot date.

    The pairs of one date are those of the tracked list, however many responses landed.
    """
    rates = RateBook(fetches, tracked).rates.select("rate_date", "currency", "rate")
    base = rates.select("rate_date", F.col("currency").alias("base"), F.col("rate").alias("b"))
    quote = rates.select("rate_date", F.col("currency").alias("quote"), F.col("rate").alias("q"))
    return (base.join(quote, "rate_date").where(F.col("base") != F.col("quote"))
            .select("rate_date", "base", "quote",
                    F.when(F.col("b") == 0, F.lit(None)).otherwise(F.col("q") / F.col("b"))
                    .alias("rate"))
            .orderBy("rate_date", "base", "quote"))


def currency_change_correlation(fetches: DataFrame, tracked: DataFrame) -> DataFrame:
    """Pearson correlation of daily changes for each pair of tracked currencies."""
    moves = daily_rows(fetches, tracked).select("report_date", "currency", "change")
    a = moves.select("report_date", F.col("currency").alias("currency_a"),
                     F.col("change").alias("x"))
    b = moves.select("report_date", F.col("currency").alias("currency_b"),
                     F.col("change").alias("y"))
    pairs = (a.join(b, "report_date").where(F.col("currency_a") < F.col("currency_b"))
             .groupBy("currency_a", "currency_b")
             .agg(F.count(F.lit(1)).alias("n_days"), F.covar_samp("x", "y").alias("cov"),
                  F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy")))
    # Pearson's r from its parts, so a constant series (a pegged currency)
    # gives null instead of a division by zero.
    usable = (F.col("n_days") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    r = F.try_divide(F.col("cov"), F.sqrt(F.col("vx")) * F.sqrt(F.col("vy")))
    # Pairs that never share a day still get a row with n_days 0. The pair grid
    # explodes the bounded tracked list on each tracked row (no join needed).
    grid = (tracked.select(F.col("currency").alias("currency_a"),
                           F.inline(tracked_list(tracked)))
            .where(F.col("currency_a") < F.col("currency"))
            .select("currency_a", F.col("currency").alias("currency_b")))
    return (grid.join(pairs, ["currency_a", "currency_b"], "left")
            .select("currency_a", "currency_b",
                    F.coalesce("n_days", F.lit(0).cast("bigint")).alias("n_days"),
                    F.when(usable, r).alias("correlation"))
            .orderBy("currency_a", "currency_b"))


def pct_change_histogram(fetches: DataFrame, tracked: DataFrame,
                         width: float = 0.25) -> DataFrame:
    """Daily changes per currency in buckets of ``width`` percentage points."""
    bucket = F.floor(F.col("change") / F.lit(width)).cast("double") * F.lit(width)
    return (daily_rows(fetches, tracked)
            .groupBy("currency", bucket.alias("bucket_low"))
            .agg(F.count(F.lit(1)).alias("n_days"))
            .orderBy("currency", "bucket_low"))


def monthly_significant_counts(fetches: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per month and tracked currency: report days and significant moves."""
    return (daily_rows(fetches, tracked)
            .groupBy(month_start("report_date").alias("month"), "currency")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.count(F.when(F.col("significant"), 1)).alias("n_significant"))
            .orderBy("month", "currency"))


def stale_report_days(fetches: DataFrame) -> DataFrame:
    """Report dates whose today or yesterday rates come from an earlier snapshot date."""
    snaps = stored_once(snapshots(fetches))
    days = report_days(snaps, history_dates(snaps))
    stale = ((F.col("today_date") < F.col("report_date"))
             | (F.col("yesterday_date") < F.date_sub("report_date", 1)))
    return (days.where(stale)
            .select("report_date", F.col("today_date").alias("today_snapshot_date"),
                    F.col("yesterday_date").alias("yesterday_snapshot_date"),
                    F.coalesce(F.col("today_date") == F.col("yesterday_date"), F.lit(False))
                    .alias("same_snapshot"))
            .orderBy("report_date"))


def snapshot_refetch_conflicts(fetches: DataFrame) -> DataFrame:
    """Dates where several readable fetches disagree on a currency's rate."""
    received = fetch_rates(fetches)
    spread = F.when(F.col("min_rate") == 0, F.lit(None)).otherwise(
        (F.col("max_rate") - F.col("min_rate")) / F.abs("min_rate") * F.lit(100.0))
    return (received.groupBy("rate_date", "currency")
            .agg(F.count(F.lit(1)).alias("n_fetches"), F.min("rate").alias("min_rate"),
                 F.max("rate").alias("max_rate"))
            .where((F.col("n_fetches") >= 2) & (F.col("min_rate") != F.col("max_rate")))
            .withColumn("spread_pct", spread)
            .orderBy("rate_date", "currency"))


def _chosen(fetches: DataFrame) -> DataFrame:
    return latest_per_key(fetches, ["rate_date"], ["fetched_at", "fetch_id"],
                          ["fetch_id"]).withColumnRenamed("fetch_id", "snapshot_fetch_id")


def late_snapshots(fetches: DataFrame) -> DataFrame:
    """Fetches landed more than one day after their date, and whether they were chosen."""
    parsed = parsed_fetches(fetches)
    days_late = F.datediff(F.to_date("fetched_at"), F.col("rate_date"))
    late = parsed.where(days_late > 1)
    return (late.join(_chosen(fetches), "rate_date", "left")
            .select("fetch_id", "rate_date", "fetched_at", days_late.alias("days_late"),
                    F.coalesce(F.col("fetch_id") == F.col("snapshot_fetch_id"), F.lit(False))
                    .alias("chosen"),
                    F.col("failed"))
            .orderBy("fetch_id"))


def peg_override_audit(fetches: DataFrame, tracked: DataFrame) -> DataFrame:
    """Readable fetches carrying a value for a pegged currency that differs from its peg."""
    pegs = tracked.where(F.col("peg_rate").isNotNull()).select("currency", "peg_rate")
    received = fetch_rates(fetches)
    return (received.join(pegs, "currency")
            .where(F.col("rate") != F.col("peg_rate"))
            .select("fetch_id", "rate_date", "currency", F.col("rate").alias("received_rate"),
                    "peg_rate")
            .orderBy("fetch_id", "currency"))


def untracked_currency_counts(fetches: DataFrame, tracked: DataFrame) -> DataFrame:
    """Received currency codes that nobody tracks: fetch count and date range."""
    received = fetch_rates(fetches)
    return (received.join(tracked.select("currency"), "currency", "left_anti")
            .groupBy("currency")
            .agg(F.count_distinct("fetch_id").alias("n_fetches"),
                 F.min("rate_date").alias("first_date"), F.max("rate_date").alias("last_date"))
            .orderBy("currency"))


def fetch_attempts_by_date(fetches: DataFrame) -> DataFrame:
    """Per requested date: attempts, failures and which fetch became the snapshot."""
    parsed = parsed_fetches(fetches)
    per_date = (parsed.groupBy("rate_date")
                .agg(F.count(F.lit(1)).alias("n_fetches"),
                     F.count(F.when(F.col("failed"), 1)).alias("n_failed"),
                     F.min("fetched_at").alias("first_fetched_at"),
                     F.max("fetched_at").alias("last_fetched_at"),
                     F.max_by(F.struct("fetch_id", "failed"),
                              F.struct("fetched_at", "fetch_id")).alias("snap")))
    return (per_date.select("rate_date", "n_fetches", "n_failed", "first_fetched_at",
                            "last_fetched_at", F.col("snap.fetch_id").alias("snapshot_fetch_id"),
                            F.col("snap.failed").alias("snapshot_failed"))
            .orderBy("rate_date"))


def snapshot_fetch_latency(fetches: DataFrame) -> DataFrame:
    """How long after its date each month's fetches landed, in hours."""
    unique = distinct_fetches(fetches.select("fetch_id", "rate_date", "fetched_at"))
    # Microseconds from midnight of rate_date to fetched_at, on wall-clock time.
    micros = F.expr("timestampdiff(MICROSECOND, cast(rate_date AS timestamp_ntz), fetched_at)")
    hours = micros.cast("double") / F.lit(3.6e9)
    return (unique.select(month_start("rate_date").alias("month"), hours.alias("h"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_fetches"), F.avg("h").alias("avg_hours"),
                 F.max("h").alias("max_hours"),
                 F.count(F.when(F.col("h") > 24, 1)).alias("n_over_24h"))
            .orderBy("month"))


def order_values_as_of_rate(order_details: DataFrame, order_headers: DataFrame,
                            fetches: DataFrame, currency: str = "EUR") -> DataFrame:
    """Each order's discounted value converted at the snapshot in force on its order date.

    The as-of lookup resolves distinct order *days*, not orders: one row per
    calendar day joins back to the orders on an equality key.
    """
    per_order = (order_details.groupBy("order_id").agg(F.sum(line_revenue()).alias("exact"))
                 .join(order_headers.select("order_id",
                                            F.to_date("order_date").alias("order_day")),
                       "order_id"))
    snaps = stored_once(snapshots(fetches))
    # Distinct order days straight from the headers: one row per calendar day.
    days = order_headers.select(F.to_date("order_date").alias("order_day")).distinct()
    found = as_of_dates(days, "order_day", snaps.select("rate_date"), "rate_date")
    rate_of = snaps.select(F.col("rate_date").alias("snapshot_date"),
                           F.when(~F.col("failed"), finite_number(
                               F.try_element_at(F.col("entries"), F.lit(currency))))
                           .alias("eur_rate"))
    # One row per calendar day of the order history: bounded by the calendar,
    # not by the number of orders, so it is shipped to every task.
    day_rates = F.broadcast(found.join(rate_of, "snapshot_date", "left"))
    revenue = to_money("exact", what="order_revenue")
    return (per_order.join(day_rates, "order_day", "left")
            .select("order_id", revenue.alias("order_revenue"), "snapshot_date", "eur_rate",
                    (revenue.cast("double") * F.col("eur_rate")).alias("value_eur")))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _rt(spark: SparkSession, root: str):
    t = load_tables(spark, root)
    return t.rate_fetches, t.tracked_currencies


def monthly_rate_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_rate_summary(*_rt(spark, root))


def rolling_7day_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    return rolling_7day_volatility(*_rt(spark, root))


def largest_daily_moves_job(spark: SparkSession, root: str) -> DataFrame:
    return largest_daily_moves(*_rt(spark, root))


def significant_move_streaks_job(spark: SparkSession, root: str) -> DataFrame:
    return significant_move_streaks(*_rt(spark, root))


def cross_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return cross_rates(*_rt(spark, root))


def currency_change_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return currency_change_correlation(*_rt(spark, root))


def pct_change_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return pct_change_histogram(*_rt(spark, root))


def monthly_significant_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_significant_counts(*_rt(spark, root))


def stale_report_days_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_report_days(load_tables(spark, root).rate_fetches)


def snapshot_refetch_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_refetch_conflicts(load_tables(spark, root).rate_fetches)


def late_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return late_snapshots(load_tables(spark, root).rate_fetches)


def peg_override_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return peg_override_audit(*_rt(spark, root))


def untracked_currency_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return untracked_currency_counts(*_rt(spark, root))


def fetch_attempts_by_date_job(spark: SparkSession, root: str) -> DataFrame:
    return fetch_attempts_by_date(load_tables(spark, root).rate_fetches)


def snapshot_fetch_latency_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_fetch_latency(load_tables(spark, root).rate_fetches)


def order_values_as_of_rate_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return order_values_as_of_rate(t.order_details, t.order_headers, t.rate_fetches)
