"""Landed exchange-rate responses: classification and rate extraction.

A landed row is one response to a request for the USD rates of one date:
``fetch_id, rate_date, fetched_at, body, error``. A fetch *failed* when the
request reported an error, the body is missing, the body is not a JSON
object (bare ``NaN`` values are tolerated, as the rate service may send
them), or ``rates`` is present but null or not an object. A body without a
``rates`` key, or ``{}``, is readable and simply carries no rates.

Parsing stays inside the JVM. Read as the only item of an array, a body must be
one JSON object with nothing after it. Its rates are parsed into
``map<string,variant>``, which is null for text and keeps each value's JSON type,
so that only finite numbers count as rates. A key repeated inside one object
keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASONS = ("fetch_error", "no_body", "bad_json", "bad_rates")

_NUMERIC_TYPES = ("DOUBLE", "FLOAT", "BIGINT", "INT", "SMALLINT", "TINYINT")


def _last_of_each_key(entries: Column) -> Column:
    """The map without all but the last entry of a repeated key.

    Repeated keys are rare, and found by a count of the distinct ones. Where there are some, the
    keys are sorted with their places, last first, and the first of each run names the entry to keep.
    """
    keys = F.map_keys(entries)
    marks = F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), (-i).alias("back"))))
    # As the only item of an array, the sorted marks and the entries are computed once, not once for each mark.
    kept = F.transform(F.array(F.struct(marks.alias("marks"), F.map_entries(entries).alias("entries"))),
                       lambda own: F.transform(
                           F.filter(own["marks"], lambda mark, i: (i == 0) | (
                               F.get(own["marks"], i - 1)["key"] != mark["key"])),
                           lambda mark: F.get(own["entries"], -mark["back"])))[0]
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(kept)).otherwise(entries)


def with_payload(fetches: DataFrame) -> DataFrame:
    """Landed rows with what their ``body`` says in its place.

    Adds ``entries`` (the rates object as ``map<string,variant>``, null when
    absent or unreadable), ``failed`` (boolean) and ``reason`` (the first of
    fetch_error, no_body, bad_json, bad_rates that applies, else null). Each
    body is parsed before any shuffle and goes no further.
    """
    strict = {"allowSingleQuotes": "false"}
    parsed = fetches.withColumns({
        "_objects": F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<map<string,string>>", strict),
        "_rates": F.from_json("body", "struct<rates: map<string,variant>>", strict)["rates"]})
    is_object = F.coalesce((F.size("_objects") == 1) & F.col("_objects")[0].isNotNull(), F.lit(False))
    has_rates = F.map_contains_key(F.col("_objects")[0], F.lit("rates"))
    reason = (F.when(F.col("error").isNotNull(), F.lit("fetch_error"))
              .when(F.col("body").isNull(), F.lit("no_body"))
              .when(~is_object, F.lit("bad_json"))
              .when(has_rates & F.col("_rates").isNull(), F.lit("bad_rates")))
    return (parsed.withColumn("reason", reason)
            .withColumns({"entries": F.when(F.col("reason").isNull(), _last_of_each_key(F.col("_rates"))),
                          "failed": F.col("reason").isNotNull()})
            .drop("body", "_objects", "_rates"))


def finite_number(value: Column) -> Column:
    """The double held by a JSON value when it is a finite number, else null."""
    kind = F.schema_of_variant(value)
    is_number = kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")
    as_double = F.try_variant_get(value, "$", "double")
    finite = ~F.isnan(as_double) & (F.abs(as_double) != F.lit(float("inf")))
    return F.when(is_number & finite, as_double)


def distinct_fetches(fetches: DataFrame) -> DataFrame:
    """One row per fetch id; rows sharing a fetch id are identical copies.

    The de-duplication aggregates map-side first, so a response landed many
    times collapses before the shuffle.
    """
    return fetches.dropDuplicates(["fetch_id"])


def parsed_fetches(fetches: DataFrame) -> DataFrame:
    """One row per fetch id with its payload; bodies are parsed first and not shuffled."""
    return distinct_fetches(with_payload(fetches))


def fetch_rates(fetches: DataFrame) -> DataFrame:
    """Every finite rate of every readable fetch, as received.

    One row per distinct fetch that did not fail and per entry of its rates
    object with a finite numeric value: ``fetch_id, rate_date, fetched_at,
    currency, rate``. Codes keep their case; nothing is filtered or pegged.
    """
    parsed = parsed_fetches(fetches)
    exploded = (parsed.where(~F.col("failed"))
                .select("fetch_id", "rate_date", "fetched_at",
                        F.explode("entries").alias("currency", "value")))
    return (exploded.select("fetch_id", "rate_date", "fetched_at", "currency",
                            finite_number(F.col("value")).alias("rate"))
            .where(F.col("rate").isNotNull()))


def quarantined_fetches(fetches: DataFrame) -> DataFrame:
    """One row per distinct failed fetch with the reason it failed."""
    failed = with_payload(fetches).where(F.col("failed"))
    return distinct_fetches(failed.select("fetch_id", "rate_date", "fetched_at", "reason"))
