"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all document rates that meet
it, entropy balancing takes those nearest to one copy each (least relative
entropy), at most ``max_copies``. They have the form ``exp(tilt * size)``,
capped; the tilt of each source solves the convex dual and is found by Newton
steps. Rates are then rounded into whole copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import ranked, read_table, stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[int], share: float, max_copies: int) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size), one row each.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``max_copies`` times its
    source; what is cut off goes to the others by weight. A source is full
    exactly if raising the common level until it is full takes no more than
    there is to share.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("number", F.row_number().over(order) - 1).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")))
    cap = max_copies * F.col("source_size")
    by_level = Window.orderBy(cap / F.col("weight"), "number")
    all_rows = Window.partitionBy(F.lit(0))
    filled = (weighed
              .withColumn("total", share * F.sum("source_size").over(all_rows))
              .withColumn("caps_before", F.sum(cap).over(by_level) - cap)
              .withColumn("weight_left", F.sum("weight").over(all_rows)
                          - F.sum("weight").over(by_level) + F.col("weight"))
              .withColumn("full", F.col("caps_before") + cap / F.col("weight") * F.col("weight_left")
                          <= F.col("total")))
    level = ((F.col("total") - F.sum(F.when(F.col("full"), cap).otherwise(0)).over(all_rows))
             / F.sum(F.when(~F.col("full"), F.col("weight"))).over(all_rows))
    return filled.withColumn("target", F.when(F.col("full"), cap).otherwise(level * F.col("weight"))
                             .cast("double")).select("source", "number", "source_size", "target")


def _rate(tilt: Column, max_copies: int) -> Column:
    """Copies wanted of a document: its size against its source's mean, tilted."""
    log_rate = tilt * F.col("size") / F.col("mean_size")
    return F.when(log_rate >= math.log(max_copies), F.lit(float(max_copies))).otherwise(F.exp(log_rate))


def solve_tilts(cells: DataFrame, sources: DataFrame, max_copies: int,
                tolerance: float = 1e-4, max_steps: int = 60) -> DataFrame:
    """The ``tilt`` of every source, by Newton steps over all cells at once.

    ``cells`` counts documents by source number and exact size, which loses
    nothing, as rates depend on these only. A step that leaves the bracket
    around the root is replaced by halving the bracket. Each pass is one
    aggregation over the cells; sources stay in a table.
    """
    # Beyond these tilts every sized document has the most copies, or all but none are left.
    widest = F.col("mean_size") * math.log(max_copies)
    state = stored(sources.select("number", "target", "mean_size", F.lit(0.0).alias("tilt"),
                                  F.lit(-700.0).alias("low"), (widest + 1).alias("high")), "tilts")
    for _ in range(max_steps):
        rate = _rate(F.col("tilt"), max_copies)
        words = F.col("n_docs") * F.col("size") * rate
        sums = cells.join(state, "number").groupBy("number").agg(
            F.sum(words).alias("words"),
            F.sum(F.when(rate < max_copies, words * F.col("size") / F.col("mean_size"))
                  .otherwise(0.0)).alias("slope"))
        gap = F.col("words") - F.col("target")
        step = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        state = stored(
            state.join(sums, "number")
            .withColumn("done", F.abs(gap) <= tolerance * F.col("target"))
            .withColumn("low", F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("next", F.when((step > F.col("low")) & (step < F.col("high")), step)
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .select("number", "target", "mean_size",
                    F.when(F.col("done"), F.col("tilt")).otherwise(F.col("next")).alias("tilt"),
                    "low", "high", "done"), "tilts")
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select("number", "tilt", "mean_size")


def mix_sources(docs: DataFrame, weights: list[int] = (3, 1, 2), share: float = 1.5,
                max_copies: int = 2, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", row_cols: list[str] = ()) -> DataFrame:
    """How many copies of each document the mix takes: one row per input row.

    Returns ``doc_id``, ``size`` (words; null text: 0), ``source_size``,
    ``target`` and ``copies`` (0 to ``max_copies``). Copies are rounded along
    each source's documents in order of size, carrying the remainder, so that
    a source's words miss their target by about half a document at most, and
    reruns agree. A source without words has target 0 and each of its documents
    one copy. Columns in ``row_cols`` are returned too, to tell rows of one id
    apart. Others are ignored; an empty table gives no rows.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        *row_cols), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(totals.select("source", "source_size"), list(weights), share, max_copies)
    sources = stored(targets.join(
        totals.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s")))
        .select("source", "number", "source_size", "target",
                F.greatest(F.col("source_size") / F.col("n"), F.lit(1e-9)).alias("mean_size")), "mix-targets")
    named = sized.select("doc_id", F.col("source").alias("s"), "size", *row_cols).join(
        sources, F.col("source").eqNullSafe(F.col("s"))).select("doc_id", "number", "size", *row_cols)
    cells = stored(named.groupBy("number", "size").agg(F.count("*").alias("n_docs")), "size-counts")
    tilts = solve_tilts(cells, sources.where("source_size > 0"), max_copies)

    # Documents and wanted copies before each cell, in order of source and falling size.
    falling = Window.partitionBy("number").orderBy(F.desc("size"))
    by_source = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    first_rows = cells.groupBy("number").agg(F.sum("n_docs").alias("n")).select(
        "number", F.coalesce(F.sum("n").over(by_source), F.lit(0)).alias("rows_before"))
    rated = (cells.join(tilts, "number", "left").join(first_rows, "number")
             .withColumn("rate", F.when(F.col("tilt").isNull(), 1.0).otherwise(_rate(F.col("tilt"), max_copies)))
             .withColumn("wanted", F.sum(F.col("n_docs") * F.col("rate")).over(falling)
                         - F.col("n_docs") * F.col("rate"))
             .withColumn("first", F.col("rows_before") + F.sum("n_docs").over(falling) - F.col("n_docs"))
             .select("number", "size", "rate", "wanted", "first"))
    placed = ranked(named.withColumn("spread", F.xxhash64("doc_id")),
                    [F.col("number"), F.desc("size"), F.col("spread"), F.col("doc_id")], "mix-order")
    before = F.col("wanted") + (F.col("rank") - F.col("first")) * F.col("rate")
    copies = F.floor(before + F.col("rate") + 0.5) - F.floor(before + 0.5)
    return placed.join(rated, ["number", "size"]).join(
        sources.select("number", "source_size", "target"), "number").select(
        "doc_id", "size", "source_size", "target",
        F.least(copies, F.lit(max_copies)).cast("int").alias("copies"), *row_cols)


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every row of ``documents``."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"))
